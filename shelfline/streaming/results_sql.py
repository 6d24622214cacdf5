"""DuckDB SQL stating the final results of the streaming jobs over the full tables."""

from shelfline.plans.catalog_sql import FIRST_ARRIVAL_SQL, PRICE_FLOOR_EXPR

INCREMENTAL_CATALOG_INGEST_SQL = f"""
SELECT delivery_id, line_no,
  trim(title, ' ') AS title, sku,
  coalesce(nullif(trim(vendor, ' '), ''), 'Unknown Vendor') AS vendor,
  coalesce(nullif(trim(product_type, ' '), ''), 'General') AS product_type,
  trim(tags, ' ') AS tags, {PRICE_FLOOR_EXPR} AS price, description,
  coalesce(description, 'High-quality product with excellent features') AS features,
  inventory_quantity, weight, requires_shipping, taxable, barcode, images, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id, title, sku ORDER BY line_no) AS rn
      FROM feed_rows WHERE delivery_id IN (SELECT delivery_id FROM feed_deliveries))
WHERE rn = 1
"""

STREAM_NEW_PRODUCTS_SQL = f"""
SELECT delivery_id, line_no, title, sku, arrived_at FROM ({FIRST_ARRIVAL_SQL})
"""

FEED_VOLUME_BY_FILE_DATE_STREAM_SQL = """
WITH d AS (
  SELECT delivery_id, file_date,
    max(file_date) OVER (ORDER BY arrived_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS newest
  FROM feed_deliveries
), m AS (
  SELECT delivery_id, file_date, coalesce(date_diff('day', file_date, newest) > 3, false) AS late FROM d
), n AS (SELECT delivery_id, count(*) AS n FROM feed_rows GROUP BY delivery_id)
SELECT file_date, count(*) FILTER (WHERE NOT late) AS deliveries,
  CAST(coalesce(sum(n) FILTER (WHERE NOT late), 0) AS BIGINT) AS rows,
  count(*) FILTER (WHERE late) AS late_deliveries,
  CAST(coalesce(sum(n) FILTER (WHERE late), 0) AS BIGINT) AS late_rows
FROM m LEFT JOIN n USING (delivery_id) GROUP BY file_date
"""

PROVIDER_ERRORS_SLIDING_STREAM_SQL = """
WITH w AS (
  SELECT provider, outcome,
    time_bucket(INTERVAL 15 MINUTE, requested_at) - INTERVAL 15 MINUTE * k AS window_start
  FROM model_calls, range(4) r(k)
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, provider, count(*) AS calls,
  count(*) FILTER (WHERE outcome = 'error') AS errors
FROM w GROUP BY window_start, provider
"""

STREAM_STOREFRONT_SYNC_SQL = f"""
WITH listed AS (
  SELECT f.delivery_id, f.line_no, d.arrived_at, trim(title, ' ') AS title,
    coalesce(nullif(trim(vendor, ' '), ''), 'Unknown Vendor') AS vendor,
    coalesce(nullif(trim(product_type, ' '), ''), 'General') AS product_type,
    coalesce(trim(tags, ' '), '') AS tags, {PRICE_FLOOR_EXPR} AS amount
  FROM feed_rows f LEFT JOIN feed_deliveries d USING (delivery_id) WHERE trim(title, ' ') <> ''
), counted AS (
  SELECT *, CASE WHEN amount < 1e16 THEN CAST(CAST(amount AS DECIMAL(18, 2)) AS VARCHAR) END AS price,
    row_number() OVER (PARTITION BY title, vendor, delivery_id ORDER BY line_no DESC) AS rn
  FROM listed
), compared AS (
  SELECT *, {{'p': product_type, 't': tags, 'r': price}} AS now,
    lag({{'p': product_type, 't': tags, 'r': price}}) OVER w AS prev, row_number() OVER w AS pos
  FROM counted WHERE rn = 1
  WINDOW w AS (PARTITION BY title, vendor ORDER BY arrived_at IS NULL, arrived_at, delivery_id)
)
SELECT delivery_id, line_no, title, vendor, CASE WHEN pos = 1 THEN 'create' ELSE 'update' END AS action,
  product_type, tags, price
FROM compared WHERE pos = 1 OR now IS DISTINCT FROM prev
"""
