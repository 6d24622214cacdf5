"""DuckDB SQL stating what the SKU version queries return."""

from shelfline.plans.catalog_sql import PRICE_FLOOR_EXPR

SKU_ROWS = f"""
WITH sku_rows AS (
  SELECT f.delivery_id, f.line_no, d.arrived_at, f.sku,
    trim(f.title, ' ') AS title,
    coalesce(nullif(trim(f.vendor, ' '), ''), 'Unknown Vendor') AS vendor,
    coalesce(nullif(trim(f.product_type, ' '), ''), 'General') AS product_type,
    trim(f.tags, ' ') AS tags, {PRICE_FLOOR_EXPR.replace('price', 'f.price')} AS price, f.description,
    CASE WHEN regexp_full_match(f.updated_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           THEN TRY_CAST(f.updated_at || '+00' AS TIMESTAMPTZ)
         WHEN regexp_full_match(f.updated_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
           THEN TRY_CAST(replace(replace(f.updated_at, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ)
    END AS updated_at
  FROM feed_rows f LEFT JOIN feed_deliveries d USING (delivery_id)
  WHERE f.sku IS NOT NULL
)
"""

_WINNER = """
SELECT sku, title, vendor, product_type, tags, price, description, updated_at, delivery_id, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC NULLS LAST,
        arrived_at IS NULL DESC, arrived_at DESC, delivery_id DESC, line_no DESC) AS rn FROM {src})
WHERE rn = 1
"""

CATALOG_UPSERT_SQL = SKU_ROWS + _WINNER.format(src="sku_rows")

CATALOG_AS_OF_SQL = SKU_ROWS + _WINNER.format(
    src="(SELECT * FROM sku_rows WHERE arrived_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00')")

ORDERED = SKU_ROWS + """
, o AS (
  SELECT *, lag({'t': title, 'v': vendor, 'p': product_type, 'g': tags, 'r': price, 'd': description})
      OVER w AS prev_rec,
    {'t': title, 'v': vendor, 'p': product_type, 'g': tags, 'r': price, 'd': description} AS rec,
    lag(price) OVER w AS prev_price, row_number() OVER w AS pos
  FROM sku_rows
  WINDOW w AS (PARTITION BY sku ORDER BY arrived_at IS NULL, arrived_at, delivery_id, line_no)
)
"""

PRICE_CHANGE_LOG_SQL = ORDERED + """
SELECT sku, delivery_id, line_no, arrived_at, prev_price AS old_price, price AS new_price,
  CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price * 100 END AS change_pct
FROM o WHERE pos > 1 AND price <> prev_price
"""

CATALOG_HISTORY_SQL = ORDERED + """
, s AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sku ORDER BY arrived_at IS NULL, arrived_at, delivery_id, line_no)
      AS INTEGER) AS version,
    lead(arrived_at) OVER (PARTITION BY sku ORDER BY arrived_at IS NULL, arrived_at, delivery_id, line_no)
      AS next_from,
    lead(1) OVER (PARTITION BY sku ORDER BY arrived_at IS NULL, arrived_at, delivery_id, line_no) AS nxt
  FROM o WHERE pos = 1 OR rec IS DISTINCT FROM prev_rec
)
SELECT sku, version, title, vendor, product_type, tags, price, description, arrived_at AS valid_from,
  next_from AS valid_to, nxt IS NULL AS is_current
FROM s
"""

DELIVERY_CHANGE_SUMMARY_SQL = SKU_ROWS + """
, last_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku, delivery_id ORDER BY line_no DESC) AS rn
                 FROM sku_rows) WHERE rn = 1
), cmp AS (
  SELECT delivery_id,
    {'t': title, 'v': vendor, 'p': product_type, 'g': tags, 'r': price, 'd': description} AS rec,
    lag({'t': title, 'v': vendor, 'p': product_type, 'g': tags, 'r': price, 'd': description})
      OVER w AS prev_rec,
    lag(1) OVER w AS had
  FROM last_rows
  WINDOW w AS (PARTITION BY sku ORDER BY arrived_at IS NULL, arrived_at, delivery_id)
), counts AS (
  SELECT delivery_id, count(*) FILTER (WHERE had IS NULL) AS new_skus,
    count(*) FILTER (WHERE had IS NOT NULL AND rec IS DISTINCT FROM prev_rec) AS changed_skus,
    count(*) FILTER (WHERE had IS NOT NULL AND rec IS NOT DISTINCT FROM prev_rec) AS unchanged_skus
  FROM cmp GROUP BY delivery_id
)
SELECT d.delivery_id, coalesce(new_skus, 0) AS new_skus, coalesce(changed_skus, 0) AS changed_skus,
  coalesce(unchanged_skus, 0) AS unchanged_skus
FROM feed_deliveries d LEFT JOIN counts USING (delivery_id)
"""

CATALOG_GROWTH_SQL = f"""
SELECT d.delivery_id, d.arrived_at, c.new_skus,
  CAST(sum(c.new_skus) OVER (ORDER BY d.arrived_at, d.delivery_id) AS BIGINT) AS known_skus
FROM feed_deliveries d JOIN ({DELIVERY_CHANGE_SUMMARY_SQL}) c USING (delivery_id)
"""

WITHDRAW_DELIVERY_SQL = SKU_ROWS + f"""
, target AS (
  SELECT delivery_id FROM feed_deliveries ORDER BY arrived_at DESC, delivery_id DESC LIMIT 1
), hit AS (
  SELECT sku FROM ({_WINNER.format(src="sku_rows")}) WHERE delivery_id IN (FROM target)
), others AS (
  {_WINNER.format(src="(SELECT * FROM sku_rows WHERE delivery_id NOT IN (FROM target))")}
)
SELECT h.sku, CASE WHEN o.sku IS NULL THEN 'remove' ELSE 'restore' END AS action,
  o.title, o.vendor, o.product_type, o.tags, o.price, o.description, o.updated_at, o.delivery_id, o.line_no
FROM hit h LEFT JOIN others o ON o.sku = h.sku
"""
