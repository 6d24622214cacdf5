"""DuckDB SQL stating what the upkeep queries return."""

from shelfline.plans.catalog_sql import CLEAN_CATALOG_SQL, FIRST_ARRIVAL_SQL
from shelfline.plans.publishing_sql import CHOSEN
from shelfline.plans.reports_sql import QUARANTINE_FLAGGED, UNICODE_SPACE_CLASS, VIOLATIONS
from shelfline.plans.versions_sql import SKU_ROWS


def _known(field: str) -> str:
    return f"""(SELECT sku, trim({field}, ' ') AS {field} FROM (
    SELECT f.*, row_number() OVER (PARTITION BY sku ORDER BY d.arrived_at IS NULL DESC, d.arrived_at DESC,
        f.delivery_id DESC, f.line_no DESC) AS rn
    FROM feed_rows f LEFT JOIN feed_deliveries d USING (delivery_id)
    WHERE trim({field}, ' ') <> '' AND trim(sku, ' ') <> '' AND sku <> 'N/A') WHERE rn = 1)"""


RECOVER_BLANK_FIELDS_SQL = f"""
SELECT p.delivery_id, p.line_no, p.sku, trim(p.title, ' ') AS title,
  coalesce(nullif(trim(p.vendor, ' '), ''), v.vendor, 'Unknown Vendor') AS vendor,
  coalesce(nullif(trim(p.product_type, ' '), ''), t.product_type, 'General') AS product_type,
  list_filter([CASE WHEN coalesce(trim(p.vendor, ' '), '') = '' AND v.vendor IS NOT NULL THEN 'vendor' END,
               CASE WHEN coalesce(trim(p.product_type, ' '), '') = '' AND t.product_type IS NOT NULL
                    THEN 'product_type' END], lambda x: x IS NOT NULL) AS recovered
FROM ({FIRST_ARRIVAL_SQL}) p
LEFT JOIN {_known('vendor')} v ON v.sku = p.sku
LEFT JOIN {_known('product_type')} t ON t.sku = p.sku
"""

DESCRIPTION_REFRESH_PLAN_SQL = SKU_ROWS + f"""
, texts AS (
  SELECT sku, arrived_at, {{'t': title, 'v': vendor, 'p': product_type,
      'f': coalesce(description, 'High-quality product with excellent features')}} AS text,
    row_number() OVER (PARTITION BY sku ORDER BY arrived_at IS NULL, arrived_at, delivery_id, line_no) AS pos
  FROM sku_rows
), latest AS (
  SELECT sku, arg_max(text, pos) AS text FROM texts GROUP BY sku
), broken AS (
  SELECT t.sku, max(pos) AS pos FROM texts t JOIN latest l USING (sku) WHERE t.text IS DISTINCT FROM l.text GROUP BY t.sku
), began AS (
  SELECT t.sku, t.arrived_at AS changed_at FROM texts t LEFT JOIN broken b USING (sku) WHERE t.pos = coalesce(b.pos, 0) + 1
), described AS (
  SELECT sku, max(requested_at) AS described_at FROM model_calls
  WHERE outcome = 'ok' AND NOT regexp_full_match(completion, '{UNICODE_SPACE_CLASS}*') GROUP BY sku
)
SELECT sku, changed_at, described_at, CASE WHEN described_at IS NULL THEN 'describe'
    WHEN described_at >= changed_at THEN 'keep' ELSE 'refresh' END AS action
FROM began LEFT JOIN described USING (sku)
"""

LISTING_LINEAGE_SQL = CHOSEN + """
, made AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY attempted_at, attempt_id) AS rn
    FROM publish_attempts WHERE status = 'created') WHERE rn = 1
), lines AS (
  SELECT m.listing_id, max({'a': d.arrived_at, 'd': f.delivery_id, 'l': f.line_no, 'f': d.feed_file}) AS line
  FROM made m JOIN feed_rows f ON f.sku = m.sku
  JOIN feed_deliveries d ON d.delivery_id = f.delivery_id AND d.arrived_at <= m.attempted_at
  GROUP BY m.listing_id
)
SELECT s.listing_id, m.attempt_id, m.run_date, m.sku, c.source AS description_source,
  line.d AS delivery_id, line.l AS line_no, line.f AS feed_file
FROM storefront_listings s LEFT JOIN made m USING (listing_id)
LEFT JOIN chosen c ON c.run_date = m.run_date AND c.sku IS NOT DISTINCT FROM m.sku AND c.title IS NOT DISTINCT FROM m.title
LEFT JOIN lines ON lines.listing_id = s.listing_id
"""

STOREFRONT_CLEANUP_SQL = f"""
WITH product AS (SELECT DISTINCT title, vendor FROM ({CLEAN_CATALOG_SQL})), placed AS (
  SELECT s.*, p.title IS NULL AS orphan,
    first_value(listing_id) OVER (PARTITION BY s.title, s.vendor ORDER BY created_at DESC, listing_id DESC) AS newest
  FROM storefront_listings s LEFT JOIN product p ON p.title = s.title AND p.vendor = s.vendor
)
SELECT listing_id, title, vendor, orphan OR newest <> listing_id AS remove,
  CASE WHEN orphan THEN 'orphan' WHEN newest <> listing_id THEN 'duplicate' END AS reason,
  CASE WHEN NOT orphan THEN newest END AS kept_listing_id
FROM placed
"""

LAST_VALID_CATALOG_SQL = VIOLATIONS + """
, changed AS (
  SELECT delivery_id, line_no, updated_at AS changed_at, arrived_at FROM (""" + SKU_ROWS + """SELECT * FROM sku_rows)
), ranked AS (
  SELECT v.*, row_number() OVER (PARTITION BY sku ORDER BY changed_at DESC NULLS LAST,
      arrived_at IS NULL DESC, arrived_at DESC, v.delivery_id DESC, v.line_no DESC) AS rn
  FROM v JOIN changed c ON c.delivery_id = v.delivery_id AND c.line_no = v.line_no
  WHERE len(violations) = 0 AND trim(title, ' ') <> ''
)
SELECT trim(title, ' ') AS title, sku, coalesce(nullif(trim(vendor, ' '), ''), 'Unknown Vendor') AS vendor,
  coalesce(nullif(trim(product_type, ' '), ''), 'General') AS product_type, trim(tags, ' ') AS tags, price_v AS price,
  description, features, qty_v AS inventory_quantity, weight_v AS weight, rs_v AS requires_shipping, tx_v AS taxable,
  barcode, images_v AS images
FROM ranked WHERE rn = 1
"""

QUARANTINE_FOLLOWUP_SQL = QUARANTINE_FLAGGED + f"""
, f2 AS (
  SELECT q.*, d.arrived_at, dense_rank() OVER (ORDER BY d.arrived_at IS NULL, d.arrived_at, q.delivery_id) AS place
  FROM q LEFT JOIN feed_deliveries d USING (delivery_id)
), good AS (
  SELECT sku, place, delivery_id, min(line_no) AS line_no, any_value(arrived_at) AS arrived_at FROM f2
  WHERE len(reasons) = 0 AND sku <> 'N/A' AND NOT regexp_full_match(sku, '{UNICODE_SPACE_CLASS}*') GROUP BY sku, place, delivery_id
), bad AS (
  SELECT DISTINCT delivery_id, line_no, place, coalesce(nullif(trim(vendor, ' '), ''), 'Unknown Vendor') AS vendor, sku, reasons
  FROM f2 WHERE len(reasons) > 0
), first AS (
  SELECT b.delivery_id, b.line_no, min(g.place) AS place FROM bad b JOIN good g ON g.sku = b.sku AND g.place > b.place GROUP BY ALL
)
SELECT b.delivery_id, b.line_no, b.vendor, b.sku, b.reasons, g.delivery_id AS corrected_by, g.line_no AS corrected_line,
  g.arrived_at AS corrected_at
FROM bad b LEFT JOIN first USING (delivery_id, line_no) LEFT JOIN good g ON g.sku = b.sku AND g.place = first.place
"""

# Without the folder, which depends on where the job writes.
QUARANTINE_JOB_COUNTS_SQL = VIOLATIONS + """
SELECT CAST(date_trunc('day', timezone('UTC', d.arrived_at) + INTERVAL 22 HOUR - INTERVAL 1 MICROSECOND) AS DATE) AS run_date,
  count(*) FILTER (WHERE NOT bad) AS accepted_rows, count(*) FILTER (WHERE bad) AS quarantined_rows
FROM (SELECT *, len(list_filter(violations, lambda x: x.rule IN ('required', 'type', 'minimum'))) > 0 AS bad FROM v) v
LEFT JOIN feed_deliveries d USING (delivery_id) GROUP BY 1
"""
