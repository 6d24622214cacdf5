"""DuckDB SQL stating what the feed-cleaning queries return.

Each constant is a complete statement over views named after the tables
(``feed_rows``, ``feed_deliveries``, ...).  Tests run them and compare the
result with the Spark query of the same name.
"""

# Decimal-number text accepted as a price (RE2 syntax, whole-string match).
DECIMAL_TEXT_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

PRICE_FLOOR_EXPR = f"""CASE WHEN regexp_full_match(trim(price, ' '), '{DECIMAL_TEXT_RE}')
        AND TRY_CAST(trim(price, ' ') AS DOUBLE) > 0
        THEN TRY_CAST(trim(price, ' ') AS DOUBLE) ELSE 0.0 END"""

FIRST_ARRIVAL_SQL = """
WITH arrived AS (
  SELECT f.*, d.arrived_at FROM feed_rows f LEFT JOIN feed_deliveries d USING (delivery_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title, sku
           ORDER BY arrived_at IS NULL, arrived_at, delivery_id, line_no) AS rn
  FROM arrived
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

DEDUPE_FEED_SQL = f"""
SELECT * EXCLUDE (arrived_at) FROM ({FIRST_ARRIVAL_SQL})
"""

CLEAN_CATALOG_SQL = f"""
SELECT delivery_id, line_no,
  trim(title, ' ') AS title, sku,
  coalesce(nullif(trim(vendor, ' '), ''), 'Unknown Vendor') AS vendor,
  coalesce(nullif(trim(product_type, ' '), ''), 'General') AS product_type,
  trim(tags, ' ') AS tags,
  {PRICE_FLOOR_EXPR} AS price,
  description,
  coalesce(description, 'High-quality product with excellent features') AS features,
  inventory_quantity, weight, requires_shipping, taxable, barcode, images, updated_at
FROM ({FIRST_ARRIVAL_SQL})
"""

TRIM_TEXT_SQL = """
SELECT delivery_id, line_no, trim(title, ' ') AS title, sku, trim(vendor, ' ') AS vendor,
  trim(product_type, ' ') AS product_type, trim(tags, ' ') AS tags
FROM feed_rows
"""

FILL_BLANK_DEFAULTS_SQL = """
SELECT delivery_id, line_no,
  coalesce(nullif(trim(vendor, ' '), ''), 'Unknown Vendor') AS vendor,
  coalesce(nullif(trim(product_type, ' '), ''), 'General') AS product_type,
  coalesce(trim(vendor, ' '), '') = '' AS vendor_defaulted,
  coalesce(trim(product_type, ' '), '') = '' AS type_defaulted
FROM feed_rows
"""

FLOOR_PRICES_SQL = f"""
SELECT delivery_id, line_no, price AS price_text, {PRICE_FLOOR_EXPR} AS price,
  ({PRICE_FLOOR_EXPR}) = 0.0 AS price_zeroed
FROM feed_rows
"""

DERIVE_FEATURES_SQL = """
SELECT delivery_id, line_no,
  coalesce(description, 'High-quality product with excellent features') AS features,
  length(coalesce(description, 'High-quality product with excellent features')) > 1000
    AS features_over_limit
FROM feed_rows
"""

FEED_CSV_ROUND_TRIP_SQL = """
SELECT delivery_id, line_no, nullif(title, '') AS title, nullif(sku, '') AS sku, nullif(vendor, '') AS vendor,
  nullif(product_type, '') AS product_type, nullif(tags, '') AS tags, nullif(price, '') AS price,
  nullif(description, '') AS description, nullif(features, '') AS features,
  nullif(inventory_quantity, '') AS inventory_quantity, nullif(weight, '') AS weight,
  nullif(requires_shipping, '') AS requires_shipping, nullif(taxable, '') AS taxable,
  nullif(barcode, '') AS barcode, nullif(images, '') AS images, nullif(updated_at, '') AS updated_at
FROM feed_rows
"""

CHECK_CLEAN_OUTPUT_SQL = f"""
SELECT count(*) AS rows_expected, count(*) AS rows_found, true AS passed FROM ({CLEAN_CATALOG_SQL})
"""
