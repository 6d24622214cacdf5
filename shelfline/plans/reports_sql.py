"""DuckDB SQL stating what the quality, summary, contract and delivery-log queries return."""

from shelfline.plans.catalog_sql import CLEAN_CATALOG_SQL, DECIMAL_TEXT_RE, PRICE_FLOOR_EXPR

# Every character with the Unicode White_Space property (RE2 syntax).
UNICODE_SPACE_CLASS = r"[\p{Z}\t\n\x0B\f\r\x{85}]"

MISSING_TITLE_VENDOR_ROWS_SQL = """
SELECT delivery_id, line_no, title, vendor,
  coalesce(title, '') = '' AS missing_title, coalesce(vendor, '') = '' AS missing_vendor
FROM feed_rows WHERE coalesce(title, '') = '' OR coalesce(vendor, '') = ''
"""

QUALITY_COUNTS = """
SELECT count(*) AS total_products,
  count(*) FILTER (WHERE coalesce(title, '') = '') AS missing_titles,
  count(*) FILTER (WHERE coalesce(vendor, '') = '') AS missing_vendors,
  (count(*) FILTER (WHERE coalesce(title, '') = '') > 0
   OR count(*) FILTER (WHERE coalesce(vendor, '') = '') > 0) AS has_warning
"""

QUALITY_REPORT_RAW_SQL = QUALITY_COUNTS + " FROM feed_rows"

QUALITY_REPORT_CLEAN_SQL = QUALITY_COUNTS + f" FROM ({CLEAN_CATALOG_SQL})"

QUALITY_REPORT_BY_DELIVERY_SQL = f"""
WITH per AS (
  SELECT delivery_id, count(*) AS rows,
    count(*) FILTER (WHERE coalesce(title, '') = '') AS missing_titles,
    count(*) FILTER (WHERE coalesce(vendor, '') = '') AS missing_vendors,
    count(*) FILTER (WHERE ({PRICE_FLOOR_EXPR}) = 0.0) AS zero_prices,
    count(*) - count(DISTINCT {{'t': title, 's': sku}}) AS duplicate_rows
  FROM feed_rows GROUP BY delivery_id
)
SELECT d.delivery_id, d.feed_file, d.arrived_at,
  coalesce(rows, 0) AS rows, coalesce(missing_titles, 0) AS missing_titles,
  coalesce(missing_vendors, 0) AS missing_vendors, coalesce(zero_prices, 0) AS zero_prices,
  coalesce(duplicate_rows, 0) AS duplicate_rows
FROM feed_deliveries d LEFT JOIN per USING (delivery_id)
"""

VENDOR_SUMMARY_SQL = f"""
SELECT vendor, count(*) AS products, count(DISTINCT sku) AS distinct_skus, avg(price) AS avg_price,
  count(*) FILTER (WHERE price = 0.0) AS zero_prices,
  count(*) FILTER (WHERE coalesce(title, '') = '') AS missing_titles
FROM ({CLEAN_CATALOG_SQL}) GROUP BY vendor
"""

PRODUCT_TYPE_SUMMARY_SQL = f"""
SELECT product_type, count(*) AS products, count(DISTINCT vendor) AS vendors,
  min(price) FILTER (WHERE price > 0) AS min_price, max(price) FILTER (WHERE price > 0) AS max_price,
  avg(price) FILTER (WHERE price > 0) AS avg_price
FROM ({CLEAN_CATALOG_SQL}) GROUP BY product_type
"""

TOP_VENDORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY products DESC, vendor) AS INTEGER) AS rank, vendor, products
FROM (SELECT vendor, count(*) AS products FROM ({CLEAN_CATALOG_SQL}) GROUP BY vendor)
ORDER BY rank LIMIT 10
"""

DUPLICATE_SKUS_SQL = f"""
SELECT sku, count(*) AS rows, list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)) AS titles
FROM ({CLEAN_CATALOG_SQL}) WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
"""

DEDUPE_LEFTOVERS_SQL = f"""
WITH c AS (
  SELECT c.title, c.sku, f.title AS raw_title
  FROM ({CLEAN_CATALOG_SQL}) c
  JOIN (SELECT DISTINCT delivery_id, line_no, title FROM feed_rows) f USING (delivery_id, line_no)
)
SELECT title, sku, count(*) AS rows,
  list_sort(list(DISTINCT raw_title) FILTER (WHERE raw_title IS NOT NULL)) AS raw_titles
FROM c GROUP BY title, sku HAVING count(*) > 1
"""

CONFORMED = f"""
WITH t AS (
  SELECT *, nullif(trim(price, ' '), '') AS p_t, nullif(trim(inventory_quantity, ' '), '') AS q_t,
    nullif(trim(weight, ' '), '') AS w_t, lower(nullif(trim(requires_shipping, ' '), '')) AS rs_t,
    lower(nullif(trim(taxable, ' '), '')) AS tx_t, nullif(trim(images, ' '), '') AS im_t
  FROM feed_rows
), c AS (
  SELECT *,
    CASE WHEN p_t = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(p_t, '{DECIMAL_TEXT_RE}') THEN TRY_CAST(p_t AS DOUBLE) END AS price_v,
    CASE WHEN regexp_full_match(q_t, '[+-]?[0-9]+') THEN TRY_CAST(q_t AS BIGINT) END AS qty_v,
    CASE WHEN w_t = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(w_t, '{DECIMAL_TEXT_RE}') THEN TRY_CAST(w_t AS DOUBLE) END AS weight_v,
    CASE WHEN rs_t IN ('true', 'yes', '1') THEN true WHEN rs_t IN ('false', 'no', '0') THEN false END AS rs_v,
    CASE WHEN tx_t IN ('true', 'yes', '1') THEN true WHEN tx_t IN ('false', 'no', '0') THEN false END AS tx_v,
    CASE WHEN json_valid(im_t) AND json_type(im_t::JSON) = 'ARRAY'
          AND NOT coalesce(list_bool_or(list_transform(json_extract(im_t, '$[*]'),
                lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))), false)
         THEN list_transform(json_extract(im_t, '$[*]'), lambda x: json_extract_string(x, '$')) END AS images_v
  FROM t
), f AS (
  SELECT *, list_filter([
    CASE WHEN p_t IS NOT NULL AND price_v IS NULL THEN 'price' END,
    CASE WHEN q_t IS NOT NULL AND qty_v IS NULL THEN 'inventory_quantity' END,
    CASE WHEN w_t IS NOT NULL AND weight_v IS NULL THEN 'weight' END,
    CASE WHEN rs_t IS NOT NULL AND rs_v IS NULL THEN 'requires_shipping' END,
    CASE WHEN tx_t IS NOT NULL AND tx_v IS NULL THEN 'taxable' END,
    CASE WHEN im_t IS NOT NULL AND images_v IS NULL THEN 'images' END], lambda x: x IS NOT NULL) AS cast_failures
  FROM c
)
"""

CONFORM_FEED_TYPES_SQL = CONFORMED + """
SELECT delivery_id, line_no, price_v AS price, qty_v AS inventory_quantity, weight_v AS weight,
  rs_v AS requires_shipping, tx_v AS taxable, images_v AS images, cast_failures
FROM f
"""

URL_OK = r"""(u IS NOT NULL AND NOT regexp_matches(u, '[\p{Z}\t\n\x0B\f\r\x{85}]')
        AND regexp_matches(u, '^[A-Za-z][A-Za-z0-9+.\-]*://'))"""

# (field, rule, broken) in field then rule order.
_RULES = [
    ("barcode", "max_length", "length(barcode) > 50"),
    ("description", "max_length", "length(description) > 2000"),
    ("features", "max_length", "length(features) > 1000"),
    ("images", "format", f"list_bool_or(list_transform(images_v, lambda u: NOT {URL_OK}))"),
    ("images", "type", "list_contains(cast_failures, 'images')"),
    ("inventory_quantity", "minimum", "qty_v < 0"),
    ("inventory_quantity", "type", "list_contains(cast_failures, 'inventory_quantity')"),
    ("price", "minimum", "(price_v < 0 OR isnan(price_v))"),
    ("price", "type", "list_contains(cast_failures, 'price')"),
    ("product_type", "max_length", "length(product_type) > 100"),
    ("requires_shipping", "type", "list_contains(cast_failures, 'requires_shipping')"),
    ("sku", "max_length", "length(sku) > 100"),
    ("sku", "min_length", "length(sku) < 1"),
    ("sku", "required", "sku IS NULL"),
    ("tags", "max_length", "length(tags) > 500"),
    ("taxable", "type", "list_contains(cast_failures, 'taxable')"),
    ("title", "max_length", "length(title) > 255"),
    ("title", "min_length", "length(title) < 1"),
    ("title", "required", "title IS NULL"),
    ("vendor", "max_length", "length(vendor) > 100"),
    ("weight", "minimum", "weight_v < 0"),
    ("weight", "type", "list_contains(cast_failures, 'weight')"),
]

VIOLATIONS = CONFORMED + ", v AS (SELECT *, list_filter([" + ",\n".join(
    f"CASE WHEN coalesce({cond}, false) THEN {{'field': '{f}', 'rule': '{r}'}} END" for f, r, cond in _RULES
) + "], lambda x: x IS NOT NULL) AS violations FROM f)\n"

CONTRACT_VIOLATIONS_SQL = VIOLATIONS + "SELECT delivery_id, line_no, violations FROM v"

VIOLATION_COUNTS_SQL = VIOLATIONS + """
SELECT x.field, x.rule, count(*) AS rows, count(*) / (SELECT count(*) FROM feed_rows) AS share
FROM (SELECT unnest(violations) AS x FROM v) GROUP BY x.field, x.rule
"""

QUARANTINE_FLAGGED = VIOLATIONS + """, q AS (
  SELECT *, list_sort(list_distinct(list_transform(list_filter(violations,
      lambda x: x.rule IN ('required', 'type', 'minimum')), lambda x: x.rule))) AS reasons
  FROM v)
"""

QUARANTINE_INVALID_ROWS_SQL = QUARANTINE_FLAGGED + """
SELECT delivery_id, line_no, len(reasons) = 0 AS accepted, reasons FROM q
"""

IMAGE_URL_CHECK_SQL = CONFORMED + f"""
SELECT delivery_id, line_no, CAST(pos AS INTEGER) AS position, u AS url, {URL_OK} AS valid
FROM (SELECT delivery_id, line_no, unnest(images_v) AS u,
        unnest(generate_series(1, len(images_v))) AS pos FROM f WHERE len(images_v) > 0)
"""

DELIVERY_RECONCILIATION_SQL = """
SELECT d.delivery_id, d.feed_file, d.declared_rows, coalesce(r.n, 0) AS received_lines,
  CASE WHEN d.declared_rows IS NULL THEN 'undeclared'
       WHEN coalesce(r.n, 0) = d.declared_rows THEN 'match'
       WHEN coalesce(r.n, 0) < d.declared_rows THEN 'short' ELSE 'over' END AS status
FROM feed_deliveries d
LEFT JOIN (SELECT delivery_id, count(DISTINCT line_no) AS n FROM feed_rows GROUP BY delivery_id) r
  USING (delivery_id)
"""

RESENT_FILES_SQL = """
WITH files AS (
  SELECT feed_file, count(*) AS deliveries, min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at
  FROM feed_deliveries GROUP BY feed_file HAVING count(*) > 1
), lines AS (
  SELECT DISTINCT d.feed_file, f.delivery_id, f.* EXCLUDE (delivery_id)
  FROM feed_rows f JOIN feed_deliveries d USING (delivery_id) WHERE d.feed_file IN (SELECT feed_file FROM files)
), holders AS (
  SELECT feed_file, count(*) AS n FROM lines
  GROUP BY feed_file, line_no, title, sku, vendor, product_type, tags, price, description, features,
    inventory_quantity, weight, requires_shipping, taxable, barcode, images, updated_at
)
SELECT f.feed_file, f.deliveries, f.first_arrived_at, f.last_arrived_at,
  coalesce(bool_and(h.n = f.deliveries), true) AS identical
FROM files f LEFT JOIN holders h USING (feed_file)
GROUP BY ALL
"""

LATE_DELIVERIES_SQL = """
SELECT d.delivery_id, d.feed_file, d.file_date, d.arrived_at,
  CAST(date_diff('day', d.file_date, CAST(timezone('UTC', d.arrived_at) AS DATE)) AS INTEGER) AS days_late,
  (SELECT count(*) FROM feed_deliveries e WHERE e.file_date > d.file_date AND e.arrived_at < d.arrived_at)
    AS overtaken_by
FROM feed_deliveries d
WHERE date_diff('day', d.file_date, CAST(timezone('UTC', d.arrived_at) AS DATE)) >= 1
"""

VENDOR_NAME_VARIANTS_SQL = f"""
WITH k AS (
  SELECT lower(regexp_replace(vendor, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g'))
    AS vendor_key, vendor
  FROM feed_rows WHERE vendor IS NOT NULL
)
SELECT vendor_key, list_sort(list(DISTINCT vendor)) AS variants, count(*) AS rows
FROM k WHERE vendor_key <> '' GROUP BY vendor_key HAVING count(DISTINCT vendor) >= 2
"""

SCHEMA_DRIFT_SQL = """
WITH input AS (SELECT column_name FROM (DESCRIBE feed_rows)),
contract AS (SELECT unnest(['title', 'sku', 'vendor', 'product_type', 'tags', 'price', 'description',
  'features', 'inventory_quantity', 'weight', 'requires_shipping', 'taxable', 'barcode', 'images'])
  AS column_name)
SELECT coalesce(i.column_name, c.column_name) AS column_name, i.column_name IS NOT NULL AS in_input,
  c.column_name IS NOT NULL AS in_contract,
  CASE WHEN c.column_name IS NULL THEN 'extra' WHEN i.column_name IS NULL THEN 'missing' ELSE 'ok' END
    AS status
FROM input i FULL JOIN contract c USING (column_name)
"""

TITLE_PAIRS = f"""
WITH titles AS (
  SELECT title, list_distinct(list_filter(regexp_split_to_array(lower(title), '{UNICODE_SPACE_CLASS}+'),
                                          lambda w: w <> '')) AS words
  FROM (SELECT DISTINCT title FROM ({CLEAN_CATALOG_SQL}) WHERE title IS NOT NULL)
), sets AS (SELECT * FROM titles WHERE len(words) > 0),
scored AS (
  SELECT a.title AS title_a, b.title AS title_b, len(list_intersect(a.words, b.words)) AS i,
    len(list_distinct(list_concat(a.words, b.words))) AS u
  FROM sets a JOIN sets b ON a.title < b.title
), pairs AS (SELECT title_a, title_b, i / u AS jaccard FROM scored WHERE 5 * i >= 4 * u)
"""

NEAR_DUPLICATE_TITLES_SQL = TITLE_PAIRS + "SELECT * FROM pairs"

TITLE_CLUSTERS_SQL = "WITH RECURSIVE " + TITLE_PAIRS.strip()[len("WITH "):] + """
, edges AS (SELECT title_a AS a, title_b AS b FROM pairs UNION SELECT title_b, title_a FROM pairs),
reach(src, dst) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.src, e.b FROM reach r JOIN edges e ON r.dst = e.a
)
SELECT src AS title, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size FROM reach GROUP BY src
"""

VENDOR_FEED_QUALITY_SQL = QUARANTINE_FLAGGED + f"""
SELECT coalesce(nullif(trim(vendor, ' '), ''), 'Unknown Vendor') AS vendor, count(*) AS rows,
  count(*) FILTER (WHERE len(reasons) > 0) AS quarantined,
  count(*) FILTER (WHERE ({PRICE_FLOOR_EXPR}) = 0.0) AS zero_prices,
  count(*) FILTER (WHERE coalesce(title, '') = '') AS missing_titles,
  (count(*) FILTER (WHERE len(reasons) > 0)) / count(*) AS quarantine_rate
FROM q GROUP BY 1
"""
