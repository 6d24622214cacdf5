"""DuckDB SQL stating what the run-log and storefront queries return."""

from shelfline.plans.catalog_sql import CLEAN_CATALOG_SQL, DECIMAL_TEXT_RE
from shelfline.plans.reports_sql import UNICODE_SPACE_CLASS

PROVIDER_HEALTH_DAILY_SQL = """
SELECT run_date, provider, count(*) AS calls,
  count(*) FILTER (WHERE outcome = 'error') AS errors,
  count(*) FILTER (WHERE outcome = 'error' AND latency_ms IS NULL) AS timeouts,
  (count(*) FILTER (WHERE outcome = 'error')) / count(*) AS error_rate,
  count(DISTINCT {'s': sku, 't': title}) AS products
FROM model_calls GROUP BY run_date, provider
"""

LATENCY_PERCENTILES_SQL = """
WITH c AS (
  SELECT run_date, provider, latency_ms,
    count(*) OVER (PARTITION BY run_date, provider ORDER BY latency_ms
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    count(*) OVER (PARTITION BY run_date, provider) AS n
  FROM model_calls WHERE latency_ms IS NOT NULL
)
SELECT run_date, provider, max(n) AS n,
  min(latency_ms) FILTER (WHERE cum * 100 >= n * 50) AS p50_ms,
  min(latency_ms) FILTER (WHERE cum * 100 >= n * 95) AS p95_ms
FROM c GROUP BY run_date, provider
"""

TOKEN_USAGE_DAILY_SQL = """
SELECT run_date, provider, model, count(*) AS ok_calls,
  CAST(sum(coalesce(prompt_tokens, 0)) AS BIGINT) AS prompt_tokens,
  CAST(sum(coalesce(completion_tokens, 0)) AS BIGINT) AS completion_tokens
FROM model_calls WHERE outcome = 'ok' GROUP BY run_date, provider, model
"""

EMPTY_COMPLETIONS_SQL = f"""
SELECT call_id, run_date, sku, provider FROM model_calls
WHERE outcome = 'ok'
  AND coalesce(regexp_replace(completion, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g'), '') = ''
"""

DUPLICATE_MODEL_CALLS_SQL = """
SELECT run_date, sku, title, provider, count(*) AS calls, list_sort(list(call_id)) AS call_ids
FROM model_calls GROUP BY run_date, sku, title, provider HAVING count(*) > 1
"""

PUBLISH_SUMMARY_SQL = """
WITH p AS (
  SELECT run_date, sku, title, bool_or(status = 'created') AS created
  FROM publish_attempts GROUP BY run_date, sku, title
)
SELECT run_date, count(*) AS total_products, count(*) FILTER (WHERE created) AS processed_count,
  'Successfully processed ' || CAST(count(*) FILTER (WHERE created) AS VARCHAR) || ' products' AS message
FROM p GROUP BY run_date
"""

PUBLISH_OUTCOMES_BY_VENDOR_SQL = """
SELECT run_date, vendor, count(*) AS attempts, count(*) FILTER (WHERE status = 'created') AS created,
  count(*) FILTER (WHERE status = 'rejected') AS rejected,
  count(*) FILTER (WHERE status = 'error') AS errors,
  (count(*) FILTER (WHERE status = 'rejected')) / count(*) AS reject_rate
FROM publish_attempts GROUP BY run_date, vendor
"""

RETRY_QUEUE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sku, title ORDER BY attempted_at DESC, attempt_id DESC) AS rn,
    count(*) OVER (PARTITION BY sku, title) AS attempts
  FROM publish_attempts
)
SELECT sku, title, vendor, attempted_at AS last_attempted_at, error AS last_error, attempts
FROM r WHERE rn = 1 AND status = 'error'
"""

DUPLICATE_PUBLISH_RECORDS_SQL = """
SELECT listing_id, count(*) AS records, list_sort(list(attempt_id)) AS attempt_ids
FROM publish_attempts WHERE status = 'created' AND listing_id IS NOT NULL
GROUP BY listing_id HAVING count(*) > 1
"""

RUN_REPORT_SQL = """
WITH p AS (
  SELECT run_date, count(*) AS total_products, count(*) FILTER (WHERE created) AS processed_count
  FROM (SELECT run_date, sku, title, bool_or(status = 'created') AS created
        FROM publish_attempts GROUP BY ALL) GROUP BY run_date
), g AS (
  SELECT run_date, count(*) AS called, count(*) FILTER (WHERE ok) AS served
  FROM (SELECT run_date, sku, title, bool_or(outcome = 'ok') AS ok FROM model_calls GROUP BY ALL)
  GROUP BY run_date
), s AS (
  SELECT p.run_date, strftime(p.run_date, '%Y%m%d') AS report_key, total_products, processed_count,
    CASE WHEN called IS NULL THEN NULL WHEN served = called THEN 'completed'
         WHEN served = 0 THEN 'failed' ELSE 'partial' END AS generation_status,
    CASE WHEN processed_count = total_products THEN 'completed' WHEN processed_count = 0 THEN 'failed'
         ELSE 'partial' END AS publish_status
  FROM p LEFT JOIN g USING (run_date)
)
SELECT *, CASE WHEN publish_status = 'failed' THEN 'failed'
  WHEN publish_status = 'completed' AND coalesce(generation_status, 'completed') = 'completed' THEN 'completed'
  ELSE 'partial' END AS status
FROM s
"""

DUPLICATE_LISTINGS_SQL = """
SELECT title, vendor, count(*) AS listings, list_sort(list(listing_id)) AS listing_ids,
  arg_min(listing_id, (created_at, listing_id)) AS keep_listing_id
FROM storefront_listings GROUP BY title, vendor HAVING count(*) > 1
"""

UNPUBLISHED_PRODUCTS_SQL = f"""
SELECT delivery_id, line_no, title, sku, vendor FROM ({CLEAN_CATALOG_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM storefront_listings l WHERE l.title = c.title AND l.vendor = c.vendor)
"""

CLEAN_WITH_ARRIVAL = f"""
WITH clean AS (
  SELECT c.*, d.arrived_at FROM ({CLEAN_CATALOG_SQL}) c LEFT JOIN feed_deliveries d USING (delivery_id)
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, vendor
      ORDER BY arrived_at IS NULL DESC, arrived_at DESC, delivery_id DESC, line_no DESC) AS rn FROM clean)
  WHERE rn = 1
), lp AS (
  SELECT *, CASE WHEN regexp_full_match(trim(variants[1].price, ' '), '{DECIMAL_TEXT_RE}')
                 THEN TRY_CAST(trim(variants[1].price, ' ') AS DOUBLE) END AS listing_price
  FROM storefront_listings
)
"""

STALE_LISTINGS_SQL = CLEAN_WITH_ARRIVAL + """
SELECT lp.listing_id, lp.title, lp.vendor, lp.listing_price, cur.price AS catalog_price
FROM lp JOIN cur ON lp.title = cur.title AND lp.vendor = cur.vendor
WHERE lp.listing_price IS NULL OR abs(lp.listing_price - cur.price) > 0.005
"""

LISTING_UPSERT_PLAN_SQL = CLEAN_WITH_ARRIVAL + """
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, vendor
      ORDER BY created_at DESC, listing_id DESC) AS rk FROM lp) WHERE rk = 1
)
SELECT cur.title, cur.vendor,
  CASE WHEN l.listing_id IS NULL THEN 'create'
       WHEN cur.product_type IS DISTINCT FROM l.product_type OR coalesce(cur.tags, '') IS DISTINCT FROM l.tags
         OR coalesce(abs(l.listing_price - cur.new_price) > 0.005, (l.listing_price IS NULL) <> (cur.new_price IS NULL)) THEN 'update'
       ELSE 'unchanged' END AS action,
  l.listing_id
FROM (SELECT *, CASE WHEN price < 1e16 THEN CAST(CAST(price AS DECIMAL(18, 2)) AS DOUBLE) END AS new_price FROM cur) cur
LEFT JOIN latest l ON cur.title = l.title AND cur.vendor = l.vendor
WHERE cur.title IS NOT NULL
"""

LISTING_COVERAGE_BY_VENDOR_SQL = f"""
WITH listed AS (SELECT DISTINCT title, vendor FROM storefront_listings)
SELECT c.vendor, count(*) AS products, count(l.title) AS listed, count(l.title) / count(*) AS coverage
FROM ({CLEAN_CATALOG_SQL}) c LEFT JOIN listed l ON c.title = l.title AND c.vendor = l.vendor
WHERE c.title IS NOT NULL GROUP BY c.vendor
"""

DESCRIPTION_QUALITY_BY_MODEL_SQL = f"""
WITH counted AS (
  SELECT *, len(list_filter(regexp_split_to_array(coalesce(completion, ''), '{UNICODE_SPACE_CLASS}+'), lambda w: w <> '')) AS words
  FROM model_calls WHERE outcome = 'ok'
)
SELECT provider, model, count(*) AS answers, count(*) FILTER (WHERE words = 0) AS empty,
  count(*) FILTER (WHERE words BETWEEN 1 AND 149) AS too_short, count(*) FILTER (WHERE words BETWEEN 150 AND 200) AS fitting,
  count(*) FILTER (WHERE words > 200) AS too_long, count(*) FILTER (WHERE completion_tokens >= 300) AS cut_off,
  count(*) FILTER (WHERE words BETWEEN 150 AND 200) / count(*) AS fitting_share
FROM counted GROUP BY provider, model
"""
