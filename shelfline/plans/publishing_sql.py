"""DuckDB SQL stating what the publishing queries return."""

from shelfline.plans.catalog_sql import CLEAN_CATALOG_SQL
from shelfline.plans.reports_sql import UNICODE_SPACE_CLASS

_TEMPLATE = ("'Meet the ' || coalesce({t}, 'product') || ' from ' || coalesce({v}, 'our trusted vendor') || "
             "': a well-made, dependable choice that gives real value every day. Order yours today.'")

_PROMPT = ("'Write a search-friendly product description of 150 to 200 words. Use relevant keywords "
           "naturally, stress benefits and features, keep a persuasive tone and end with a call to action.' "
           "|| chr(10) || 'Product: ' || coalesce(title, 'Unknown Product') "
           "|| chr(10) || 'Category: ' || coalesce(product_type, 'General') "
           "|| chr(10) || 'Vendor: ' || coalesce(vendor, 'Unknown Vendor') "
           "|| chr(10) || 'Features: ' || coalesce(features, 'N/A')")

BUILD_PROMPTS_SQL = f"SELECT delivery_id, line_no, {_PROMPT} AS prompt FROM ({CLEAN_CATALOG_SQL})"

CHAT_REQUESTS_SQL = f"""
SELECT delivery_id, line_no, 'writer-large-2' AS model,
  [{{'role': 'system', 'content': 'You write search-friendly e-commerce product descriptions.'}},
   {{'role': 'user', 'content': {_PROMPT}}}] AS messages,
  CAST(300 AS INTEGER) AS max_tokens, 0.7::DOUBLE AS temperature
FROM ({CLEAN_CATALOG_SQL})
"""

TEMPLATE_DESCRIPTIONS_SQL = (f"SELECT delivery_id, line_no, {_TEMPLATE.format(t='title', v='vendor')} AS body "
                             f"FROM ({CLEAN_CATALOG_SQL})")

BUILD_LISTINGS_SQL = f"""
SELECT delivery_id, line_no, coalesce(title, 'Untitled Product') AS title,
  {_TEMPLATE.format(t='title', v='vendor')} AS body_html, coalesce(vendor, 'Default Vendor') AS vendor,
  coalesce(product_type, 'General') AS product_type, coalesce(tags, '') AS tags, true AS published,
  CASE WHEN price < 1e16 THEN [{{'price': CAST(CAST(price AS DECIMAL(18, 2)) AS VARCHAR)}}] END AS variants
FROM ({CLEAN_CATALOG_SQL})
"""

IDEMPOTENCY_KEYS_SQL = f"""
SELECT delivery_id, line_no, title, sku,
  sha256('{{"title":' || coalesce(to_json(title)::VARCHAR, 'null') || ',"sku":'
         || coalesce(to_json(sku)::VARCHAR, 'null') || '}}') AS idempotency_key
FROM ({CLEAN_CATALOG_SQL})
"""

CHOSEN = f"""
WITH published AS (
  SELECT run_date, sku, title, arg_min(vendor, (attempted_at, attempt_id)) AS vendor
  FROM publish_attempts GROUP BY run_date, sku, title
), calls AS (
  SELECT run_date, sku, title,
    arg_min(completion, (requested_at, call_id)) FILTER (WHERE outcome = 'ok' AND completion IS NOT NULL
      AND provider = 'primary') AS c0,
    arg_min(completion, (requested_at, call_id)) FILTER (WHERE outcome = 'ok' AND completion IS NOT NULL
      AND provider = 'secondary') AS c1,
    count(*) FILTER (WHERE outcome = 'error') AS failed_calls
  FROM model_calls GROUP BY run_date, sku, title
), chosen AS (
  SELECT p.run_date, p.sku, p.title,
    coalesce(regexp_replace(coalesce(c0, c1), '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g'),
             {_TEMPLATE.format(t='p.title', v='p.vendor')}) AS description,
    CASE WHEN c0 IS NOT NULL THEN 'primary' WHEN c1 IS NOT NULL THEN 'secondary' ELSE 'template' END AS source,
    coalesce(failed_calls, 0) AS failed_calls
  FROM published p LEFT JOIN calls c
    ON p.run_date = c.run_date AND p.sku IS NOT DISTINCT FROM c.sku AND p.title IS NOT DISTINCT FROM c.title
)
"""

CHOOSE_DESCRIPTIONS_SQL = CHOSEN + "SELECT * FROM chosen"

DESCRIPTION_SOURCE_MIX_SQL = CHOSEN + """
SELECT run_date, count(*) AS products, count(*) FILTER (WHERE source = 'primary') AS "primary",
  count(*) FILTER (WHERE source = 'secondary') AS secondary, count(*) FILTER (WHERE source = 'template') AS template,
  (count(*) FILTER (WHERE source = 'template')) / count(*) AS template_share
FROM chosen GROUP BY run_date
"""
