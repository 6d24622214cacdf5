"""DuckDB SQL stating what the queries over products return."""

from shelfline.plans.catalog_sql import CLEAN_CATALOG_SQL
from shelfline.plans.reports_sql import UNICODE_SPACE_CLASS


def _identifier(column: str) -> str:
    return f"nullif(nullif(lower(regexp_replace({column}, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')), ''), 'n/a')"


def _last(column: str, has_value: str) -> str:
    return f"""coalesce(arg_max({column}, place) FILTER (WHERE {has_value}), arg_max({{'v': {column}}}, place).v) AS {column}"""


def _written(column: str) -> str:
    return f"NOT regexp_full_match({column}, '{UNICODE_SPACE_CLASS}*')"


UNIFY_PRODUCTS_SQL = f"""
WITH RECURSIVE catalog AS (
  SELECT c.*, row_number() OVER (ORDER BY d.arrived_at IS NULL, d.arrived_at, c.delivery_id, c.line_no) AS place,
    {_identifier('sku')} AS s, {_identifier('barcode')} AS b
  FROM ({CLEAN_CATALOG_SQL}) c LEFT JOIN feed_deliveries d USING (delivery_id)
), links AS (
  SELECT DISTINCT 's' || s AS a, 'b' || b AS z FROM catalog WHERE s IS NOT NULL AND b IS NOT NULL
), edges AS (
  SELECT a, z FROM links UNION SELECT z, a FROM links
), reach(a, z) AS (
  SELECT a, z FROM edges UNION SELECT r.a, e.z FROM reach r JOIN edges e ON r.z = e.a
), groups AS (
  SELECT a AS node, min(z) AS label FROM reach GROUP BY a
), placed AS (
  SELECT c.*, coalesce(g.label, 's' || s, 'b' || b, 'r' || place) AS product
  FROM catalog c LEFT JOIN groups g ON g.node = coalesce('s' || s, 'b' || b)
)
SELECT arg_max(delivery_id, place) AS delivery_id, arg_max(line_no, place) AS line_no,
  {_last('sku', 's IS NOT NULL')}, {_last('title', _written('title'))},
  {_last('vendor', _written('vendor') + " AND vendor <> 'Unknown Vendor'")},
  {_last('product_type', _written('product_type') + " AND product_type <> 'General'")},
  {_last('tags', _written('tags'))}, {_last('description', _written('description'))}, {_last('price', 'price <> 0')},
  count(*) AS merged_rows
FROM placed GROUP BY product
"""

PROMPT_KEYWORDS_SQL = f"""
WITH catalog AS (
  SELECT delivery_id, line_no, list_transform(
    regexp_extract_all(concat_ws(' ', title, tags, features), '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)) AS words
  FROM ({CLEAN_CATALOG_SQL})
), counted AS (
  SELECT delivery_id, line_no, word, count(*) AS t FROM (SELECT delivery_id, line_no, unnest(words) AS word FROM catalog)
  GROUP BY ALL
), held AS (
  SELECT word, count(*) AS d FROM counted GROUP BY word
), scored AS (
  SELECT delivery_id, line_no, word, round(t * ln((SELECT count(*) FROM catalog) / d), 6) AS score
  FROM counted JOIN held USING (word)
), best AS (
  SELECT delivery_id, line_no, list(word ORDER BY score DESC, word)[1:5] AS keywords FROM scored WHERE score > 0 GROUP BY ALL
)
SELECT delivery_id, line_no, coalesce(keywords, CAST([] AS VARCHAR[])) AS keywords
FROM catalog LEFT JOIN best USING (delivery_id, line_no)
"""
