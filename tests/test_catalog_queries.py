"""The feed-cleaning queries agree with their SQL statements on real and odd tables."""

from __future__ import annotations

import pytest

from shelfline.plans import catalog, catalog_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = [
    (catalog.dedupe_feed, catalog_sql.DEDUPE_FEED_SQL),
    (catalog.clean_catalog, catalog_sql.CLEAN_CATALOG_SQL),
    (catalog.trim_text, catalog_sql.TRIM_TEXT_SQL),
    (catalog.fill_blank_defaults, catalog_sql.FILL_BLANK_DEFAULTS_SQL),
    (catalog.floor_prices, catalog_sql.FLOOR_PRICES_SQL),
    (catalog.derive_features, catalog_sql.DERIVE_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, tables_dir, query, sql):
    actual = rows_of_spark(query(spark, tables_dir))
    expected = rows_of_duck(duck(tables_dir).execute(sql))
    assert_same_rows(actual, expected)
