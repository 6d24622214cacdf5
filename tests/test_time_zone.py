"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest

from shelfline.plans import (
    catalog, catalog_sql, publishing, publishing_sql, reports, reports_sql, runs, runs_sql, versions, versions_sql,
)
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = {
    "late_deliveries": (reports.late_deliveries, reports_sql.LATE_DELIVERIES_SQL),
    "catalog_as_of": (versions.catalog_as_of, versions_sql.CATALOG_AS_OF_SQL),
    "catalog_upsert": (versions.catalog_upsert, versions_sql.CATALOG_UPSERT_SQL),
    "run_report": (runs.run_report, runs_sql.RUN_REPORT_SQL),
}


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_other_session_zones(spark, small_dir, zone, name):
    query, sql = CASES[name]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        actual = rows_of_spark(query(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(actual, rows_of_duck(duck(small_dir).execute(sql)))


NUMERIC_CASES = {
    "floor_prices": (catalog.floor_prices, catalog_sql.FLOOR_PRICES_SQL),
    "conform_feed_types": (reports.conform_feed_types, reports_sql.CONFORM_FEED_TYPES_SQL),
    "build_listings": (publishing.build_listings, publishing_sql.BUILD_LISTINGS_SQL),
    "provider_health_daily": (runs.provider_health_daily, runs_sql.PROVIDER_HEALTH_DAILY_SQL),
    "price_change_log": (versions.price_change_log, versions_sql.PRICE_CHANGE_LOG_SQL),
}


@pytest.mark.parametrize("name", sorted(NUMERIC_CASES))
def test_same_result_without_ansi_mode(spark, tables_dir, name):
    query, sql = NUMERIC_CASES[name]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        actual = rows_of_spark(query(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(actual, rows_of_duck(duck(tables_dir).execute(sql)))
