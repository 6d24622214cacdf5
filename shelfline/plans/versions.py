"""SKU version queries: current catalog, catalog at a moment, history and changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import versions
from shelfline.plans.catalog import feed_with_arrival
from shelfline.sources.tables import read_deliveries

# The moment the point-in-time catalog is taken at by default (UTC).
DEFAULT_AS_OF = "2026-04-01 00:00:00"


def utc_moment(text: str) -> Column:
    return F.to_timestamp(F.lit(f"{text} +00:00"), "yyyy-MM-dd HH:mm:ss XXX")


def _sku_rows(spark, tables_dir):
    return versions.cleaned_sku_rows(feed_with_arrival(spark, tables_dir))


def catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per SKU: the latest updated version, ties by later arrival."""
    return versions.upsert_catalog(None, _sku_rows(spark, tables_dir)).select(*versions.CATALOG_COLUMNS)


def catalog_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The SKU catalog from deliveries that had arrived by ``as_of`` (UTC text)."""
    return versions.catalog_as_of(feed_with_arrival(spark, tables_dir), utc_moment(as_of))


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each SKU's record with its validity period."""
    return versions.history(_sku_rows(spark, tables_dir))


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change in a SKU's price between consecutive feed lines."""
    return versions.price_changes(_sku_rows(spark, tables_dir))


def delivery_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: SKUs new, changed or unchanged relative to earlier deliveries."""
    return versions.delivery_changes(_sku_rows(spark, tables_dir), read_deliveries(spark, tables_dir))


def catalog_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: SKUs it adds and distinct SKUs known after it."""
    deliveries = read_deliveries(spark, tables_dir)
    return versions.catalog_growth(versions.delivery_changes(_sku_rows(spark, tables_dir), deliveries), deliveries)
