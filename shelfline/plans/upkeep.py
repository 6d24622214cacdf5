"""Queries that keep the catalog, its descriptions and the storefront in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import lineage, recovery, storefront
from shelfline.plans.catalog import clean_catalog, feed_with_arrival
from shelfline.plans.publishing import choose_descriptions
from shelfline.sources.tables import read_deliveries, read_feed_rows, read_table


def recover_blank_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean products with a missing vendor or type taken from other feed rows of their SKU."""
    return recovery.recover_blank_fields(feed_with_arrival(spark, tables_dir))


def description_refresh_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU: whether it needs a first description, a new one, or none."""
    return lineage.description_refresh_plan(feed_with_arrival(spark, tables_dir),
                                            read_table(spark, tables_dir, "model_calls"))


def listing_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each storefront listing with its publishing run, description source and feed line."""
    return lineage.listing_lineage(
        read_table(spark, tables_dir, "storefront_listings"), read_table(spark, tables_dir, "publish_attempts"),
        choose_descriptions(spark, tables_dir), read_feed_rows(spark, tables_dir), read_deliveries(spark, tables_dir))


def storefront_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each listing stays in the storefront, and why not."""
    return storefront.cleanup(clean_catalog(spark, tables_dir, ["vendor"]),
                              read_table(spark, tables_dir, "storefront_listings"))
