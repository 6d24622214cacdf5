"""Queries over the products behind the clean catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import products
from shelfline.plans.catalog import clean_catalog, clean_catalog_with


def unify_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product, uniting clean rows that share a SKU or a barcode."""
    columns = [*products.UNITED_FIELDS, "barcode"]
    return products.unify_products(clean_catalog_with(spark, tables_dir, "arrived_at", columns=columns))


def prompt_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most telling words of every clean product, for its description prompt."""
    return products.prompt_keywords(clean_catalog(spark, tables_dir, ["tags", "features"]))
