"""Readers for the catalog tables and the arrival order of feed rows.

Tables are Parquet datasets named ``<tables_dir>/<name>.parquet``.  Readers
return lazy DataFrames; callers select the columns they need so the scan reads
only those (Parquet column pruning) and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Columns of a delivered feed line, all text exactly as read from the file.
FEED_TEXT_COLUMNS = [
    "title", "sku", "vendor", "product_type", "tags", "price", "description", "features",
    "inventory_quantity", "weight", "requires_shipping", "taxable", "barcode", "images", "updated_at",
]
FEED_COLUMNS = ["delivery_id", "line_no", *FEED_TEXT_COLUMNS]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_rows")


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_deliveries")


def with_arrival(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attach each feed row's delivery ``arrived_at`` (null when the delivery is unknown).

    The delivery log has one row per file; Spark broadcasts it while it is small.
    """
    log = deliveries.select("delivery_id", "arrived_at")
    return feed.join(log, ["delivery_id"], "left")


def arrival_key(prefix: str = "") -> list[Column]:
    """Sort key of arrival order: the delivery's arrival time, delivery id, line number.

    Rows of a delivery missing from the delivery log sort last.
    """
    return [
        F.col(f"{prefix}arrived_at").isNull().alias("_absent"),
        F.col(f"{prefix}arrived_at").alias("_arrived_at"),
        F.col(f"{prefix}delivery_id").alias("_delivery_id"),
        F.col(f"{prefix}line_no").alias("_line_no"),
    ]
