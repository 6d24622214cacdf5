"""The stored SKU catalog: merge deliveries into it, and take faulty ones back.

The catalog is kept in releases (see :mod:`shelfline.plans.releases`); beside
them, ``withdrawn`` lists the deliveries that were taken back, which later
merges leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import versions
from shelfline.plans import releases
from shelfline.sources.files import read_catalog
from shelfline.sources.storage import fresh_location, write_once
from shelfline.sources.tables import read_deliveries, read_feed_rows, with_arrival

RECORD = [c for c in versions.CATALOG_COLUMNS if c != "sku"]


def _without_withdrawn(spark: SparkSession, root: str, feed: DataFrame) -> DataFrame:
    withdrawn = read_catalog(spark, f"{root}/withdrawn")
    return feed if withdrawn is None else feed.join(withdrawn.select("delivery_id").distinct(), "delivery_id", "left_anti")


def merge_feed(root: str, feed: DataFrame, deliveries: DataFrame, release_id: str) -> DataFrame:
    """Merge feed rows into the SKU catalog at ``root`` and release it; withdrawn deliveries stay out."""
    spark = feed.sparkSession
    stored = releases.read_current(spark, root) if releases.current_release(spark, root) else None
    incoming = versions.cleaned_sku_rows(with_arrival(_without_withdrawn(spark, root, feed), deliveries))
    releases.release(versions.upsert_catalog(stored, incoming), root, release_id)
    return releases.read_current(spark, root)


def withdraw(root: str, feed: DataFrame, deliveries: DataFrame, delivery_id: int) -> DataFrame:
    """Take a delivery back from the SKU catalog at ``root``; returns what that changed.

    Each SKU whose row came from the delivery is restored to the winner among
    all other deliveries, or removed if no other has it.  The delivery is noted
    first, so a merge after a stop halfway leaves it out as well; withdrawing
    again finishes the work, or changes nothing.
    """
    spark = feed.sparkSession
    catalog = releases.read_current(spark, root)
    spark.createDataFrame([(delivery_id,)], "delivery_id long").write.mode("append").parquet(f"{root}/withdrawn")
    hit = write_once(catalog.where(F.col("delivery_id") == delivery_id).select("sku"), "withdrawn-skus")
    others = _without_withdrawn(spark, root, feed).join(hit, "sku", "left_semi")
    winners = write_once(versions.upsert_catalog(None, versions.cleaned_sku_rows(with_arrival(others, deliveries))), "restored")
    if not hit.isEmpty():
        kept = catalog.join(hit, "sku", "left_anti").select(*winners.columns)
        releases.release(kept.unionByName(winners), root, f"without-{delivery_id}")
    restored = winners.select("sku", F.lit("restore").alias("action"), *RECORD)
    return hit.join(restored, "sku", "left").withColumn("action", F.coalesce("action", F.lit("remove")))


def withdraw_delivery(spark: SparkSession, tables_dir: str, delivery_id: int | None = None, root: str | None = None) -> DataFrame:
    """Merge the feed into a SKU catalog, then take one delivery back: by default the latest to arrive."""
    root = root or fresh_location(spark, "sku-catalog")
    feed, deliveries = read_feed_rows(spark, tables_dir), read_deliveries(spark, tables_dir)
    merge_feed(root, feed, deliveries, "merged")
    if delivery_id is None:
        delivery_id = deliveries.agg(F.max(F.struct("arrived_at", "delivery_id"))["delivery_id"]).first()[0]
    return withdraw(root, feed, deliveries, delivery_id)
