"""SKU versions across deliveries: current catalog, point-in-time catalog, history, changes.

Rows are cleaned by the per-row cleaning rules (no deduplication) and carry
their delivery's ``arrived_at``.  Arrival order is (arrival time, delivery id,
line number), with rows of unknown deliveries last.

Comparisons with the previous row of a SKU and version numbers use the
split look-backs of :mod:`shelfline.operators.sequences`, so a SKU shared by
many products (such as ``N/A``) never sends all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.time import parse_utc_text, utc_date
from shelfline.operators.clean import clean_rows
from shelfline.operators.sequences import chunk_previous, number_in_order, previous_value
from shelfline.sources.tables import arrival_key

# Fields that make up a SKU's product record.
RECORD_FIELDS = ("title", "vendor", "product_type", "tags", "price", "description")
CATALOG_COLUMNS = ["sku", "title", "vendor", "product_type", "tags", "price", "description",
                   "updated_at", "delivery_id", "line_no"]


def cleaned_sku_rows(feed_with_arrival: DataFrame) -> DataFrame:
    """Feed rows with a SKU, cleaned row by row, ``updated_at`` read as a UTC timestamp."""
    rows = feed_with_arrival.where(F.col("sku").isNotNull())
    return clean_rows(rows).withColumn("updated_at", parse_utc_text("updated_at"))


def _latest_per_sku(rows: DataFrame) -> DataFrame:
    """One row per SKU: latest ``updated_at`` (null oldest), ties by later arrival."""
    payload = [c for c in CATALOG_COLUMNS if c not in ("sku", "updated_at", "delivery_id", "line_no")]
    best = F.max(F.struct(F.col("updated_at"), *arrival_key(), *[F.col(c) for c in payload]))
    out = rows.groupBy("sku").agg(best.alias("w"))
    return out.select(
        "sku", *[F.col(f"w.{c}").alias(c) for c in payload],
        F.col("w.updated_at").alias("updated_at"),
        F.col("w._delivery_id").alias("delivery_id"), F.col("w._line_no").alias("line_no"),
        F.col("w._arrived_at").alias("arrived_at"),
    )


def upsert_catalog(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge cleaned SKU rows into a stored catalog: insert new SKUs, replace changed ones.

    The winner per SKU is a maximum over a total order, so merging is
    idempotent and independent of delivery order: applying the same rows again
    changes nothing.  The result keeps ``arrived_at`` for later merges.
    """
    cols = [*CATALOG_COLUMNS, "arrived_at"]
    rows = incoming.select(*cols)
    if stored is not None:
        rows = rows.unionByName(stored.select(*cols))
    return _latest_per_sku(rows).select(*cols)


def catalog_as_of(feed_with_arrival: DataFrame, as_of: Column) -> DataFrame:
    """The SKU catalog using only deliveries that had arrived by ``as_of``."""
    arrived = feed_with_arrival.where(F.col("arrived_at") <= as_of)
    return upsert_catalog(None, cleaned_sku_rows(arrived)).select(*CATALOG_COLUMNS)


def price_changes(sku_rows: DataFrame) -> DataFrame:
    """One row per row whose price differs from the SKU's previous row."""
    rows = sku_rows.select("sku", "delivery_id", "line_no", "arrived_at", "price")
    p = previous_value(rows, "sku", "price")
    changed = p.where(F.col("has_prev") & (F.col("price") != F.col("prev")))
    pct = F.when(F.col("prev") != F.lit(0.0),
                 (F.col("price") - F.col("prev")) / F.col("prev") * F.lit(100.0))
    return changed.select("sku", "delivery_id", "line_no", "arrived_at",
                          F.col("prev").alias("old_price"), F.col("price").alias("new_price"),
                          pct.alias("change_pct"))


def history(sku_rows: DataFrame) -> DataFrame:
    """Every version of each SKU's record with the period during which it was current."""
    rows = sku_rows.select("sku", "delivery_id", "line_no", "arrived_at",
                           F.struct(*RECORD_FIELDS).alias("rec"))
    p = previous_value(rows, "sku", "rec")
    starts = p.where(~F.col("has_prev") | ~F.col("rec").eqNullSafe(F.col("prev"))).drop("prev", "has_prev")
    v = number_in_order(starts, "sku")
    return v.select(
        "sku", F.col("seq").cast("int").alias("version"),
        *[F.col(f"rec.{c}").alias(c) for c in RECORD_FIELDS],
        F.col("arrived_at").alias("valid_from"), F.col("next_arrived_at").alias("valid_to"),
        F.col("is_last").alias("is_current"),
    )


def delivery_changes(sku_rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery: SKUs it adds, changes or repeats unchanged relative to earlier deliveries."""
    last = sku_rows.groupBy("sku", "delivery_id").agg(
        F.max(F.struct("line_no", *RECORD_FIELDS)).alias("_last"),
        F.max("arrived_at").alias("_arrived_at"),
    ).select("sku", "delivery_id", "_arrived_at",
             F.struct(*[F.col(f"_last.{c}") for c in RECORD_FIELDS]).alias("rec"))
    compared = chunk_previous(last, "sku", "rec")
    same = F.col("rec").eqNullSafe(F.col("prev"))
    counts = compared.groupBy("delivery_id").agg(
        F.count_if(~F.col("has_prev")).alias("new_skus"),
        F.count_if(F.col("has_prev") & ~same).alias("changed_skus"),
        F.count_if(F.col("has_prev") & same).alias("unchanged_skus"),
    )
    out = deliveries.select("delivery_id").join(counts, "delivery_id", "left")
    return out.select("delivery_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("new_skus", "changed_skus", "unchanged_skus")])


def catalog_growth(changes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery in arrival order: SKUs it adds and distinct SKUs known after it.

    The running total is taken in two levels, within each arrival day and
    across days over one row per day, so no single task sees the whole log.
    """
    j = deliveries.select("delivery_id", "arrived_at").join(changes, "delivery_id", "inner") \
        .withColumn("_day", utc_date("arrived_at"))
    in_day = Window.partitionBy("_day").orderBy("arrived_at", "delivery_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("_in_day", F.sum("new_skus").over(in_day))
    days = j.groupBy("_day").agg(F.sum("new_skus").alias("_day_new"))
    across = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.coalesce(F.sum("_day_new").over(across), F.lit(0)).alias("_before"))
    out = j.join(days, "_day", "inner")
    return out.select("delivery_id", "arrived_at", "new_skus",
                      (F.col("_before") + F.col("_in_day")).cast("bigint").alias("known_skus"))
