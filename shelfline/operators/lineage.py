"""Relate listings and descriptions to the feed rows and runs behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import strip_unicode_space
from shelfline.functions.time import utc_date
from shelfline.operators.clean import clean_rows, derive_features, first_per_key
from shelfline.operators.sequences import previous_value
from shelfline.sources.tables import arrival_key

# What a description is written from.
DESCRIBED_FIELDS = ("title", "vendor", "product_type", "features")


def description_refresh_plan(feed_with_arrival: DataFrame, calls: DataFrame) -> DataFrame:
    """Per SKU: ``describe`` when it never had a model description, ``refresh`` when its text
    changed since the last one, else ``keep``.

    ``changed_at`` is the arrival of the row that began the SKU's current
    text, so a new price or a row loaded twice asks for nothing.
    """
    rows = feed_with_arrival.where(F.col("sku").isNotNull()) \
        .transform(clean_rows).transform(derive_features) \
        .select("sku", "delivery_id", "line_no", "arrived_at", F.struct(*DESCRIBED_FIELDS).alias("text"))
    compared = previous_value(rows, "sku", "text")
    began = compared.where(~F.col("has_prev") | ~F.col("text").eqNullSafe(F.col("prev")))
    current = first_per_key(began.select("sku", "delivery_id", "line_no", "arrived_at"), ["sku"], arrival_key(), last=True) \
        .select("sku", F.col("arrived_at").alias("changed_at"))
    described = calls.where((F.col("outcome") == "ok") & (strip_unicode_space("completion") != "")) \
        .groupBy("sku").agg(F.max("requested_at").alias("described_at"))
    action = (F.when(F.col("described_at").isNull(), "describe")
              .when(F.col("described_at") >= F.col("changed_at"), "keep").otherwise("refresh"))
    return current.join(described, "sku", "left").select("sku", "changed_at", "described_at", action.alias("action"))


def latest_line_before(questions: DataFrame, feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For each (id, sku, at): the SKU's last feed line that had arrived by ``at``; ids without one are left out.

    Feed lines and questions of a SKU meet per arrival day; what earlier days
    knew comes from one row per SKU and day.  So a SKU that every file holds
    is never ordered by a single task.
    """
    arrived = feed.groupBy("sku", "delivery_id").agg(F.max("line_no").alias("line_no")) \
        .join(deliveries.select("delivery_id", "arrived_at", "feed_file"), "delivery_id")
    line = F.struct("arrived_at", "delivery_id", "line_no", "feed_file")
    events = arrived.select("sku", F.col("arrived_at").alias("at"), line.alias("line")) \
        .unionByName(questions.select("id", "sku", "at"), allowMissingColumns=True) \
        .where(F.col("sku").isNotNull()).withColumn("day", utc_date("at"))
    by_time = Window.partitionBy("sku", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_days = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("sku", "day").agg(F.max("line").alias("line")) \
        .select("sku", "day", F.max("line").over(earlier_days).alias("before"))
    answered = events.withColumn("today", F.max("line").over(by_time)).where(F.col("id").isNotNull()) \
        .join(days, ["sku", "day"]).select("id", F.coalesce("today", "before").alias("line"))
    return answered.where(F.col("line").isNotNull()).select("id", "line.delivery_id", "line.line_no", "line.feed_file")


def listing_lineage(listings: DataFrame, attempts: DataFrame, descriptions: DataFrame, feed: DataFrame,
                    deliveries: DataFrame) -> DataFrame:
    """Each listing with the attempt that created it, its description's source and the feed line known then.

    ``descriptions`` has (run_date, sku, title, source).  What can't be traced is null.
    """
    created = attempts.where((F.col("status") == "created") & F.col("listing_id").isNotNull()) \
        .select("listing_id", "attempted_at", "attempt_id", "run_date", "sku", "title")
    made = first_per_key(created, ["listing_id"], [F.col("attempted_at"), F.col("attempt_id")]).alias("made")
    chosen = descriptions.select("run_date", "sku", "title", "source").alias("chosen")
    same = [F.col(f"made.{c}").eqNullSafe(F.col(f"chosen.{c}")) for c in ("run_date", "sku", "title")]
    sourced = made.join(chosen, same, "left").select("made.*", F.col("source").alias("description_source"))
    lines = latest_line_before(made.select(F.col("listing_id").alias("id"), "sku", F.col("attempted_at").alias("at")),
                               feed, deliveries).withColumnRenamed("id", "listing_id")
    return listings.select("listing_id").join(sourced, "listing_id", "left").join(lines, "listing_id", "left") \
        .select("listing_id", "attempt_id", "run_date", "sku", "description_source", "delivery_id", "line_no", "feed_file")
