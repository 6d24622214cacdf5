"""Checks on the delivery log: line counts, resent files and late files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import strip_unicode_space
from shelfline.functions.time import utc_date
from shelfline.sources.tables import FEED_TEXT_COLUMNS


def reconciliation(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Declared line counts against distinct line numbers received, per delivery."""
    lines = feed.select("delivery_id", "line_no").distinct() \
        .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("received_lines"))
    log = deliveries.select("delivery_id", "feed_file", "declared_rows")
    j = lines.join(log, ["delivery_id"], "right")
    got = F.coalesce(F.col("received_lines"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
              .when(got == F.col("declared_rows"), F.lit("match"))
              .when(got < F.col("declared_rows"), F.lit("short")).otherwise(F.lit("over")))
    return j.select("delivery_id", "feed_file", "declared_rows", got.alias("received_lines"),
                    status.alias("status"))


def resent_files(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Files delivered more than once and whether every delivery holds the same lines.

    All deliveries of a file hold the same set of distinct lines exactly when
    every distinct line of the file occurs in all of them.  Lines are compared
    through a SHA-256 of their JSON text (line number and all text columns,
    nulls kept distinct), so the shuffle carries digests instead of whole rows.
    """
    files = deliveries.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"),
    ).where(F.col("deliveries") > 1)
    resent = deliveries.select("delivery_id", "feed_file").join(files.select("feed_file"), "feed_file", "left_semi")
    line = F.sha2(F.to_json(F.struct("line_no", *FEED_TEXT_COLUMNS)), 256)
    lines = feed.select("delivery_id", line.alias("line")).join(resent, ["delivery_id"], "inner") \
        .distinct()
    per_line = lines.groupBy("feed_file", "line").agg(F.count(F.lit(1)).alias("holders"))
    j = files.join(per_line, "feed_file", "left")
    agg = j.groupBy("feed_file", "deliveries", "first_arrived_at", "last_arrived_at").agg(
        F.coalesce(F.min(F.col("holders") == F.col("deliveries")), F.lit(True)).alias("identical"))
    return agg.select("feed_file", "deliveries", "first_arrived_at", "last_arrived_at", "identical")


def latest_earlier_file_date(deliveries: DataFrame, ties_by_id: bool = False) -> DataFrame:
    """Each delivery with ``newest_before``: the latest file date among earlier arrivals.

    Deliveries that arrived at the same moment don't count as earlier, unless
    ``ties_by_id`` puts them in the order of their ids.  The running maximum
    is computed in two levels: within each arrival day, and across days over
    one row per day, so no single task sees the whole log.
    """
    d = deliveries.withColumn("_day", utc_date("arrived_at")).withColumn("_t", F.unix_micros("arrived_at"))
    if ties_by_id:
        in_day = Window.partitionBy("_day").orderBy("_t", "delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    else:
        in_day = Window.partitionBy("_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_day", F.max("file_date").over(in_day))
    days = d.groupBy("_day").agg(F.max("file_date").alias("_day_max"))
    across = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.max("_day_max").over(across).alias("_before_day"))
    d = d.join(days, ["_day"], "inner")
    newest = F.greatest(F.col("_in_day"), F.col("_before_day"))
    return d.withColumn("newest_before", newest).drop("_day", "_t", "_in_day", "_before_day")


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that arrived a day or more after their file date, and how many newer files overtook them.

    Newer files of earlier arrival days are counted per (arrival day, file
    date): each such group of late deliveries is expanded over the file dates
    between its own and the latest that arrived before it.  Single deliveries
    are compared only within one arrival day.
    """
    days_late = F.datediff(utc_date("arrived_at"), F.col("file_date"))
    late = latest_earlier_file_date(deliveries).withColumn("days_late", days_late.cast("int")) \
        .where(F.col("days_late") >= 1).withColumn("day", utc_date("arrived_at"))
    groups = late.groupBy("day", "file_date").agg(F.max("newest_before").alias("newest")) \
        .where(F.col("newest") > F.col("file_date"))
    probes = groups.select("day", F.col("file_date").alias("late_date"),
                           F.explode(F.sequence(F.date_add("file_date", 1), "newest")).alias("file_date"))
    arrived = deliveries.groupBy(utc_date("arrived_at").alias("other_day"), "file_date").agg(F.count(F.lit(1)).alias("n"))
    earlier_days = probes.join(arrived, "file_date").where(F.col("other_day") < F.col("day")) \
        .groupBy("day", F.col("late_date").alias("file_date")).agg(F.sum("n").alias("before_day"))
    others = deliveries.select(utc_date("arrived_at").alias("day"), F.col("arrived_at").alias("other_arrived"),
                               F.col("file_date").alias("other_date"))
    same_day = late.select("delivery_id", "day", "arrived_at", "file_date").join(others, "day") \
        .where((F.col("other_date") > F.col("file_date")) & (F.col("other_arrived") < F.col("arrived_at"))) \
        .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("in_day"))
    out = late.join(earlier_days, ["day", "file_date"], "left").join(same_day, "delivery_id", "left")
    overtaken = F.coalesce("before_day", F.lit(0)) + F.coalesce("in_day", F.lit(0))
    return out.select("delivery_id", "feed_file", "file_date", "arrived_at", "days_late",
                      overtaken.cast("bigint").alias("overtaken_by"))


def vendor_name_variants(feed: DataFrame) -> DataFrame:
    """Vendor keys (trimmed of any white space, lower-cased) written in several raw spellings."""
    key = F.lower(strip_unicode_space("vendor"))
    spelled = feed.where(F.col("vendor").isNotNull()).select(key.alias("vendor_key"), "vendor") \
        .where(F.col("vendor_key") != F.lit(""))
    per_spelling = spelled.groupBy("vendor_key", "vendor").agg(F.count(F.lit(1)).alias("n"))
    # Spellings are counted per key first; lists are built only for keys with two or more.
    sizes = per_spelling.groupBy("vendor_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows")).where(F.col("spellings") >= 2)
    varied = per_spelling.join(sizes.select("vendor_key"), "vendor_key", "left_semi")
    lists = varied.groupBy("vendor_key").agg(F.array_sort(F.collect_list("vendor")).alias("variants"))
    return lists.join(sizes, "vendor_key", "inner").select("vendor_key", "variants", "rows")
