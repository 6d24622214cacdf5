"""Jobs that keep feed rows breaking the product contract away from the catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.text import blank_to_default, is_missing, strip_unicode_space, trim_spaces
from shelfline.functions.time import parse_utc_text
from shelfline.operators import clean, contract
from shelfline.operators.recovery import PLACEHOLDER_SKUS
from shelfline.plans.catalog import feed_with_arrival
from shelfline.sources.storage import fresh_location, write_once
from shelfline.sources.tables import arrival_key, read_deliveries, read_feed_rows, with_arrival

# The quarantine job starts every day at this hour (UTC).
RUN_HOUR = 2
_HOUR_MICROS = 3_600_000_000
# Folder name that Spark gives to a null partition value.
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def last_valid_catalog(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each SKU's latest feed row that meets the whole contract, with contract types.

    Rows that break a rule, or whose title is blank, never replace a good one;
    they are written with their violations to ``out/quarantine``, and the
    catalog to ``out/catalog``.
    """
    out = out or fresh_location(spark, "valid-catalog")
    feed = feed_with_arrival(spark, tables_dir)
    checked = contract.with_violations(feed) \
        .withColumn("valid", (F.size("violations") == 0) & ~is_missing(trim_spaces("title")))
    checked.where(~F.col("valid")).select(*feed.columns, "violations").write.parquet(f"{out}/quarantine")
    fields = [F.col(f"typed_{c}").alias(c) if c in contract.TYPED_COLUMNS else F.col(c) for c in contract.CONTRACT_FIELDS]
    valid = checked.where("valid").select(
        *fields, "delivery_id", "line_no", "arrived_at", parse_utc_text("updated_at").alias("changed_at"))
    latest = clean.first_per_key(valid, ["sku"], [F.col("changed_at"), *arrival_key()], last=True)
    latest.transform(clean.trim_text) \
        .transform(clean.fill_blank, {"vendor": clean.DEFAULT_VENDOR, "product_type": clean.DEFAULT_PRODUCT_TYPE}) \
        .select(*contract.CONTRACT_FIELDS).write.parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def run_date_of(arrived_at: str):
    """UTC date of the first daily run at or after a moment."""
    days = (F.unix_micros(arrived_at) - F.lit(RUN_HOUR * _HOUR_MICROS)) / F.lit(24 * _HOUR_MICROS)
    return F.date_from_unix_date(F.ceil(days).cast("int"))


def quarantine_by_run(feed: DataFrame, deliveries: DataFrame, out: str) -> DataFrame:
    """Write each daily run's quarantined rows to ``out/run_date=...`` and count both sides per run.

    A delivery belongs to the first run after its arrival; rows of deliveries
    missing from the log form a run without a date.  A repeated run replaces
    its own folder only, also when no row of it is quarantined any more.
    """
    spark, attempt = feed.sparkSession, uuid.uuid4().hex
    dated = with_arrival(feed, deliveries).withColumn("run_date", run_date_of("arrived_at"))
    bad = contract.quarantine_flags(dated).where(~F.col("accepted")).select(
        *feed.columns, "reasons", F.lit(attempt).alias("attempt"), "run_date")
    bad.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_date").parquet(out)
    rows = dated.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
    outdated = spark.read.schema(bad.schema).parquet(out).where(F.col("attempt") != attempt).select("run_date").distinct()
    for (run_date,) in outdated.join(rows, outdated["run_date"].eqNullSafe(rows["run_date"]), "left_semi").collect():
        spark.createDataFrame([], bad.drop("run_date").schema).write.mode("overwrite") \
            .parquet(f"{out}/run_date={run_date or _NO_DATE}")
    quarantined = spark.read.schema(bad.schema).parquet(out).where(F.col("attempt") == attempt) \
        .groupBy("run_date").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    both = rows.alias("r").join(quarantined.alias("q"), F.col("r.run_date").eqNullSafe(F.col("q.run_date")), "left")
    count = F.coalesce("quarantined_rows", F.lit(0))
    folder = F.concat(F.lit(f"{out}/run_date="), F.coalesce(F.col("r.run_date").cast("string"), F.lit(_NO_DATE)))
    return both.select("r.run_date", (F.col("rows") - count).alias("accepted_rows"), count.alias("quarantined_rows"),
                       F.when(count > 0, folder).alias("quarantine_path"))


def quarantine_job_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Accepted and quarantined rows of each daily run, with the place of its quarantined rows."""
    return quarantine_by_run(read_feed_rows(spark, tables_dir), read_deliveries(spark, tables_dir),
                             out or fresh_location(spark, "quarantine-runs"))


def quarantine_followup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every quarantined feed line with the first later delivery that corrected it.

    A correction is an accepted row of the same SKU in a later delivery.  Lines
    whose SKU is missing or a placeholder identify no product and stay
    uncorrected.  Uncorrected lines are written to ``out``, one folder per vendor.
    """
    out = out or fresh_location(spark, "uncorrected-lines")
    feed = feed_with_arrival(spark, tables_dir).select(*[c for c in contract.CONTRACT_FIELDS], "delivery_id", "line_no", "arrived_at")
    vendor = blank_to_default(trim_spaces("vendor"), clean.DEFAULT_VENDOR)
    flagged = write_once(contract.quarantine_flags(feed).select(
        "delivery_id", "line_no", "arrived_at", "sku", vendor.alias("vendor"), "accepted", "reasons"), "flagged-lines")
    named = (strip_unicode_space("sku") != "") & ~F.col("sku").isin(*PLACEHOLDER_SKUS)
    good = F.when(F.col("accepted"), F.struct("line_no"))
    # One row per SKU and delivery is what has to be put in order.
    per_delivery = flagged.where(named).groupBy("sku", "delivery_id", "arrived_at").agg(
        F.min(good)["line_no"].alias("good_line"), F.count_if(~F.col("accepted")).alias("bad_lines"))
    later = Window.partitionBy("sku").orderBy(F.col("arrived_at").asc_nulls_last(), "delivery_id") \
        .rowsBetween(1, Window.unboundedFollowing)
    correction = F.when(F.col("good_line").isNotNull(), F.struct("delivery_id", "good_line", "arrived_at"))
    corrected = per_delivery.withColumn("next", F.first(correction, ignorenulls=True).over(later)) \
        .where((F.col("bad_lines") > 0) & F.col("next").isNotNull()).select(
            "sku", "delivery_id", F.col("next.delivery_id").alias("corrected_by"),
            F.col("next.good_line").alias("corrected_line"), F.col("next.arrived_at").alias("corrected_at"))
    quarantined = flagged.where(~F.col("accepted")).drop("accepted", "arrived_at").dropDuplicates(["delivery_id", "line_no"])
    lines = write_once(quarantined.join(corrected, ["sku", "delivery_id"], "left").select(
        "delivery_id", "line_no", "vendor", "sku", "reasons", "corrected_by", "corrected_line", "corrected_at"), "quarantine-followup")
    lines.where("corrected_by IS NULL").select("delivery_id", "line_no", "sku", "reasons", "vendor") \
        .hint("rebalance", "vendor").write.partitionBy("vendor").parquet(out)
    return lines
