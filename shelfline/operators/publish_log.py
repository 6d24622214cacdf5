"""Reports over the log of storefront publish attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.model_calls import repeated_groups

CREATED, REJECTED, ERROR = "created", "rejected", "error"


def publish_summary(attempts: DataFrame) -> DataFrame:
    """Per run date: products attempted, products created at least once and the message."""
    per_product = attempts.groupBy("run_date", "sku", "title").agg(
        F.max(F.col("status") == F.lit(CREATED)).alias("created"))
    out = per_product.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("created")).alias("processed_count"),
    )
    message = F.concat(F.lit("Successfully processed "), F.col("processed_count").cast("string"),
                       F.lit(" products"))
    return out.select("run_date", "total_products", "processed_count", message.alias("message"))


def outcomes_by_vendor(attempts: DataFrame) -> DataFrame:
    s = F.col("status")
    out = attempts.groupBy("run_date", "vendor").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(s == F.lit(CREATED)).alias("created"),
        F.count_if(s == F.lit(REJECTED)).alias("rejected"),
        F.count_if(s == F.lit(ERROR)).alias("errors"),
    )
    return out.withColumn("reject_rate", F.col("rejected") / F.col("attempts"))


def retry_queue(attempts: DataFrame) -> DataFrame:
    """Products whose latest attempt (by time, then id) ended in a transient error."""
    last = F.max(F.struct("attempted_at", "attempt_id", "status", "vendor", "error"))
    per_product = attempts.groupBy("sku", "title").agg(
        last.alias("last"), F.count(F.lit(1)).alias("attempts"))
    due = per_product.where(F.col("last.status") == F.lit(ERROR))
    return due.select("sku", "title", F.col("last.vendor").alias("vendor"),
                      F.col("last.attempted_at").alias("last_attempted_at"),
                      F.col("last.error").alias("last_error"), "attempts")


def duplicate_publish_records(attempts: DataFrame) -> DataFrame:
    created = attempts.where((F.col("status") == F.lit(CREATED)) & F.col("listing_id").isNotNull())
    return repeated_groups(created, ["listing_id"], "attempt_id", "records", "attempt_ids")


def run_report(attempts: DataFrame, calls: DataFrame) -> DataFrame:
    """Per run date with publish attempts: product counts and derived statuses.

    ``generation_status`` comes from that day's model calls; it is null when
    the day had none.
    """
    publish = publish_summary(attempts).drop("message")
    per_product = calls.groupBy("run_date", "sku", "title").agg(
        F.max(F.col("outcome") == F.lit("ok")).alias("ok"))
    gen = per_product.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("called"), F.count_if(F.col("ok")).alias("served"))
    r = publish.join(gen, "run_date", "left")
    gen_status = (F.when(F.col("called").isNull(), F.lit(None).cast("string"))
                  .when(F.col("served") == F.col("called"), F.lit("completed"))
                  .when(F.col("served") == 0, F.lit("failed"))
                  .otherwise(F.lit("partial")))
    pub_status = (F.when(F.col("processed_count") == F.col("total_products"), F.lit("completed"))
                  .when(F.col("processed_count") == 0, F.lit("failed"))
                  .otherwise(F.lit("partial")))
    r = r.select("run_date", "total_products", "processed_count",
                 gen_status.alias("generation_status"), pub_status.alias("publish_status"))
    status = (F.when(F.col("publish_status") == F.lit("failed"), F.lit("failed"))
              .when((F.col("publish_status") == F.lit("completed"))
                    & F.coalesce(F.col("generation_status") == F.lit("completed"), F.lit(True)),
                    F.lit("completed"))
              .otherwise(F.lit("partial")))
    return r.select("run_date", F.date_format("run_date", "yyyyMMdd").alias("report_key"),
                    "total_products", "processed_count", "generation_status", "publish_status",
                    status.alias("status"))


def write_run_reports(report: DataFrame, path: str) -> None:
    """One JSON report per run date, in a folder named by its report key.

    Only the run dates being written are replaced; reports of other dates
    already at ``path`` stay.
    """
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("report_key").json(path)
