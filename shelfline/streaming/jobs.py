"""Streaming jobs over landed delivery logs, feed files and model-call logs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.operators import clean
from shelfline.operators.deliveries import latest_earlier_file_date
from shelfline.sources.tables import FEED_COLUMNS, arrival_key

# Folder name that Spark gives to a null partition value.
_NO_ID = "__HIVE_DEFAULT_PARTITION__"

DELIVERY_LOG_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("feed_file", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("file_date", T.DateType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("declared_rows", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()),
])
FEED_SCHEMA = T.StructType([T.StructField("delivery_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
                           + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[2:]])


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None):
    """A file-stream reader, optionally taking at most ``max_files_per_trigger`` files per batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_delivery(rows: DataFrame) -> DataFrame:
    """The cleaning rules applied to each delivery on its own: first row by line number per pair."""
    kept = clean.first_per_key(rows, ["delivery_id", "title", "sku"], [F.col("line_no")])
    cleaned = clean.normalise(kept)
    return cleaned.select(*clean.CLEAN_COLUMNS)


def ingest_deliveries(spark: SparkSession, feed_landing: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Clean every delivery whose feed rows landed since the last run.

    The stream reads the landed feed files; the checkpoint keeps which of them
    were processed.  Each micro-batch puts its rows into a staging folder per
    delivery (``<out>-staged``), reads the folders of the deliveries it touches,
    cleans each delivery on its own, and overwrites that delivery's partition
    of ``out``.  So a delivery may land in several parts, in any order, a
    replayed batch replaces its own output, and a batch never reads what
    belongs to other deliveries.  ``max_files_per_trigger`` bounds how many
    files one batch takes.

    Rows are gathered by delivery before the write; Spark splits the files of
    a very large delivery and puts small ones together.
    """
    landed = _reader(spark, FEED_SCHEMA, max_files_per_trigger).parquet(feed_landing)
    staged = f"{out.rstrip('/')}-staged"
    # Batches count from 0 again under another checkpoint, which must not replace the parts staged before.
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(f"{run}-{batch_id}")).hint("rebalance", "delivery_id") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery_id", "batch").parquet(staged)
        # One name per delivery of this batch: the driver lists their files anyway.
        folders = [f"{staged}/delivery_id={_NO_ID if row[0] is None else row[0]}"
                   for row in batch.select("delivery_id").distinct().collect()]
        if not folders:
            return
        rows = batch.sparkSession.read.schema(FEED_SCHEMA).option("basePath", staged).parquet(*folders).drop("batch")
        clean_delivery(rows).hint("rebalance", "delivery_id") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery_id").parquet(out)

    _run(landed.writeStream.foreachBatch(process), checkpoint)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.parquet(out)
    return df.withColumn("delivery_id", F.col("delivery_id").cast("bigint")).select(*clean.CLEAN_COLUMNS)


def stream_new_products(spark: SparkSession, feed_landing: str, deliveries: DataFrame,
                        out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Emit each (title, sku) pair once, the first time it arrives in the feed.

    A streaming aggregate per pair keeps, in the state store, the pair's first
    row in arrival order and the first and last micro-batch that saw it
    (``current_timestamp`` is the batch's timestamp in a stream).  In update
    mode each batch returns the pairs it touched; a pair is new exactly when
    its first and last batch are this one.  Each batch writes its new pairs to
    its own folder, replacing any earlier attempt of the same batch, so a
    replay after a failure never emits a pair twice.  Everything runs in the
    JVM; the state holds one small row per pair.  Files are taken in the order
    they land, which is the feed's arrival order; within a batch the arrival
    order of the rows decides.
    """
    rows = _reader(spark, FEED_SCHEMA, max_files_per_trigger).parquet(feed_landing) \
        .select("delivery_id", "line_no", "title", "sku")
    arrived = rows.join(deliveries.select("delivery_id", "arrived_at"), ["delivery_id"], "left")
    arrived = arrived.withColumn("_batch", F.current_timestamp())
    first = F.min(F.struct(*arrival_key(), F.col("delivery_id"), F.col("line_no"), F.col("arrived_at")))
    seen = arrived.groupBy("title", "sku").agg(
        first.alias("first"), F.min("_batch").alias("first_batch"), F.max("_batch").alias("last_batch"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_batch") == F.col("last_batch")).select(
            "first.delivery_id", "first.line_no", "title", "sku", "first.arrived_at")
        new.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(seen.writeStream.outputMode("update").foreachBatch(emit), checkpoint)


def read_new_products(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("delivery_id", "line_no", "title", "sku", "arrived_at")


MARKED_SCHEMA = "delivery_id long, file_date date, late boolean, rows long, batch long"


def classify_late_deliveries(spark: SparkSession, delivery_log: str, feed: DataFrame, out: str, checkpoint: str,
                             max_days: int = 3, max_files_per_trigger: int | None = None) -> None:
    """Mark each landed delivery late when its file date is more than ``max_days`` before
    the latest file date among deliveries that arrived before it; keep its number of feed rows.

    The log lands in arrival order.  Each micro-batch continues from the
    latest file date of the batches before it and writes its own folder of
    ``out``, so a replayed batch replaces its own marks and counts nothing
    twice.  Feed rows are counted once, when their delivery is marked.
    """
    log = _reader(spark, DELIVERY_LOG_SCHEMA, max_files_per_trigger).parquet(delivery_log) \
        .select("delivery_id", "file_date", "arrived_at")

    def mark(batch: DataFrame, batch_id: int) -> None:
        marked = latest_earlier_file_date(batch, ties_by_id=True)
        newest = F.col("newest_before")
        if batch_id > 0:
            earlier = read_marked(batch.sparkSession, out).where(F.col("batch") < batch_id)
            newest = F.greatest(newest, F.lit(earlier.agg(F.max("file_date")).first()[0]).cast("date"))
        late = F.coalesce(F.datediff(newest, "file_date") > max_days, F.lit(False))
        rows = feed.join(batch.select("delivery_id"), "delivery_id", "left_semi") \
            .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows"))
        marked.join(rows, "delivery_id", "left") \
            .select("delivery_id", "file_date", late.alias("late"), F.coalesce("rows", F.lit(0)).alias("rows")) \
            .write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(log.writeStream.foreachBatch(mark), checkpoint)


def read_marked(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(MARKED_SCHEMA).parquet(out)


def volume_by_file_date(marked: DataFrame) -> DataFrame:
    """Deliveries and feed rows per file date, split into on-time and late."""
    return marked.groupBy("file_date").agg(
        F.count_if(~F.col("late")).alias("deliveries"),
        F.sum(F.when(~F.col("late"), F.col("rows")).otherwise(0)).alias("rows"),
        F.count_if(F.col("late")).alias("late_deliveries"),
        F.sum(F.when(F.col("late"), F.col("rows")).otherwise(0)).alias("late_rows"),
    )


MODEL_CALL_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()), T.StructField("run_date", T.DateType()),
    T.StructField("sku", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("provider", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("latency_ms", T.IntegerType()),
    T.StructField("outcome", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("completion", T.StringType()), T.StructField("prompt_tokens", T.IntegerType()),
    T.StructField("completion_tokens", T.IntegerType()),
])


def provider_error_windows(calls: DataFrame, length: str = "60 minutes", slide: str = "15 minutes") -> DataFrame:
    """Calls and errors per provider over sliding windows of call time."""
    w = F.window("requested_at", length, slide)
    agg = calls.groupBy(w.alias("w"), "provider").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("outcome") == F.lit("error")).alias("errors"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "provider", "calls", "errors")


def stream_provider_errors(spark: SparkSession, calls_landing: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Keep the sliding-window alert table up to date from landed model-call files.

    No watermark is set, so a call counts in its windows whenever it is read;
    the complete table is rewritten after each micro-batch, which makes a
    replayed batch harmless.
    """
    calls = _reader(spark, MODEL_CALL_SCHEMA, max_files_per_trigger).parquet(calls_landing)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(provider_error_windows(calls).writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
