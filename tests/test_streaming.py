"""Streaming jobs over files dropped in several runs, with restarts and a run that finds nothing."""

from __future__ import annotations

import pathlib
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.plans import catalog_sql
from shelfline.sources.tables import read_deliveries, read_feed_rows, read_table
from shelfline.streaming import jobs, results_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck


def drops(deliveries, n=3):
    return deliveries.withColumn("drop", F.ntile(n).over(Window.orderBy("arrived_at", "delivery_id")))


def test_incremental_ingest_processes_each_delivery_once(spark, tables_dir):
    base = tempfile.mkdtemp(prefix="ingest-")
    # The delivery log plays no part, so feed rows may land after their log entry.
    ids = drops(read_deliveries(spark, tables_dir)).select("delivery_id", "drop")
    feed = read_feed_rows(spark, tables_dir).join(ids, "delivery_id", "left").fillna(3, ["drop"])
    for d in (1, 2, 3, None, None):
        if d is not None:
            feed.where(F.col("drop") == d).drop("drop").write.mode("append").parquet(f"{base}/feed")
        jobs.ingest_deliveries(spark, f"{base}/feed", f"{base}/out", f"{base}/ckpt")
    got = rows_of_spark(jobs.read_ingested(spark, f"{base}/out"))
    want = rows_of_duck(duck(tables_dir).execute(results_sql.INCREMENTAL_CATALOG_INGEST_SQL))
    assert_same_rows(got, want)


def test_delivery_landing_in_parts_and_replayed_batch(spark):
    base = tempfile.mkdtemp(prefix="parts-")
    text = {c: None for c in jobs.FEED_SCHEMA.names[2:]}
    def land(rows):
        made = [{**text, "delivery_id": d, "line_no": n, "title": t, "sku": "S"} for d, n, t in rows]
        spark.createDataFrame(made, jobs.FEED_SCHEMA).write.mode("append").parquet(f"{base}/feed")
    def ingested(checkpoint):
        jobs.ingest_deliveries(spark, f"{base}/feed", f"{base}/out", f"{base}/{checkpoint}")
        return sorted((r.delivery_id, r.line_no, r.title) for r in jobs.read_ingested(spark, f"{base}/out").collect())
    land([(1, 5, "A"), (1, 6, "B"), (2, 2, "C")])
    assert ingested("first") == [(1, 5, "A"), (1, 6, "B"), (2, 2, "C")]
    land([(1, 2, "A"), (1, 3, "D")])  # an earlier line of the same product arrives later
    whole = [(1, 2, "A"), (1, 3, "D"), (1, 6, "B"), (2, 2, "C")]
    assert ingested("first") == whole
    assert ingested("replayed from nothing") == whole
    files = list(pathlib.Path(f"{base}/out/delivery_id=1").glob("*.parquet"))
    assert len(files) == 1


def test_new_products_are_emitted_once_across_runs(spark, small_dir):
    base = tempfile.mkdtemp(prefix="new-")
    deliveries = read_deliveries(spark, small_dir)
    ids = drops(deliveries).select("delivery_id", "drop")
    feed = read_feed_rows(spark, small_dir).join(ids, "delivery_id")
    for d in (1, 2, 3, None):
        if d is not None:
            feed.where(F.col("drop") == d).drop("drop").write.mode("append").parquet(f"{base}/feed")
        jobs.stream_new_products(spark, f"{base}/feed", deliveries, f"{base}/out", f"{base}/ckpt")
    got = rows_of_spark(jobs.read_new_products(spark, f"{base}/out"))
    want = rows_of_duck(duck(small_dir).execute(results_sql.STREAM_NEW_PRODUCTS_SQL))
    assert_same_rows(got, want)
    first = rows_of_duck(duck(small_dir).execute(
        f"SELECT delivery_id, line_no, title, sku FROM ({catalog_sql.DEDUPE_FEED_SQL})"))
    assert_same_rows([g[:4] for g in got], first)


def test_late_files_and_sliding_windows(spark, small_dir):
    base = tempfile.mkdtemp(prefix="late-")
    log = drops(read_deliveries(spark, small_dir), 2)
    for d in (1, 2, None):
        if d is not None:
            log.where(F.col("drop") == d).drop("drop").write.mode("append").parquet(f"{base}/log")
        jobs.classify_late_deliveries(spark, f"{base}/log", read_feed_rows(spark, small_dir), f"{base}/out",
                                      f"{base}/ckpt")
    got = rows_of_spark(jobs.volume_by_file_date(jobs.read_marked(spark, f"{base}/out")))
    want = rows_of_duck(duck(small_dir).execute(results_sql.FEED_VOLUME_BY_FILE_DATE_STREAM_SQL))
    assert_same_rows(got, want)

    calls = read_table(spark, small_dir, "model_calls")
    late_first = calls.where(F.col("run_date") >= F.lit("2026-03-01").cast("date"))
    early_last = calls.where(F.col("run_date") < F.lit("2026-03-01").cast("date"))
    for part in (late_first, early_last):
        part.write.mode("append").parquet(f"{base}/calls")
        jobs.stream_provider_errors(spark, f"{base}/calls", f"{base}/windows", f"{base}/ckpt2")
    got = rows_of_spark(spark.read.parquet(f"{base}/windows"))
    want = rows_of_duck(duck(small_dir).execute(results_sql.PROVIDER_ERRORS_SLIDING_STREAM_SQL))
    assert_same_rows(got, want)


def test_one_file_per_batch_gives_the_same_results(spark, small_dir):
    base = tempfile.mkdtemp(prefix="small-batches-")
    read_feed_rows(spark, small_dir).repartition(3).write.parquet(f"{base}/feed")
    jobs.ingest_deliveries(spark, f"{base}/feed", f"{base}/out", f"{base}/ckpt", max_files_per_trigger=1)
    got = rows_of_spark(jobs.read_ingested(spark, f"{base}/out"))
    want = rows_of_duck(duck(small_dir).execute(results_sql.INCREMENTAL_CATALOG_INGEST_SQL))
    assert_same_rows(got, want)

    calls = read_table(spark, small_dir, "model_calls")
    calls.repartition(4).write.parquet(f"{base}/calls")
    jobs.stream_provider_errors(spark, f"{base}/calls", f"{base}/windows", f"{base}/ckpt2",
                                max_files_per_trigger=1)
    got = rows_of_spark(spark.read.parquet(f"{base}/windows"))
    want = rows_of_duck(duck(small_dir).execute(results_sql.PROVIDER_ERRORS_SLIDING_STREAM_SQL))
    assert_same_rows(got, want)
