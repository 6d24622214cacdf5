"""Library parts used outside the registered queries: CSV-fed cleaning, typed catalog, reports."""

from __future__ import annotations

import datetime
import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from shelfline.operators import clean, contract, deliveries, publish_log, quality
from shelfline.plans import jobs, releases
from shelfline.plans.catalog import clean_catalog
from shelfline.sources import files
from shelfline.sources.tables import read_deliveries, read_feed_rows, read_table, with_arrival
from tests.compare import assert_same_rows, rows_of_spark


def test_cleaning_job_over_delivered_csv_files(spark, small_dir):
    base = tempfile.mkdtemp(prefix="csv-job-")
    feed = read_feed_rows(spark, small_dir)
    feed.write.partitionBy("delivery_id").options(**files.CSV_OPTIONS).csv(f"{base}/landing")
    deliveries = read_deliveries(spark, small_dir)
    run = jobs.clean_catalog_from_csv(spark, f"{base}/landing", deliveries, f"{base}/out")
    # CSV keeps everything but empty strings, which come back as null.
    as_read = feed.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                            for c, t in feed.dtypes])
    expected = rows_of_spark(clean.clean_catalog(with_arrival(as_read, deliveries)))
    assert run.rows == len(expected)
    assert_same_rows(rows_of_spark(releases.read_current(spark, f"{base}/out")), expected)


def test_typed_catalog_has_contract_types(spark, small_dir):
    typed = contract.to_contract_types(read_feed_rows(spark, small_dir))
    assert typed.schema == contract.contract_schema()
    partial = contract.to_contract_types(spark.createDataFrame([("A", "1.5", "x")], "title string, price string, extra string"))
    row = partial.first()
    assert (row.title, row.price, row.sku, row.images) == ("A", 1.5, None, None)
    assert "extra" not in partial.columns


def test_observed_quality_and_ordered_preview(spark, small_dir):
    clean_rows = clean_catalog(spark, small_dir)
    observed, obs = quality.observe_quality(clean_rows)
    observed.write.format("noop").mode("overwrite").save()
    counts = obs.get
    report = quality.quality_report(clean_rows).first()
    assert (counts["total_products"], counts["missing_titles"], counts["missing_vendors"]) == tuple(report)[:3]
    first = quality.preview(clean_rows, order_by=["delivery_id", "line_no"]).collect()
    again = quality.preview(clean_rows, order_by=["delivery_id", "line_no"]).collect()
    assert first == again and len(first) == 5


def test_trim_all_white_space(spark):
    # Made-up values with tabs and no-break spaces around them.
    df = spark.createDataFrame([("\t Lamp ", " Acme\t")], "title string, vendor string")
    spaces = clean.trim_text(df).first()
    every = clean.trim_text(df, whitespace="all").first()
    assert tuple(spaces) == ("\t Lamp ", "Acme\t")
    assert tuple(every) == ("Lamp", "Acme")


def test_run_reports_are_written_per_run_date(spark, small_dir):
    report = publish_log.run_report(read_table(spark, small_dir, "publish_attempts"),
                                    read_table(spark, small_dir, "model_calls"))
    out = tempfile.mkdtemp(prefix="reports-") + "/reports"
    publish_log.write_run_reports(report, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{out}/report_key=*"))
    keys = sorted(f"report_key={r.report_key}" for r in report.select("report_key").collect())
    assert folders == keys
    one = glob.glob(f"{out}/{folders[0]}/*.json")[0]
    with open(one) as fh:
        record = json.loads(fh.readline())
    assert set(record) >= {"run_date", "total_products", "processed_count", "status"}


def test_overtaking_files_are_counted_across_and_within_days(spark):
    # Made-up delivery log: eight files a day for ten days, a third of them up to nine days old.
    start = datetime.datetime(2026, 1, 10, tzinfo=datetime.timezone.utc)
    log = [(i, f"f{i}", (start + datetime.timedelta(days=i // 8 - (i * 7 % 10 if i % 3 == 0 else 0))).date(),
            start + datetime.timedelta(days=i // 8, hours=(i * 5) % 8)) for i in range(80)]
    rows = spark.createDataFrame(log, "delivery_id long, feed_file string, file_date date, arrived_at timestamp")
    expected = {i: sum(d > day and t < at for _, _, d, t in log) for i, _, day, at in log if (at.date() - day).days >= 1}
    assert {r.delivery_id: r.overtaken_by for r in deliveries.late_deliveries(rows).collect()} == expected
    assert any(expected.values())
