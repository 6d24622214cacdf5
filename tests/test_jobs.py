"""Jobs with side effects: written output, its check, the CSV round trip and remote stages."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from shelfline.plans import jobs, releases
from shelfline.plans.catalog import clean_catalog
from shelfline.publishing import build, remote
from shelfline.sources import files
from shelfline.sources.tables import FEED_COLUMNS, read_deliveries, read_feed_rows
from tests.compare import assert_same_rows, rows_of_spark


def test_clean_job_writes_checks_and_mirrors(spark, small_dir):
    out = tempfile.mkdtemp(prefix="clean-") + "/catalog"
    mirror = tempfile.mkdtemp(prefix="mirror-") + "/catalog"
    run = jobs.clean_and_store(read_feed_rows(spark, small_dir), read_deliveries(spark, small_dir), out, mirror)
    expected = rows_of_spark(clean_catalog(spark, small_dir))
    assert run.rows == len(expected)
    assert run.quality["missing_vendors"] == 0
    assert_same_rows(rows_of_spark(releases.read_current(spark, out)), expected)
    assert_same_rows(rows_of_spark(spark.read.parquet(mirror)), expected)
    assert tuple(jobs.check_output(spark, run.path, run.rows).first()) == (run.rows, run.rows, True)


def test_check_output_stops_the_run(spark, small_dir):
    missing = tempfile.mkdtemp(prefix="none-") + "/nothing-here"
    with pytest.raises(jobs.OutputCheckFailed):
        jobs.check_output(spark, missing, 10)
    out = tempfile.mkdtemp(prefix="short-") + "/catalog"
    clean_catalog(spark, small_dir).limit(3).write.parquet(out)
    with pytest.raises(jobs.OutputCheckFailed):
        jobs.check_output(spark, out, 4)


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up feed lines with quotes, commas, line breaks, padding and leading zeros.
    odd = ['  padded  ', 'a "quoted", value', 'line\nbreak', '007', '', None, '[1, "x"]', 'ünïcödé ✓',
           '\ttab', ',', '"', 'trailing space ', '#not a comment']
    rows = [(1, i + 2, *([v] * (len(FEED_COLUMNS) - 2))) for i, v in enumerate(odd)]
    schema = "delivery_id bigint, line_no int, " + ", ".join(f"{c} string" for c in FEED_COLUMNS[2:])
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-") + "/feed"
    files.write_feed_csv(df, path)
    back = files.read_feed_csv(spark, path, FEED_COLUMNS).select(
        F.col("delivery_id").cast("bigint"), F.col("line_no").cast("int"), *FEED_COLUMNS[2:])
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_rows(rows_of_spark(back), expected)


def test_csv_files_with_different_headers(spark):
    path = tempfile.mkdtemp(prefix="csv-headers-")
    made = {"a": "sku,title,price\nS1,One,1\n", "b": "title,sku\nTwo,S2\n", "c": "price,vendor,sku,title\n3,V,S3,Three\n",
            "d": "title,sku\nFour,S4\n"}
    for name, text in made.items():
        with open(os.path.join(path, f"{name}.csv"), "w") as fh:
            fh.write(text)
    back = files.read_feed_csv(spark, path, ["title", "sku", "price", "vendor"]).orderBy("sku").collect()
    assert [tuple(r) for r in back] == [
        ("One", "S1", "1", None), ("Two", "S2", None, None), ("Three", "S3", "3", "V"), ("Four", "S4", None, None)]


def test_csv_binds_columns_by_header(spark):
    path = tempfile.mkdtemp(prefix="csv-order-")
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write('sku,title,price\n007,"Desk, oak",45.50\n')
    back = files.read_feed_csv(spark, path, ["title", "sku", "price", "vendor"]).collect()
    assert [tuple(r) for r in back] == [("Desk, oak", "007", "45.50", None)]


class FlakyModel:
    """Made-up model client: fails when the product title has an even length."""

    def complete(self, request):
        title = request["messages"][1]["content"].split("\n")[1].removeprefix("Product: ")
        if len(title) % 2 == 0:
            raise TimeoutError("read timed out")
        return "  " + title.upper() + " \n"


class EmptyModel:
    """Made-up model client that always answers with an empty text."""

    def complete(self, request):
        return ""


class FakeStorefront:
    """Made-up storefront: rejects blank titles, fails on some keys, creates the rest."""

    def create(self, listing, key):
        if not listing["title"].strip():
            return "rejected", None, "title can't be blank"
        if key.startswith("0"):
            raise ConnectionError("bad gateway")
        return "created", int(key[:8], 16), None


def test_descriptions_fall_back_in_order(spark, small_dir):
    products = clean_catalog(spark, small_dir)
    got = remote.generate_descriptions(products, [("primary", "m1", FlakyModel), ("secondary", "m2", EmptyModel)])
    rows = got.join(products, ["delivery_id", "line_no"]).collect()
    assert len(rows) == products.count()
    for r in rows:
        title = r.title if r.title is not None else "Unknown Product"
        if len(title) % 2:
            assert (r.description_source, r.body_html, r.generation_errors) == ("primary", title.upper().strip(), [])
        else:
            assert (r.description_source, r.body_html) == ("secondary", "")
            assert r.generation_errors[0].startswith("primary: TimeoutError")
    none = remote.generate_descriptions(products, [("primary", "m1", lambda: None)])
    assert {r.description_source for r in none.collect()} == {"template"}


def test_publish_records_every_outcome(spark, small_dir):
    products = clean_catalog(spark, small_dir)
    listings = products.select("delivery_id", "line_no", build.idempotency_key().alias("idempotency_key"),
                               *build.listing_columns(build.template_description()))
    results = jobs.write_once(remote.publish(listings, FakeStorefront), "test-publish")
    rows = results.join(products.select("delivery_id", "line_no", "title", "sku"), ["delivery_id", "line_no"]).collect()
    assert len(rows) == products.count()
    for r in rows:
        key = hashlib.sha256(json.dumps({"title": r.title, "sku": r.sku}, ensure_ascii=False,
                                        separators=(",", ":")).encode()).hexdigest()
        assert r.idempotency_key == key
        if r.title is not None and not r.title.strip():
            assert r.status == "rejected"
        elif key.startswith("0"):
            assert (r.status, r.listing_id) == ("error", None) and "bad gateway" in r.error
        else:
            assert (r.status, r.listing_id) == ("created", int(key[:8], 16))
    summary = remote.publish_summary(results).first()
    assert summary.message == f"Successfully processed {summary.processed_count} products"


class CountingStorefront:
    """Made-up storefront that writes every key it is sent to a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def create(self, listing, key):
        with open(os.path.join(self.folder, f"{key}-{uuid.uuid4().hex}"), "w"):
            pass
        return "created", 2**60 + 1, None


def test_publishing_job_sends_each_key_once(spark):
    base = tempfile.mkdtemp(prefix="publish-once-")
    sent = tempfile.mkdtemp(prefix="sent-")
    # Made-up products; the first two share a title and SKU and so an idempotency key.
    rows = [(1, 2, "Mug", "M-1", 4.0), (3, 2, "Mug", "M-1", 5.0), (3, 3, "Jug", "J-1", 6.0)]
    spark.createDataFrame(rows, "delivery_id bigint, line_no int, title string, sku string, price double") \
        .selectExpr("*", "'V' AS vendor", "'Home' AS product_type", "'' AS tags", "'x' AS features") \
        .write.parquet(f"{base}/catalog")
    summary = jobs.publish_listings_job(spark, f"{base}/catalog", [("primary", "m1", FlakyModel)],
                                        lambda: CountingStorefront(sent), partitions=3).first()
    assert tuple(summary) == (3, 3, "Successfully processed 3 products")
    keys = [name.split("-")[0] for name in os.listdir(sent)]
    assert len(keys) == len(set(keys)) == 2


def test_daily_run_reports_what_it_published(spark, small_dir):
    out = tempfile.mkdtemp(prefix="daily-") + "/run"
    report = jobs.daily_catalog_run(spark, small_dir, [("primary", "m1", EmptyModel)], FakeStorefront, "2026-07-04", out)
    row = report.collect()[0]
    assert str(row.run_date) == "2026-07-04"
    catalog = releases.read_current(spark, f"{out}/catalog")
    quality = spark.read.json(f"{out}/catalog-quality").collect()
    assert [q.total_products for q in quality] == [catalog.count()]
    assert spark.read.json(f"{out}/reports").count() == 1
