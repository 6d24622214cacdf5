"""Merging deliveries is idempotent and order-free; quarantine keeps both sides; applying a plan settles it."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shelfline.operators import storefront, versions
from shelfline.plans import jobs, quarantine_jobs, storefront_jobs, upkeep_sql
from shelfline.plans.catalog import clean_catalog, clean_catalog_with, feed_with_arrival
from shelfline.publishing import build, remote
from shelfline.sources.tables import read_deliveries, read_feed_rows, read_table
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck


def test_merge_is_idempotent_and_order_free(spark, tables_dir):
    rows = versions.cleaned_sku_rows(feed_with_arrival(spark, tables_dir))
    ids = [r.delivery_id for r in read_deliveries(spark, tables_dir).select("delivery_id").collect()]
    half = ids[: len(ids) // 2]
    first = rows.where(F.col("delivery_id").isin(half))
    rest = rows.where(~F.col("delivery_id").isin(half))
    one_go = rows_of_spark(versions.upsert_catalog(None, rows))
    forward = versions.upsert_catalog(versions.upsert_catalog(None, first), rest)
    backward = versions.upsert_catalog(versions.upsert_catalog(None, rest), first)
    again = versions.upsert_catalog(forward, rows)
    for df in (forward, backward, again):
        assert_same_rows(rows_of_spark(df), one_go)


def test_merge_job_writes_a_new_catalog(spark, small_dir):
    base = tempfile.mkdtemp(prefix="merge-")
    feed, log = read_feed_rows(spark, small_dir), read_deliveries(spark, small_dir)
    v1 = jobs.merge_deliveries(spark, None, feed, log, f"{base}/v1")
    v2 = jobs.merge_deliveries(spark, f"{base}/v1", feed, log, f"{base}/v2")
    assert_same_rows(rows_of_spark(v2), rows_of_spark(v1))


def test_quarantine_writes_both_sides(spark, small_dir):
    base = tempfile.mkdtemp(prefix="quarantine-")
    feed = read_feed_rows(spark, small_dir)
    counts = jobs.quarantine_feed(feed, f"{base}/rows")
    accepted = spark.read.parquet(f"{base}/rows/accepted=true")
    quarantined = spark.read.parquet(f"{base}/rows/accepted=false")
    assert counts["accepted"] == accepted.count()
    assert counts["quarantined"] == quarantined.count()
    assert accepted.count() + quarantined.count() == feed.count()
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert set(accepted.columns) == {*feed.columns, "reasons"}


class SmallStore:
    """Made-up storefront that refuses empty titles and can't remove every third listing."""

    def create(self, listing, key):
        if not listing["title"]:
            return "rejected", None, "title can't be blank"
        return "created", (1 << 62) + int(key[:12], 16), None

    def update(self, listing_id, listing):
        return ("updated", listing_id, None) if listing["title"] else ("rejected", listing_id, "title can't be blank")

    def remove(self, listing_id):
        if listing_id % 3 == 0:
            raise TimeoutError("read timed out")


def test_applied_plan_leaves_nothing_to_do(spark, tables_dir):
    clean = clean_catalog_with(spark, tables_dir, "arrived_at", columns=["vendor", "product_type", "tags", "price"])
    run = storefront_jobs.sync_storefront(clean, read_table(spark, tables_dir, "storefront_listings"), SmallStore)
    rows = run.outcomes.collect()
    assert len(rows) == run.plan.count()
    expected = {"create": "created", "update": "updated", "unchanged": "unchanged"}
    for r in rows:
        refused = r.title == "" and r.action != "unchanged"
        assert r.status == ("rejected" if refused else expected[r.action])
        assert r.next_action == (r.action if refused else "unchanged")
        assert (r.listing_id is None) == (refused and r.action == "create")
        assert (r.error is None) == (not refused)


def test_cleanup_records_what_was_removed(spark, small_dir):
    clean = clean_catalog(spark, small_dir, ["vendor"])
    listings = read_table(spark, small_dir, "storefront_listings")
    decided, removed = storefront_jobs.remove_leftovers(clean, listings, SmallStore)
    marked = {r.listing_id for r in decided.where("remove").collect()}
    assert {r.listing_id: r.removed for r in removed.collect()} == {i: i % 3 != 0 for i in marked}
    left = listings.join(decided.where("remove"), "listing_id", "left_anti")
    assert storefront.cleanup(clean, left).where("remove").count() == 0


def test_daily_quarantine_folders_hold_the_counted_rows(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="quarantine-runs-") + "/rows"
    counts = quarantine_jobs.quarantine_job_counts(spark, tables_dir, out)
    expected = rows_of_duck(duck(tables_dir).execute(upkeep_sql.QUARANTINE_JOB_COUNTS_SQL))
    assert_same_rows(rows_of_spark(counts.drop("quarantine_path")), expected)
    for r in counts.collect():
        assert (r.quarantine_path is None) == (r.quarantined_rows == 0)
        if r.quarantine_path:
            assert spark.read.parquet(r.quarantine_path).count() == r.quarantined_rows
    again = quarantine_jobs.quarantine_job_counts(spark, tables_dir, out)
    assert_same_rows(rows_of_spark(again.drop("quarantine_path")), expected)


class FailingStore:
    """Made-up storefront that times out on every update and rejects creates without a price."""

    def create(self, listing, key):
        if not listing.get("variants"):
            return "rejected", None, "variant price is invalid"
        return "created", int(key[:12], 16), None

    def update(self, listing_id, listing):
        raise TimeoutError("read timed out")


def test_plan_application_records_failures(spark, small_dir):
    clean = clean_catalog_with(spark, small_dir, "arrived_at", columns=["vendor", "product_type", "tags", "price"])
    plan = storefront.upsert_plan(clean, read_table(spark, small_dir, "storefront_listings"))
    current = storefront.current_products(clean.where(F.col("title").isNotNull()))
    payload = current.select(
        "title", "vendor", build.idempotency_key("title", "vendor").alias("idempotency_key"),
        build.template_description().alias("body_html"), "product_type",
        F.coalesce("tags", F.lit("")).alias("tags"), F.lit(True).alias("published"),
        build.price_variants().alias("variants"))
    applied = jobs.write_once(remote.apply_listing_plan(plan, payload, FailingStore), "apply-failing")
    by_action = {(r.action, r.status) for r in applied.select("action", "status").distinct().collect()}
    assert ("update", "error") in by_action or plan.where(F.col("action") == "update").count() == 0
    assert all(status == "error" for action, status in by_action if action == "update")
    errors = applied.where(F.col("action") == "update").select("error").distinct().collect()
    assert all("TimeoutError" in r.error for r in errors)
    assert applied.count() == plan.where(F.col("action") != "unchanged").count()
