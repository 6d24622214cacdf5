"""Jobs that are repeated, stopped or fed with corrected data."""

from __future__ import annotations

import pathlib
import tempfile

from pyspark.sql import functions as F

from shelfline.operators import products
from shelfline.plans import quarantine_jobs, releases, sku_catalog
from shelfline.publishing import remote
from shelfline.sources import files
from shelfline.sources.tables import FEED_TEXT_COLUMNS
from shelfline.streaming import jobs
from tests.compare import assert_same_rows, rows_of_spark

LOG = "delivery_id long, arrived_at timestamp"


def feed(spark, rows):
    """Feed rows with the given fields; all other text columns are null."""
    made = [{**dict.fromkeys(FEED_TEXT_COLUMNS), **row} for row in rows]
    return spark.createDataFrame(made, jobs.FEED_SCHEMA)


def test_feed_files_with_odd_names(spark):
    folder = pathlib.Path(tempfile.mkdtemp(prefix="names-"))
    names = ["vendor a.csv", "50%25 off.csv", "été.csv", "list[1].csv", "plain.csv"]
    for number, name in enumerate(names):
        header, line = ("sku,title", f"S{number},T") if number % 2 else ("title,sku,extra", f"T,S{number},x")
        (folder / name).write_text(f"{header}\n{line}\n")
    headers = files.feed_headers(spark, str(folder))
    assert [columns for columns, _ in headers] == [["sku", "title"], ["title", "sku", "extra"]]
    back = files.read_feed_csv(spark, str(folder), ["sku", "title"], headers)
    assert sorted(map(tuple, back.collect())) == [(f"S{n}", "T") for n in range(5)]
    listed = files.header_differences(spark, headers, ["title", "sku", "price"]).collect()
    assert len(listed) == 5 and all(r["missing"] == ["price"] for r in listed)


def test_quarantine_run_repeated_with_corrected_rows(spark):
    out = tempfile.mkdtemp(prefix="quarantine-") + "/runs"
    log = spark.sql("SELECT 1L AS delivery_id, timestamp'2026-01-05' AS arrived_at UNION ALL SELECT 2L, timestamp'2026-01-09'")
    row = lambda delivery, sku: {"delivery_id": delivery, "line_no": 2, "title": "T", "sku": sku, "price": "1"}
    count = lambda rows: sorted(((r["accepted_rows"], r["quarantined_rows"], r["quarantine_path"] is None) for r in
                                 quarantine_jobs.quarantine_by_run(feed(spark, rows), log, out).collect()))
    assert count([row(1, None), row(2, None), row(3, None)]) == [(0, 1, False)] * 3
    assert count([row(1, "S")]) == [(1, 0, True)]
    assert count([row(1, "S"), row(2, None), row(3, "S")]) == [(0, 1, False), (1, 0, True), (1, 0, True)]
    assert spark.read.parquet(out).count() == 1


class GoneStore:
    """Made-up storefront in which listing 1 is already gone and listing 2 can't be removed."""

    def remove(self, listing_id):
        if listing_id == 1:
            raise LookupError("no such listing")
        if listing_id == 2:
            raise ConnectionError("bad gateway")


def test_listing_that_is_gone_counts_as_removed(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "listing_id long")
    removed = {r["listing_id"]: r["removed"] for r in remote.remove_listings(ids, GoneStore).collect()}
    assert removed == {1: True, 2: False, 3: True}


def test_late_batch_reads_only_its_own_deliveries(spark):
    base = tempfile.mkdtemp(prefix="staged-")
    row = lambda delivery, line: {"delivery_id": delivery, "line_no": line, "title": f"T{line}", "sku": "S"}

    def ingest(rows):
        feed(spark, rows).write.mode("append").parquet(f"{base}/feed")
        jobs.ingest_deliveries(spark, f"{base}/feed", f"{base}/out", f"{base}/checkpoint")

    ingest([row(1, 2), row(2, 2)])
    # What was staged of the first delivery can no longer be read.
    for file in pathlib.Path(f"{base}/out-staged/delivery_id=1").rglob("*.parquet"):
        file.write_bytes(b"not a table")
        file.with_name(f".{file.name}.crc").unlink()
    ingest([row(2, 3), row(3, 2)])
    assert sorted((r["delivery_id"], r["line_no"]) for r in jobs.read_ingested(spark, f"{base}/out").collect()) \
        == [(1, 2), (2, 2), (2, 3), (3, 2)]


def test_withdrawn_delivery_stays_out(spark):
    root = tempfile.mkdtemp(prefix="withdrawn-") + "/catalog"
    log = spark.sql("SELECT id AS delivery_id, timestamp'2026-01-05' + make_dt_interval(cast(id AS int)) AS arrived_at FROM range(1, 4)")
    row = lambda delivery, sku, title: {"delivery_id": delivery, "line_no": 2, "title": title, "sku": sku}
    rows = feed(spark, [row(1, "A", "old"), row(2, "A", "wrong"), row(2, "B", "wrong"), row(1, "C", "c")])
    sku_catalog.merge_feed(root, rows, log, "first")
    changes = {r["sku"]: (r["action"], r["title"]) for r in sku_catalog.withdraw(root, rows, log, 2).collect()}
    assert changes == {"A": ("restore", "old"), "B": ("remove", None)}
    assert sku_catalog.withdraw(root, rows, log, 2).isEmpty()
    merged = sku_catalog.merge_feed(root, rows.unionByName(feed(spark, [row(3, "D", "d")])), log, "second")
    never = sku_catalog.merge_feed(f"{root}-other", rows.where("delivery_id <> 2").unionByName(feed(spark, [row(3, "D", "d")])), log, "x")
    assert_same_rows(rows_of_spark(merged), rows_of_spark(never))
    assert releases.current_release(spark, root)["release_id"] == "second"


def test_products_are_united_through_chains(spark):
    columns = "delivery_id long, line_no int, arrived_at timestamp, sku string, barcode string, title string, price double"
    # Made-up rows: the first three are one product, linked by a barcode and then by a SKU in another case.
    rows = [(1, 2, "A1 ", "77", "First", 5.0), (1, 3, "b2", "77", " ", 0.0), (2, 2, "B2", None, None, 0.0),
            (1, 4, "N/A", None, "Alone", 1.0), (1, 5, "n/a", "", "Alone too", 1.0)]
    catalog = spark.createDataFrame([(d, n, None, s, b, t, p) for d, n, s, b, t, p in rows], columns) \
        .withColumns({"vendor": F.lit("Unknown Vendor"), "product_type": F.lit("General"), "tags": F.lit(""), "description": F.lit("d")})
    found = products.unify_products(catalog).select("delivery_id", "line_no", "sku", "title", "price", "merged_rows").collect()
    assert sorted(map(tuple, found)) == [(1, 4, "N/A", "Alone", 1.0, 1), (1, 5, "n/a", "Alone too", 1.0, 1), (2, 2, "B2", "First", 5.0, 3)]
