"""End-to-end jobs: clean the feed, check the output, publish listings, report the run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import clean, publish_log, quality, versions
from shelfline.operators.content import content_of
from shelfline.operators.contract import quarantine_flags
from shelfline.plans import releases
from shelfline.publishing import build, remote
from shelfline.sources import files
from shelfline.sources.shipping import ship_package
from shelfline.sources.storage import fresh_location, write_once
from shelfline.sources.tables import FEED_COLUMNS, read_deliveries, read_feed_rows, with_arrival


class OutputCheckFailed(RuntimeError):
    """The written clean catalog is missing or holds the wrong number of rows."""


QUALITY_COLUMNS = ("total_products", "missing_titles", "missing_vendors", "has_warning")
QUALITY_REPORT = "catalog string, total_products long, missing_titles long, missing_vendors long, has_warning boolean"


@dataclass
class CleanRun:
    path: str
    rows: int
    quality: dict


def clean_and_store(feed: DataFrame, deliveries: DataFrame, out: str,
                    mirror: str | None = None, keep: tuple[str, ...] = ()) -> CleanRun:
    """Clean the feed and release the clean catalog at ``out``, in place of the earlier one.

    The catalog is written beside earlier ones and read back; readers
    (``releases.read_current``) move to it only if it holds exactly the cleaned
    rows.  Otherwise the job stops with :class:`OutputCheckFailed` and the
    earlier catalog stays.  Further feed columns named in ``keep`` pass unchanged.

    The quality counts of the clean rows are observed during the write, so the
    deduplication runs once.  They are added as a JSON line to the folder
    ``<out>-quality``, which keeps the report of every run.  An optional mirror copy is made from the written
    files and compared with them.
    """
    spark = feed.sparkSession
    catalog, obs = quality.observe_quality(clean.clean_catalog(with_arrival(feed, deliveries), keep), "clean_catalog")
    written = releases.write_release(catalog, out, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}")
    released = releases.check_and_show(spark, out, written)
    if not released.passed:
        raise OutputCheckFailed(f"clean catalog at {released.path}: {released.rows_expected} rows expected, "
                                f"{released.rows_found} found, or other values")
    counts = dict(obs.get)
    counts["has_warning"] = counts["missing_titles"] > 0 or counts["missing_vendors"] > 0
    files.mirror_catalog(spark, released.path, mirror)
    if mirror and content_of(spark.read.parquet(mirror)) != written.expected:
        raise OutputCheckFailed(f"the mirror at {mirror} differs from the clean catalog")
    report = spark.createDataFrame([(released.path, *(counts[c] for c in QUALITY_COLUMNS))], QUALITY_REPORT)
    report.coalesce(1).write.mode("append").json(f"{out.rstrip('/')}-quality")
    return CleanRun(released.path, int(counts["total_products"]), counts)


def check_output(spark: SparkSession, path: str, expected_rows: int) -> DataFrame:
    """One row (rows_expected, rows_found, passed); raises when the check fails.

    The location is read back through the Parquet reader, so a missing or
    unreadable output counts as 0 rows found.
    """
    written = files.read_catalog(spark, path)
    found = written.count() if written is not None else 0
    passed = written is not None and found == expected_rows
    report = spark.createDataFrame([(expected_rows, found, passed)],
                                   "rows_expected bigint, rows_found bigint, passed boolean")
    if not passed:
        report.show()
        raise OutputCheckFailed(f"clean catalog at {path}: expected {expected_rows} rows, found {found}")
    return report


def clean_catalog_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                      mirror: str | None = None) -> DataFrame:
    """Daily cleaning job over the feed tables; returns the released clean catalog.

    Writes the catalog (and its mirror, when given), checks the written
    output, and stops with :class:`OutputCheckFailed` when it is wrong; the
    catalog of the run before then stays in place.
    """
    out = out or fresh_location(spark, "clean-catalog")
    clean_and_store(read_feed_rows(spark, tables_dir), read_deliveries(spark, tables_dir), out, mirror)
    return releases.read_current(spark, out)


def clean_catalog_from_csv(spark: SparkSession, feed_path: str, deliveries: DataFrame, out: str,
                           mirror: str | None = None) -> CleanRun:
    """The cleaning job over delivered CSV files (one folder per ``delivery_id=N``).

    Files may differ in their columns.  Columns outside the feed's own are
    kept; which columns each file lacks or adds is written as JSON to
    ``<out>-headers``.
    """
    headers = files.feed_headers(spark, feed_path)
    feed = files.read_feed_csv(spark, feed_path, headers=headers)
    extra = tuple(c for c in feed.columns if c not in FEED_COLUMNS)
    absent = {c: F.lit(None).cast("string") for c in FEED_COLUMNS if c not in feed.columns}
    feed = feed.withColumns(absent).select(F.col("delivery_id").cast("bigint"), F.col("line_no").cast("int"),
                                           *FEED_COLUMNS[2:], *extra)
    files.header_differences(spark, headers, FEED_COLUMNS[1:]).coalesce(1).write.json(f"{out.rstrip('/')}-headers")
    return clean_and_store(feed, deliveries, out, mirror, extra)


def check_clean_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean catalog to a fresh location and confirm it reads back whole."""
    out = fresh_location(spark, "clean-catalog")
    run = clean_and_store(read_feed_rows(spark, tables_dir), read_deliveries(spark, tables_dir), out)
    return check_output(spark, run.path, run.rows)


def feed_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed as header CSV files and read it back as text."""
    path = fresh_location(spark, "feed-csv")
    files.write_feed_csv(read_feed_rows(spark, tables_dir), path)
    back = files.read_feed_csv(spark, path, FEED_COLUMNS)
    return back.withColumns({"delivery_id": F.col("delivery_id").cast("bigint"),
                             "line_no": F.col("line_no").cast("int")})


def publish_catalog(catalog: DataFrame, providers: Sequence[remote.Provider],
                    storefront: Callable[[], remote.Storefront], threads: int = 1,
                    partitions: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Describe and publish every clean product; returns (descriptions, results, summary).

    Descriptions are written before publishing starts and publish results
    before the summary is computed, so no remote call is repeated.  At most
    ``partitions * threads`` calls run at once when ``partitions`` is given.
    """
    ship_package(catalog.sparkSession)
    described = write_once(remote.generate_descriptions(catalog, providers, threads, partitions), "descriptions")
    listings = catalog.join(described, ["delivery_id", "line_no"], "inner").select(
        "delivery_id", "line_no", build.idempotency_key().alias("idempotency_key"),
        *build.listing_columns(F.col("body_html")))
    results = write_once(remote.publish(listings, storefront, threads, partitions), "publish-results")
    return described, results, remote.publish_summary(results)


def publish_listings_job(spark: SparkSession, catalog_path: str, providers: Sequence[remote.Provider],
                         storefront: Callable[[], remote.Storefront], threads: int = 1,
                         partitions: int | None = None) -> DataFrame:
    """Publishing job: read the clean catalog, describe, publish, and return the summary."""
    _, _, summary = publish_catalog(spark.read.parquet(catalog_path), providers, storefront, threads, partitions)
    return summary


def daily_catalog_run(spark: SparkSession, tables_dir: str, providers: Sequence[remote.Provider],
                      storefront: Callable[[], remote.Storefront], run_date: str,
                      out: str | None = None, threads: int = 1, partitions: int | None = None) -> DataFrame:
    """Clean the feed, check the output, publish listings, then report the run.

    Returns the run report of ``run_date`` (a ``yyyy-MM-dd`` text) built from
    this run's publish results, and writes it as JSON next to the catalog.
    """
    out = out or fresh_location(spark, "daily-run")
    clean_and_store(read_feed_rows(spark, tables_dir), read_deliveries(spark, tables_dir), f"{out}/catalog")
    catalog = releases.read_current(spark, f"{out}/catalog")
    described, results, _ = publish_catalog(catalog, providers, storefront, threads, partitions)
    day = F.to_date(F.lit(run_date))
    keys = catalog.select("delivery_id", "line_no", "sku", "title")
    attempts = results.join(keys, ["delivery_id", "line_no"], "inner") \
        .select(day.alias("run_date"), "sku", "title", "status")
    # A product counts as called when some provider was asked; it succeeded
    # when a provider's text was used.
    asked = (F.col("description_source") != F.lit("template")) | (F.size("generation_errors") > 0)
    calls = described.where(asked).join(keys, ["delivery_id", "line_no"], "inner").select(
        day.alias("run_date"), "sku", "title",
        F.when(F.col("description_source") != F.lit("template"), F.lit("ok"))
        .otherwise(F.lit("error")).alias("outcome"))
    report = publish_log.run_report(attempts, calls)
    publish_log.write_run_reports(report, f"{out}/reports")
    return report


def quarantine_feed(feed: DataFrame, out: str) -> dict:
    """Write accepted feed rows onward and quarantined rows with their reasons; return both counts.

    The rows are flagged and written in one pass: ``out/accepted=true`` goes on
    to cleaning, ``out/accepted=false`` is the quarantine.  The counts are
    observed during the write.
    """
    flagged = quarantine_flags(feed).select(*feed.columns, "accepted", "reasons")
    obs = Observation("quarantine")
    flagged.observe(obs, F.count_if(F.col("accepted")).alias("accepted"),
                    F.count_if(~F.col("accepted")).alias("quarantined")) \
        .write.partitionBy("accepted").parquet(out)
    return dict(obs.get)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Split the feed into accepted and quarantined rows, write both, and return every row's side.

    The counts of both sides are written as JSON to ``<out>-counts``.
    """
    out = out or fresh_location(spark, "quarantine")
    counts = quarantine_feed(read_feed_rows(spark, tables_dir), out)
    spark.createDataFrame([(counts["accepted"], counts["quarantined"])], "accepted long, quarantined long") \
        .coalesce(1).write.json(f"{out}-counts")
    return spark.read.parquet(out).select("delivery_id", "line_no", F.col("accepted").cast("boolean"), "reasons")


def merge_deliveries(spark: SparkSession, stored_path: str | None, feed: DataFrame, deliveries: DataFrame,
                     out_path: str) -> DataFrame:
    """Merge delivered feed rows into the stored SKU catalog and write the new catalog.

    New SKUs are inserted, changed ones replaced by their latest version, the
    rest kept.  The new catalog goes to ``out_path`` (a new location, so the
    stored one stays readable while it is written); merging the same
    deliveries again gives the same catalog.  Without a ``stored_path`` the
    catalog starts empty; a path that can't be read is an error.
    """
    stored = spark.read.parquet(stored_path) if stored_path else None
    merged = versions.upsert_catalog(stored, versions.cleaned_sku_rows(with_arrival(feed, deliveries)))
    merged.write.parquet(out_path)
    return spark.read.parquet(out_path)
