"""Quality, summary, contract and delivery-log queries over the catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import contract, deliveries, quality, similarity, summaries
from shelfline.plans.catalog import clean_catalog, clean_catalog_with
from shelfline.sources.tables import read_deliveries, read_feed_rows


def missing_title_vendor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines whose title or vendor is null or empty as received, flagging which."""
    return quality.missing_rows(read_feed_rows(spark, tables_dir))


def quality_report_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, missing titles, missing vendors and a warning flag over the raw feed."""
    return quality.quality_report(read_feed_rows(spark, tables_dir).select("title", "vendor"))


def quality_report_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same quality counts over the clean catalog."""
    return quality.quality_report(clean_catalog(spark, tables_dir, ["vendor"]))


def quality_report_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, missing fields, zero prices and in-file duplicate pairs."""
    return quality.quality_by_delivery(read_feed_rows(spark, tables_dir), read_deliveries(spark, tables_dir))


def preview_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five clean products with title, vendor, product type and price."""
    return quality.preview(clean_catalog(spark, tables_dir, list(quality.PREVIEW_COLUMNS)))


def vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean vendor: products, distinct SKUs, mean price, zero prices, missing titles."""
    return summaries.vendor_summary(clean_catalog(spark, tables_dir, ["vendor", "price"]))


def product_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product type: products, vendors, and range and mean of positive prices."""
    return summaries.product_type_summary(clean_catalog(spark, tables_dir, ["product_type", "vendor", "price"]))


def top_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vendors with the most clean products, ranked."""
    return summaries.top_vendors(clean_catalog(spark, tables_dir, ["vendor"]))


def approx_distinct_skus_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: exact rows and a one-pass estimate of distinct SKUs."""
    return summaries.approx_distinct_skus(clean_catalog(spark, tables_dir, ["vendor"]))


def approx_price_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type: exact count and one-pass estimates of the median and 90th-percentile price."""
    return summaries.approx_price_quantiles(clean_catalog(spark, tables_dir, ["product_type", "price"]))


def duplicate_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs on more than one clean row, with their distinct titles."""
    return summaries.duplicate_skus(clean_catalog(spark, tables_dir, []))


def dedupe_leftovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean (title, sku) pairs that collide only after trimming, with their raw titles."""
    return summaries.dedupe_leftovers(clean_catalog_with(spark, tables_dir, "raw_title", columns=[]))


def conform_feed_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed text converted to contract types, with the columns that failed to convert."""
    return contract.conform_feed_types(read_feed_rows(spark, tables_dir))


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (field, rule) of the product contract each feed line breaks."""
    return contract.contract_violations(read_feed_rows(spark, tables_dir))


def violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines breaking each contract rule and their share of all lines."""
    return contract.violation_counts(read_feed_rows(spark, tables_dir))


def image_url_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each image URL of each feed line with its position and validity."""
    return contract.image_url_check(read_feed_rows(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's columns against the contract's fields: extra, missing or ok."""
    return contract.schema_drift(spark, read_feed_rows(spark, tables_dir).columns)


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared line counts against distinct lines received, per delivery."""
    return deliveries.reconciliation(read_feed_rows(spark, tables_dir), read_deliveries(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once and whether every delivery holds the same lines."""
    return deliveries.resent_files(read_feed_rows(spark, tables_dir), read_deliveries(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries a day or more late, with how many newer files overtook them."""
    return deliveries.late_deliveries(read_deliveries(spark, tables_dir))


def vendor_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor keys written in several raw spellings (case or surrounding white space)."""
    return deliveries.vendor_name_variants(read_feed_rows(spark, tables_dir))


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of clean titles whose word sets have Jaccard similarity of at least 0.8."""
    return similarity.near_duplicate_titles(clean_catalog(spark, tables_dir, []))


def title_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean titles grouped into connected components of near-duplicates."""
    return similarity.title_clusters(clean_catalog(spark, tables_dir, []))


def vendor_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor of the raw feed: rows, quarantined rows and rate, zero prices, missing titles."""
    return quality.vendor_feed_quality(contract.quarantine_flags(read_feed_rows(spark, tables_dir)))
