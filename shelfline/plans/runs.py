"""Queries over the logs of daily publishing runs and the storefront's listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import model_calls, publish_log, storefront
from shelfline.plans.catalog import clean_catalog, clean_catalog_with
from shelfline.sources.storage import fresh_location
from shelfline.sources.tables import read_table


# Clean columns that describe a product in the storefront.
_PRODUCT = ["vendor", "product_type", "tags", "price"]


def _calls(spark, d):
    return read_table(spark, d, "model_calls")


def _attempts(spark, d):
    return read_table(spark, d, "publish_attempts")


def _listings(spark, d):
    return read_table(spark, d, "storefront_listings")


def provider_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and provider: calls, errors, timeouts, error rate and products served."""
    return model_calls.provider_health(_calls(spark, tables_dir))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 95th-percentile latency per day and provider."""
    return model_calls.latency_percentiles(_calls(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass approximate latency quantiles per provider over the whole log."""
    return model_calls.approx_latency_quantiles(_calls(spark, tables_dir))


def token_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful calls and tokens per day, provider and model."""
    return model_calls.token_usage(_calls(spark, tables_dir))


def empty_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful model calls whose text is empty after removing white space."""
    return model_calls.empty_completions(_calls(spark, tables_dir))


def duplicate_model_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model calls repeated for the same run, product and provider."""
    return model_calls.duplicate_calls(_calls(spark, tables_dir))


def publish_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: products attempted, products created and the returned message."""
    return publish_log.publish_summary(_attempts(spark, tables_dir))


def publish_outcomes_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and vendor: attempts by outcome and the reject rate."""
    return publish_log.outcomes_by_vendor(_attempts(spark, tables_dir))


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose latest publish attempt failed with a transient error."""
    return publish_log.retry_queue(_attempts(spark, tables_dir))


def duplicate_publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings recorded as created by more than one attempt."""
    return publish_log.duplicate_publish_records(_attempts(spark, tables_dir))


def run_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per run: product counts and derived statuses, also written as one JSON report per run date."""
    report = publish_log.run_report(_attempts(spark, tables_dir), _calls(spark, tables_dir))
    publish_log.write_run_reports(report, out or fresh_location(spark, "run-reports"))
    return report


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products listed more than once, with the listing to keep."""
    return storefront.duplicate_listings(_listings(spark, tables_dir))


def unpublished_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with no storefront listing of equal title and vendor."""
    return storefront.unpublished(clean_catalog(spark, tables_dir, ["vendor"]), _listings(spark, tables_dir))


def stale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose first variant price differs from the current catalog price."""
    return storefront.stale_listings(clean_catalog_with(spark, tables_dir, "arrived_at", columns=_PRODUCT),
                                     _listings(spark, tables_dir))


def listing_upsert_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: create, update or unchanged against its latest listing."""
    return storefront.upsert_plan(clean_catalog_with(spark, tables_dir, "arrived_at", columns=_PRODUCT),
                                  _listings(spark, tables_dir))


def listing_coverage_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: clean products, how many are listed, and the share listed."""
    return storefront.listing_coverage(clean_catalog(spark, tables_dir, ["vendor"]), _listings(spark, tables_dir))


def description_quality_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per description-writing model: how many answers keep to the length asked for, and how many were cut off."""
    return model_calls.description_quality(read_table(spark, tables_dir, "model_calls"))
