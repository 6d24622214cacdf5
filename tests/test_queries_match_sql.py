"""Each query with a SQL statement of its result agrees with it on real and odd tables."""

from __future__ import annotations

import pytest

from shelfline.plans import (
    jobs, products, products_sql, publishing, publishing_sql, quarantine_jobs, reports, reports_sql, runs, runs_sql, sku_catalog,
    upkeep, upkeep_sql, versions, versions_sql,
)
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = {
    "missing_title_vendor_rows": (reports.missing_title_vendor_rows, reports_sql.MISSING_TITLE_VENDOR_ROWS_SQL),
    "quality_report_raw": (reports.quality_report_raw, reports_sql.QUALITY_REPORT_RAW_SQL),
    "quality_report_clean": (reports.quality_report_clean, reports_sql.QUALITY_REPORT_CLEAN_SQL),
    "quality_report_by_delivery": (reports.quality_report_by_delivery, reports_sql.QUALITY_REPORT_BY_DELIVERY_SQL),
    "vendor_summary": (reports.vendor_summary, reports_sql.VENDOR_SUMMARY_SQL),
    "product_type_summary": (reports.product_type_summary, reports_sql.PRODUCT_TYPE_SUMMARY_SQL),
    "top_vendors": (reports.top_vendors, reports_sql.TOP_VENDORS_SQL),
    "duplicate_skus": (reports.duplicate_skus, reports_sql.DUPLICATE_SKUS_SQL),
    "dedupe_leftovers": (reports.dedupe_leftovers, reports_sql.DEDUPE_LEFTOVERS_SQL),
    "conform_feed_types": (reports.conform_feed_types, reports_sql.CONFORM_FEED_TYPES_SQL),
    "contract_violations": (reports.contract_violations, reports_sql.CONTRACT_VIOLATIONS_SQL),
    "violation_counts": (reports.violation_counts, reports_sql.VIOLATION_COUNTS_SQL),
    "quarantine_invalid_rows": (jobs.quarantine_invalid_rows, reports_sql.QUARANTINE_INVALID_ROWS_SQL),
    "image_url_check": (reports.image_url_check, reports_sql.IMAGE_URL_CHECK_SQL),
    "schema_drift": (reports.schema_drift, reports_sql.SCHEMA_DRIFT_SQL),
    "delivery_reconciliation": (reports.delivery_reconciliation, reports_sql.DELIVERY_RECONCILIATION_SQL),
    "resent_files": (reports.resent_files, reports_sql.RESENT_FILES_SQL),
    "late_deliveries": (reports.late_deliveries, reports_sql.LATE_DELIVERIES_SQL),
    "vendor_name_variants": (reports.vendor_name_variants, reports_sql.VENDOR_NAME_VARIANTS_SQL),
    "provider_health_daily": (runs.provider_health_daily, runs_sql.PROVIDER_HEALTH_DAILY_SQL),
    "latency_percentiles": (runs.latency_percentiles, runs_sql.LATENCY_PERCENTILES_SQL),
    "token_usage_daily": (runs.token_usage_daily, runs_sql.TOKEN_USAGE_DAILY_SQL),
    "empty_completions": (runs.empty_completions, runs_sql.EMPTY_COMPLETIONS_SQL),
    "duplicate_model_calls": (runs.duplicate_model_calls, runs_sql.DUPLICATE_MODEL_CALLS_SQL),
    "publish_summary": (runs.publish_summary, runs_sql.PUBLISH_SUMMARY_SQL),
    "publish_outcomes_by_vendor": (runs.publish_outcomes_by_vendor, runs_sql.PUBLISH_OUTCOMES_BY_VENDOR_SQL),
    "retry_queue": (runs.retry_queue, runs_sql.RETRY_QUEUE_SQL),
    "duplicate_publish_records": (runs.duplicate_publish_records, runs_sql.DUPLICATE_PUBLISH_RECORDS_SQL),
    "run_report": (runs.run_report, runs_sql.RUN_REPORT_SQL),
    "duplicate_listings": (runs.duplicate_listings, runs_sql.DUPLICATE_LISTINGS_SQL),
    "unpublished_products": (runs.unpublished_products, runs_sql.UNPUBLISHED_PRODUCTS_SQL),
    "stale_listings": (runs.stale_listings, runs_sql.STALE_LISTINGS_SQL),
    "listing_coverage_by_vendor": (runs.listing_coverage_by_vendor, runs_sql.LISTING_COVERAGE_BY_VENDOR_SQL),
    "listing_upsert_plan": (runs.listing_upsert_plan, runs_sql.LISTING_UPSERT_PLAN_SQL),
    "catalog_upsert": (versions.catalog_upsert, versions_sql.CATALOG_UPSERT_SQL),
    "catalog_as_of": (versions.catalog_as_of, versions_sql.CATALOG_AS_OF_SQL),
    "catalog_history": (versions.catalog_history, versions_sql.CATALOG_HISTORY_SQL),
    "price_change_log": (versions.price_change_log, versions_sql.PRICE_CHANGE_LOG_SQL),
    "delivery_change_summary": (versions.delivery_change_summary, versions_sql.DELIVERY_CHANGE_SUMMARY_SQL),
    "vendor_feed_quality": (reports.vendor_feed_quality, reports_sql.VENDOR_FEED_QUALITY_SQL),
    "catalog_growth": (versions.catalog_growth, versions_sql.CATALOG_GROWTH_SQL),
    "near_duplicate_titles": (reports.near_duplicate_titles, reports_sql.NEAR_DUPLICATE_TITLES_SQL),
    "title_clusters": (reports.title_clusters, reports_sql.TITLE_CLUSTERS_SQL),
    "build_prompts": (publishing.build_prompts, publishing_sql.BUILD_PROMPTS_SQL),
    "chat_requests": (publishing.chat_requests, publishing_sql.CHAT_REQUESTS_SQL),
    "template_descriptions": (publishing.template_descriptions, publishing_sql.TEMPLATE_DESCRIPTIONS_SQL),
    "build_listings": (publishing.build_listings, publishing_sql.BUILD_LISTINGS_SQL),
    "idempotency_keys": (publishing.idempotency_keys, publishing_sql.IDEMPOTENCY_KEYS_SQL),
    "choose_descriptions": (publishing.choose_descriptions, publishing_sql.CHOOSE_DESCRIPTIONS_SQL),
    "recover_blank_fields": (upkeep.recover_blank_fields, upkeep_sql.RECOVER_BLANK_FIELDS_SQL),
    "description_refresh_plan": (upkeep.description_refresh_plan, upkeep_sql.DESCRIPTION_REFRESH_PLAN_SQL),
    "listing_lineage": (upkeep.listing_lineage, upkeep_sql.LISTING_LINEAGE_SQL),
    "last_valid_catalog": (quarantine_jobs.last_valid_catalog, upkeep_sql.LAST_VALID_CATALOG_SQL),
    "quarantine_followup": (quarantine_jobs.quarantine_followup, upkeep_sql.QUARANTINE_FOLLOWUP_SQL),
    "unify_products": (products.unify_products, products_sql.UNIFY_PRODUCTS_SQL),
    "prompt_keywords": (products.prompt_keywords, products_sql.PROMPT_KEYWORDS_SQL),
    "withdraw_delivery": (sku_catalog.withdraw_delivery, versions_sql.WITHDRAW_DELIVERY_SQL),
    "description_quality_by_model": (runs.description_quality_by_model, runs_sql.DESCRIPTION_QUALITY_BY_MODEL_SQL),
    "storefront_cleanup": (upkeep.storefront_cleanup, upkeep_sql.STOREFRONT_CLEANUP_SQL),
    "description_source_mix": (publishing.description_source_mix, publishing_sql.DESCRIPTION_SOURCE_MIX_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables_dir, name):
    query, sql = CASES[name]
    actual = rows_of_spark(query(spark, tables_dir))
    expected = rows_of_duck(duck(tables_dir).execute(sql))
    assert_same_rows(actual, expected)
