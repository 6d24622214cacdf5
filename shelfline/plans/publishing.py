"""Publishing queries: prompts, requests, fallback texts, listings and recorded descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans.catalog import clean_catalog
from shelfline.publishing import build, recorded, texts
from shelfline.sources.tables import read_table


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The description-writing prompt for each clean product."""
    clean = clean_catalog(spark, tables_dir, ["vendor", "product_type", "features"])
    return clean.select("delivery_id", "line_no", build.prompt().alias("prompt"))


def chat_requests(spark: SparkSession, tables_dir: str, model: str = texts.DEFAULT_MODEL) -> DataFrame:
    """The chat request sent to a description model for each clean product."""
    req = build.with_chat_request(clean_catalog(spark, tables_dir, ["vendor", "product_type", "features"]), model)
    return req.select("delivery_id", "line_no", "model", "messages", "max_tokens", "temperature")


def template_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fallback description paragraph for each clean product."""
    return clean_catalog(spark, tables_dir, ["vendor"]).select(
        "delivery_id", "line_no", build.template_description().alias("body"))


def build_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The storefront listing for each clean product, with its price variant."""
    clean = clean_catalog(spark, tables_dir, ["vendor", "product_type", "tags", "price"])
    return clean.select("delivery_id", "line_no", *build.listing_columns(build.template_description()))


def idempotency_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A SHA-256 key per clean product's (title, sku), so a repeated publish is recognised."""
    return clean_catalog(spark, tables_dir, []).select(
        "delivery_id", "line_no", "title", "sku", build.idempotency_key().alias("idempotency_key"))


def choose_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and published product: the description the fallback order gives from recorded calls."""
    return recorded.choose_descriptions(read_table(spark, tables_dir, "model_calls"),
                                        read_table(spark, tables_dir, "publish_attempts"))


def description_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: published products by description source and the template share."""
    return recorded.description_source_mix(choose_descriptions(spark, tables_dir))
