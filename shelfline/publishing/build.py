"""Prompts, chat requests, fallback descriptions, listings and idempotency keys as columns.

All of these are pure expressions over a row, evaluated on the executors
inside generated code; nothing here calls a remote service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.json_text import json_string_literal
from shelfline.functions.numbers import price_text_two_decimals
from shelfline.functions.text import null_to_default
from shelfline.publishing import texts


def prompt(title="title", product_type="product_type", vendor="vendor", features="features") -> Column:
    d = texts.PROMPT_DEFAULTS
    return F.concat_ws(
        "\n",
        F.lit(texts.PROMPT_INSTRUCTION),
        F.concat(F.lit("Product: "), null_to_default(title, d["title"])),
        F.concat(F.lit("Category: "), null_to_default(product_type, d["product_type"])),
        F.concat(F.lit("Vendor: "), null_to_default(vendor, d["vendor"])),
        F.concat(F.lit("Features: "), null_to_default(features, d["features"])),
    )


def chat_messages(user_prompt: Column) -> Column:
    def message(role: str, content: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), content.alias("content"))
    return F.array(message("system", F.lit(texts.SYSTEM_MESSAGE)), message("user", user_prompt))


def with_chat_request(df: DataFrame, model: str = texts.DEFAULT_MODEL) -> DataFrame:
    """Add ``model``, ``messages``, ``max_tokens`` and ``temperature`` of the chat request."""
    return df.withColumns({
        "model": F.lit(model),
        "messages": chat_messages(prompt()),
        "max_tokens": F.lit(texts.MAX_TOKENS).cast("int"),
        "temperature": F.lit(texts.TEMPERATURE).cast("double"),
    })


def template_description(title="title", vendor="vendor") -> Column:
    d = texts.TEMPLATE_DEFAULTS
    return F.concat(F.lit(texts.TEMPLATE_BEFORE_TITLE), null_to_default(title, d["title"]),
                    F.lit(texts.TEMPLATE_BETWEEN), null_to_default(vendor, d["vendor"]),
                    F.lit(texts.TEMPLATE_AFTER_VENDOR))


def price_variants(price="price") -> Column:
    """One variant holding the price as two-decimal text; null when the price cannot be written."""
    text = price_text_two_decimals(price)
    return F.when(text.isNotNull(), F.array(F.struct(text.alias("price"))))


def listing_columns(body: Column) -> list[Column]:
    d = texts.LISTING_DEFAULTS
    return [
        null_to_default("title", d["title"]).alias("title"),
        body.alias("body_html"),
        null_to_default("vendor", d["vendor"]).alias("vendor"),
        null_to_default("product_type", d["product_type"]).alias("product_type"),
        null_to_default("tags", d["tags"]).alias("tags"),
        F.lit(True).alias("published"),
        price_variants().alias("variants"),
    ]


def idempotency_key(title="title", sku="sku") -> Column:
    """SHA-256 (lower-case hex) of the UTF-8 JSON text {"title":T,"sku":S}."""
    text = F.concat(F.lit('{"title":'), json_string_literal(title), F.lit(',"sku":'),
                    json_string_literal(sku), F.lit("}"))
    return F.sha2(text, 256)
