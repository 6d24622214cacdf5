"""Products behind clean-catalog rows: rows united by shared numbers, and the words that tell products apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import strip_unicode_space
from shelfline.operators.clean import DEFAULT_PRODUCT_TYPE, DEFAULT_VENDOR
from shelfline.operators.similarity import connected_components
from shelfline.sources.storage import write_once
from shelfline.sources.tables import arrival_key

# Numbers that identify a product, and the texts that vendors write when there is none.
IDENTIFIERS = ("sku", "barcode")
NO_IDENTIFIER = ("", "n/a")
UNITED_FIELDS = ("sku", "title", "vendor", "product_type", "tags", "description", "price")
ROW = ["delivery_id", "line_no"]

KEYWORDS = 5
WORD = r"[\p{L}\p{Nd}]+"
SCORE_DECIMALS = 6


def identifier(column: str) -> Column:
    """A number as it is compared: lower case, without white space at its ends; null when it identifies nothing."""
    text = F.lower(strip_unicode_space(column))
    return F.when(~text.isin(*NO_IDENTIFIER), text)


def _has_value(column: str) -> Column:
    if column == "price":
        return F.col(column) != 0
    present = strip_unicode_space(column) != ""
    if column == "sku":
        return identifier(column).isNotNull()
    default = {"vendor": DEFAULT_VENDOR, "product_type": DEFAULT_PRODUCT_TYPE}.get(column)
    return present & (F.col(column) != default) if default else present


def unify_products(catalog: DataFrame) -> DataFrame:
    """One row per product: clean rows that share a SKU or a barcode, directly or through further rows.

    ``catalog`` is the clean catalog with ``arrived_at``.  Every field comes
    from the last row to arrive that has a value for it, else from the last row;
    ``delivery_id`` and ``line_no`` are the last row's, and ``merged_rows``
    counts the rows.

    The links run between numbers, not between rows, so a number on very many
    rows is one node, and its rows are combined before they are shuffled.
    """
    numbered = catalog.select(*ROW, "arrived_at", *UNITED_FIELDS,
                              *[F.concat(F.lit(f"{c}:"), identifier(c)).alias(f"_{c}") for c in IDENTIFIERS])
    links = numbered.where(F.col("_sku").isNotNull() & F.col("_barcode").isNotNull()) \
        .select(F.col("_sku").alias("src"), F.col("_barcode").alias("dst")).distinct()
    groups = connected_components(links)
    alone = F.concat(F.lit("row:"), F.concat_ws(":", *ROW))
    joined = numbered.withColumn("node", F.coalesce("_sku", "_barcode")).join(groups, "node", "left") \
        .withColumn("product", F.coalesce("label", "node", alone))

    def known(column: str) -> Column:
        """The column's last value, within the place of its row."""
        return F.max(F.when(_has_value(column), F.struct(*arrival_key(), F.col(column).alias("value")))).alias(f"known_{column}")

    order = F.struct(*arrival_key(), F.struct(*UNITED_FIELDS).alias("row"))
    united = joined.groupBy("product").agg(
        F.max(order).alias("last"), F.count(F.lit(1)).alias("merged_rows"), *map(known, UNITED_FIELDS))
    fields = [F.when(F.col(f"known_{c}").isNotNull(), F.col(f"known_{c}.value")).otherwise(F.col(f"last.row.{c}")).alias(c)
              for c in UNITED_FIELDS]
    return united.select(F.col("last._delivery_id").alias("delivery_id"), F.col("last._line_no").alias("line_no"),
                         *fields, "merged_rows")


def prompt_keywords(catalog: DataFrame, keywords: int = KEYWORDS) -> DataFrame:
    """The most telling words of each clean row, best first: frequent in the row, rare in the catalog.

    A word scores its count in the row's title, tags and features times the
    logarithm of all rows over the rows that hold it.  Words of every row
    score 0 and are left out; equal scores are ordered by word.
    """
    text = F.concat_ws(" ", "title", "tags", "features")
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)
    rows = write_once(catalog.select(*ROW, words.alias("words")), "catalog-words")
    total = rows.count()
    held = rows.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    # Both sides are stored, so Spark can split the rows of a very common word.
    counted = rows.select(*ROW, F.explode("words").alias("word")).groupBy(*ROW, "word").agg(F.count(F.lit(1)).alias("t"))
    score = F.round(F.col("t") * F.ln(F.lit(total) / F.col("d")), SCORE_DECIMALS)
    scored = write_once(counted, "word-counts").join(write_once(held, "word-rows"), "word") \
        .select(*ROW, "word", score.alias("score")).where("score > 0")
    best = scored.groupBy(*ROW).agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "word"))).alias("all"))
    chosen = F.transform(F.slice("all", 1, keywords), lambda w: w["word"])
    return rows.select(*ROW).join(best, ROW, "left") \
        .select(*ROW, F.coalesce(chosen, F.array().cast("array<string>")).alias("keywords"))
