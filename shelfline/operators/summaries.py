"""Per-vendor and per-type summaries of the clean catalog, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import is_missing


def vendor_summary(clean: DataFrame) -> DataFrame:
    """Per vendor: products, distinct SKUs, mean price, zero prices and missing titles.

    Aggregated first per (vendor, sku) and then per vendor, so the distinct SKU
    count needs no distinct-aggregate expansion and a large vendor is combined
    map-side in both steps.
    """
    per_sku = clean.groupBy("vendor", "sku").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price_sum"),
        F.count_if(F.col("price") == F.lit(0.0)).alias("zeros"),
        F.count_if(is_missing("title")).alias("untitled"),
    )
    return per_sku.groupBy("vendor").agg(
        F.sum("n").alias("products"),
        F.count("sku").alias("distinct_skus"),
        (F.sum("price_sum") / F.sum("n")).alias("avg_price"),
        F.sum("zeros").alias("zero_prices"),
        F.sum("untitled").alias("missing_titles"),
    )


def product_type_summary(clean: DataFrame) -> DataFrame:
    """Per product type: products, vendors and range and mean of positive prices."""
    positive = F.when(F.col("price") > F.lit(0.0), F.col("price"))
    per_vendor = clean.groupBy("product_type", "vendor").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(positive).alias("lo"), F.max(positive).alias("hi"),
        F.sum(positive).alias("total"), F.count(positive).alias("k"),
    )
    return per_vendor.groupBy("product_type").agg(
        F.sum("n").alias("products"),
        F.count("vendor").alias("vendors"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
        F.try_divide(F.sum("total"), F.sum("k")).alias("avg_price"),
    )


def top_vendors(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with most rows, ties by vendor; ranks 1..k without gaps.

    The ordered limit is planned as a per-partition top-k merged on one task,
    so only ``k`` rows per partition ever move.
    """
    counts = clean.groupBy("vendor").agg(F.count(F.lit(1)).alias("products"))
    top = counts.orderBy(F.col("products").desc(), F.col("vendor").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("products").desc(), F.col("vendor").asc()))
    return top.select(rank.alias("rank"), "vendor", "products")


def approx_distinct_skus(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per vendor: exact rows and a HyperLogLog++ estimate of distinct SKUs."""
    return clean.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("sku", rsd).cast("double").alias("distinct_skus"),
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: exact count and approximate median and 90th percentile of positive prices."""
    positive = clean.where(F.col("price") > F.lit(0.0))
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    out = positive.groupBy("product_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("product_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def lists_for_repeated(per_value: DataFrame, keys: list[str], value: str, count: str,
                       list_name: str) -> DataFrame:
    """Groups whose summed ``count`` is above 1, with their distinct non-null values sorted.

    ``per_value`` has one row per (keys, value) with a row count.  Group sizes
    are summed first (combined map-side); values are gathered only for the
    groups that repeat, so no list is built for the many groups of one row.
    """
    sizes = per_value.groupBy(*keys).agg(F.sum(count).alias("rows")).where(F.col("rows") > 1)
    sizes = sizes.select(*[F.col(k).alias(f"_size_{k}") for k in keys], F.col("rows").alias("_size_rows"))
    cond = [per_value[k].eqNullSafe(sizes[f"_size_{k}"]) for k in keys]
    repeated = per_value.join(sizes, cond, "inner")
    return repeated.groupBy(*keys).agg(
        F.max("_size_rows").alias("rows"), F.array_sort(F.collect_list(value)).alias(list_name))


def duplicate_skus(clean: DataFrame) -> DataFrame:
    """Non-null SKUs on more than one row, with their distinct titles in code-point order."""
    per_title = clean.where(F.col("sku").isNotNull()).groupBy("sku", "title").agg(
        F.count(F.lit(1)).alias("n"))
    return lists_for_repeated(per_title, ["sku"], "title", "n", "titles")


def dedupe_leftovers(clean_with_raw_title: DataFrame) -> DataFrame:
    """Clean (title, sku) pairs held by several rows, with the raw titles they came from."""
    per_raw = clean_with_raw_title.groupBy("title", "sku", "raw_title").agg(
        F.count(F.lit(1)).alias("n"))
    return lists_for_repeated(per_raw, ["title", "sku"], "raw_title", "n", "raw_titles")
