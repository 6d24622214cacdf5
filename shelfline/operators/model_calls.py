"""Health, latency and cost reports over the log of description-model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import strip_unicode_space
from shelfline.publishing.texts import MAX_TOKENS, PROMPT_WORDS


def provider_health(calls: DataFrame) -> DataFrame:
    """Per (run_date, provider): calls, errors, timeouts, error rate and products served.

    Products are distinct (sku, title) pairs, null equal to null; counting them
    through a first aggregate per pair keeps every step combinable map-side.
    """
    is_error = F.col("outcome") == F.lit("error")
    per_product = calls.groupBy("run_date", "provider", "sku", "title").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_error).alias("e"),
        F.count_if(is_error & F.col("latency_ms").isNull()).alias("t"),
    )
    out = per_product.groupBy("run_date", "provider").agg(
        F.sum("n").alias("calls"), F.sum("e").alias("errors"), F.sum("t").alias("timeouts"),
        F.count(F.lit(1)).alias("products"),
    )
    return out.select("run_date", "provider", "calls", "errors", "timeouts",
                      (F.col("errors") / F.col("calls")).alias("error_rate"), "products")


def nearest_rank_percentiles(df: DataFrame, group: list[str], value: str,
                             percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest v with at least p% of values <= v.

    Values are first counted per (group, value), so the ordered pass runs over
    distinct values only; the cut is tested in integers (100 * cumulative >= p * n).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*group).orderBy(value)
    running = counts.select(
        *group, value,
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("c").over(Window.partitionBy(*group)).alias("n"),
    )
    aggs = [F.min(F.when(F.col("cum") * 100 >= F.col("n") * p, F.col(value))).alias(name)
            for name, p in percents.items()]
    return running.groupBy(*group).agg(F.max("n").alias("n"), *aggs)


def latency_percentiles(calls: DataFrame) -> DataFrame:
    return nearest_rank_percentiles(calls, ["run_date", "provider"], "latency_ms",
                                    {"p50_ms": 50, "p95_ms": 95})


def approx_latency_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per provider over the whole log: exact count and one-pass approximate quantiles."""
    timed = calls.where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    out = timed.groupBy("provider").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("provider", "n", F.col("q")[0].alias("p50_ms"),
                      F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"))


def token_usage(calls: DataFrame) -> DataFrame:
    ok = calls.where(F.col("outcome") == F.lit("ok"))
    return ok.groupBy("run_date", "provider", "model").agg(
        F.count(F.lit(1)).alias("ok_calls"),
        F.sum(F.coalesce(F.col("prompt_tokens"), F.lit(0)).cast("bigint")).alias("prompt_tokens"),
        F.sum(F.coalesce(F.col("completion_tokens"), F.lit(0)).cast("bigint")).alias("completion_tokens"),
    )


def empty_completions(calls: DataFrame) -> DataFrame:
    """Successful calls whose text is null or only white space of any Unicode kind."""
    text = strip_unicode_space("completion")
    hit = (F.col("outcome") == F.lit("ok")) & F.coalesce(text == F.lit(""), F.lit(True))
    return calls.where(hit).select("call_id", "run_date", "sku", "provider")


def repeated_groups(df: DataFrame, keys: list[str], id_col: str, count_name: str,
                    ids_name: str) -> DataFrame:
    """Groups of ``keys`` (null equal to null) with more than one row and their ids ascending.

    Group sizes are counted first with a map-side-combined aggregate; ids are
    gathered only for the groups that repeat.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
    cond = [df[k].eqNullSafe(sizes[k]) for k in keys]
    repeated = df.join(sizes, cond, "left_semi")
    ids = repeated.groupBy(*keys).agg(F.array_sort(F.collect_list(id_col)).alias(ids_name))
    return ids.select(*keys, F.size(ids_name).cast("bigint").alias(count_name), ids_name)


def duplicate_calls(calls: DataFrame) -> DataFrame:
    return repeated_groups(calls, ["run_date", "sku", "title", "provider"], "call_id",
                           "calls", "call_ids")


def description_quality(calls: DataFrame, shortest: int = PROMPT_WORDS[0], longest: int = PROMPT_WORDS[1],
                        token_limit: int = MAX_TOKENS) -> DataFrame:
    """Per model: successful answers by whether they keep to the length that the prompt asks for.

    ``cut_off`` counts answers of any length that used up the tokens they were allowed.
    """
    words = F.coalesce(F.regexp_count("completion", F.lit(r"(?U)\S+")), F.lit(0))
    answers = calls.where(F.col("outcome") == "ok").select("provider", "model", "completion_tokens", words.alias("words"))
    counts = answers.groupBy("provider", "model").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("words") == 0).alias("empty"),
        F.count_if((F.col("words") > 0) & (F.col("words") < shortest)).alias("too_short"),
        F.count_if(F.col("words").between(shortest, longest)).alias("fitting"),
        F.count_if(F.col("words") > longest).alias("too_long"),
        F.count_if(F.col("completion_tokens") >= token_limit).alias("cut_off"))
    return counts.withColumn("fitting_share", F.col("fitting") / F.col("answers"))
