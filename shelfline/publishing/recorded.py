"""Descriptions chosen from the recorded model calls of past publishing runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import strip_unicode_space
from shelfline.publishing.build import template_description

PROVIDER_ORDER = ("primary", "secondary")


def choose_descriptions(calls: DataFrame, attempts: DataFrame,
                        providers: Sequence[str] = PROVIDER_ORDER) -> DataFrame:
    """Per run and published product: the description the fallback order gives.

    A product is (run_date, sku, title), null equal to null.  The first
    provider in ``providers`` with a successful call that returned text wins
    (its earliest such call, then smallest call_id; text stripped of white
    space, an empty text kept); otherwise the fallback template is filled with
    the title and the vendor of the product's earliest attempt (then smallest
    attempt_id).  ``failed_calls`` counts the product's failed calls in that run.
    """
    product = ["run_date", "sku", "title"]
    published = attempts.groupBy(*product).agg(
        F.min(F.struct("attempted_at", "attempt_id", "vendor"))["vendor"].alias("vendor"))
    ok = (F.col("outcome") == F.lit("ok")) & F.col("completion").isNotNull()
    picks = [F.min(F.when(ok & (F.col("provider") == F.lit(p)),
                          F.struct("requested_at", "call_id", "completion")))["completion"].alias(f"_c{i}")
             for i, p in enumerate(providers)]
    per_call = calls.groupBy(*product).agg(
        *picks, F.count_if(F.col("outcome") == F.lit("error")).alias("failed_calls"))
    cond = [published[k].eqNullSafe(per_call[k]) for k in product]
    j = published.join(per_call, cond, "left").select(
        *[published[k] for k in product], "vendor",
        *[per_call[f"_c{i}"] for i in range(len(providers))], per_call["failed_calls"])
    text = F.coalesce(*[F.col(f"_c{i}") for i in range(len(providers))])
    source = F.coalesce(*[F.when(F.col(f"_c{i}").isNotNull(), F.lit(p)) for i, p in enumerate(providers)],
                        F.lit("template"))
    return j.select(
        *product,
        F.coalesce(strip_unicode_space(text), template_description("title", "vendor")).alias("description"),
        source.alias("source"),
        F.coalesce(F.col("failed_calls"), F.lit(0)).cast("bigint").alias("failed_calls"),
    )


def description_source_mix(chosen: DataFrame, providers: Sequence[str] = PROVIDER_ORDER) -> DataFrame:
    """Per run: published products, how many got their text from each source, and the template share."""
    sources = [*providers, "template"]
    mix = chosen.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("products"),
        *[F.count_if(F.col("source") == F.lit(s)).alias(s) for s in sources],
    )
    return mix.withColumn("template_share", F.col("template") / F.col("products"))
