"""Publishing that goes on where earlier runs stopped, from a journal of answers.

The journal holds every text that a description model returned and every
outcome of a storefront request, per product (title, sku).  A run works in
portions, one per task, and each task adds its portion's answers when it ends, so
after a stop only the portions under way are asked again.  Nothing that has an
answer is asked or sent twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.text import strip_unicode_space
from shelfline.operators.clean import first_per_key
from shelfline.publishing import build, remote
from shelfline.sources.files import read_catalog
from shelfline.sources.shipping import ship_package
from shelfline.sources.storage import fresh_location, write_once
from shelfline.sources.tables import arrival_key

ANSWERS = "title string, sku string, answered_at timestamp, number long, body_html string, description_source string"
OUTCOMES = "title string, sku string, attempted_at timestamp, number long, status string, listing_id long, error string"
PRODUCT = ["title", "sku"]
# Products that a task describes or sends before their answers are added to the journal.
PORTION_ROWS = 10_000
# With this committer a task's file is in its place once the task ends, and stays there if the job fails later.
KEEP_FINISHED_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def answers_of_calls(calls: DataFrame) -> DataFrame:
    """Journal entries of a log of model calls: every successful call that returned a text, even an empty one."""
    return calls.where((F.col("outcome") == "ok") & F.col("completion").isNotNull()).select(
        *PRODUCT, F.col("requested_at").alias("answered_at"), F.col("call_id").alias("number"),
        strip_unicode_space("completion").alias("body_html"), F.col("provider").alias("description_source"))


def outcomes_of_attempts(attempts: DataFrame) -> DataFrame:
    """Journal entries of a log of publish attempts."""
    return attempts.select(*PRODUCT, "attempted_at", F.col("attempt_id").alias("number"), "status", "listing_id", "error")


def _read(spark: SparkSession, journal: str, kind: str, schema: str) -> DataFrame:
    stored = read_catalog(spark, f"{journal}/{kind}")
    if stored is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{journal}/{kind}").drop("part")


def _same_product(left: DataFrame, right: DataFrame) -> Column:
    return left["title"].eqNullSafe(right["title"]) & left["sku"].eqNullSafe(right["sku"])


def with_journal(products: DataFrame, answers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``products`` with what the journal knows: ``settled``, ``known_listing`` and ``known_text``.

    ``settled`` is ``present`` for a product with a created listing (the
    earliest one is known), ``refused`` for one that the storefront rejected,
    else null.  ``known_text`` is the latest answer of a model.
    """
    created = F.min(F.when(F.col("status") == "created", F.struct("attempted_at", "number", "listing_id")))
    per_product = outcomes.groupBy(*PRODUCT).agg(
        created.alias("created"), F.count_if(F.col("status") == "rejected").alias("rejections"))
    texts = answers.where(F.col("description_source") != "template").groupBy(*PRODUCT) \
        .agg(F.max(F.struct("answered_at", "number", "body_html")).alias("answer"))
    settled = F.when(F.col("created").isNotNull(), "present").when(F.col("rejections") > 0, "refused")
    return products.join(per_product, _same_product(products, per_product), "left") \
        .join(texts, _same_product(products, texts), "left") \
        .select(*[products[c] for c in products.columns], settled.alias("settled"),
                F.col("created.listing_id").alias("known_listing"), F.col("answer.body_html").alias("known_text"))


def _portions(products: DataFrame, portion_rows: int, partitions: int | None) -> Iterator[DataFrame]:
    """``products`` with about ``portion_rows`` rows a task, in as many parts as ``partitions`` tasks at once need."""
    spark, rows = products.sparkSession, products.count()
    if not partitions:
        tasks = max(-(-rows // portion_rows), spark.sparkContext.defaultParallelism)
        if rows:
            yield products.repartition(tasks, *PRODUCT)
        return
    parts = -(-rows // (portion_rows * partitions))
    if parts > 1:
        path = fresh_location(spark, "portions")
        products.withColumn("portion", F.pmod(F.xxhash64(*PRODUCT), F.lit(parts))).write.partitionBy("portion").parquet(path)
        products = spark.read.parquet(path)
    for part in range(parts):
        chosen = products.where(F.col("portion") == part).drop("portion") if parts > 1 else products
        yield chosen.repartition(partitions, *PRODUCT)


def _add(entries: DataFrame, path: str) -> str:
    """Write journal entries task by task; returns ``path``."""
    entries.write.options(**KEEP_FINISHED_TASKS).parquet(path)
    return path


def resume_publishing(catalog: DataFrame, answers: DataFrame, outcomes: DataFrame, providers: Sequence[remote.Provider],
                      storefront: Callable[[], remote.Storefront], journal: str, portion_rows: int = PORTION_ROWS,
                      threads: int = 1, partitions: int | None = None) -> DataFrame:
    """Describe and send every product that no earlier run has settled; one row per (title, sku).

    ``catalog`` is the clean catalog with ``arrived_at``; of rows that share
    title and sku the first to arrive counts.  ``answers`` and ``outcomes`` are
    entries kept elsewhere (see ``answers_of_calls``); those in the folder
    ``journal`` are added to them, and new ones are written there.

    ``status`` is ``present`` or ``refused`` for products that are left alone,
    else the outcome of this run's request.  ``description_source`` is
    ``journal`` for a text that was known.  A product whose request failed is
    sent again by the next run, with the text that it already has.  At most
    ``partitions * threads`` calls run at once when ``partitions`` is given.
    """
    spark = catalog.sparkSession
    ship_package(spark)
    answers = answers.unionByName(_read(spark, journal, "answers", ANSWERS))
    outcomes = outcomes.unionByName(_read(spark, journal, "outcomes", OUTCOMES))
    products = write_once(with_journal(first_per_key(catalog, PRODUCT, arrival_key()), answers, outcomes), "products")
    open_products = products.where("settled IS NULL")
    run = uuid.uuid4().hex
    number = F.lit(0).cast("long").alias("number")
    answered = []
    for portions in _portions(open_products.where("known_text IS NULL"), portion_rows, partitions):
        described = remote.generate_descriptions(portions, providers, threads, keep=PRODUCT)
        answered.append(_add(
            described.select(*PRODUCT, F.current_timestamp().alias("answered_at"), number, "body_html", "description_source"),
            f"{journal}/answers/part={run}-{len(answered)}"))
    text = ["body_html", "description_source"]
    ready = open_products.where("known_text IS NOT NULL") \
        .withColumns({"body_html": F.col("known_text"), "description_source": F.lit("journal")})
    if answered:
        new = spark.read.schema(ANSWERS).parquet(*answered)
        ready = ready.unionByName(open_products.join(new, _same_product(open_products, new)).select(
            *[open_products[c] for c in open_products.columns], *[new[c] for c in text]))
    sent = []
    for portions in _portions(ready, portion_rows, partitions):
        # The listing replaces a missing title; the journal keeps the product's own.
        requests = portions.select(
            F.struct(*PRODUCT).alias("product"), "description_source", build.idempotency_key().alias("idempotency_key"),
            *build.listing_columns(F.col("body_html"))) \
            .select("product.*", "description_source", "body_html", "idempotency_key", remote.listing_text().alias("listing"))
        outcome = remote.send_requests(requests, storefront, threads, keep=[*PRODUCT, *text])
        sent.append(_add(
            outcome.select(*PRODUCT, F.current_timestamp().alias("attempted_at"), number, "status", "listing_id", "error",
                           "description_source", "body_html"),
            f"{journal}/outcomes/part={run}-{len(sent)}"))
    result = ["title", "sku", "description_source", "body_html", "status", "listing_id", "error"]
    nothing = F.lit(None).cast("string")
    settled = products.where("settled IS NOT NULL").select(
        *PRODUCT, nothing.alias("description_source"), nothing.alias("body_html"), F.col("settled").alias("status"),
        F.col("known_listing").alias("listing_id"), nothing.alias("error"))
    if not sent:
        return settled
    return settled.unionByName(
        spark.read.schema(f"{OUTCOMES}, description_source string, body_html string").parquet(*sent).select(*result))
