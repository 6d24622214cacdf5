"""Stream feed deliveries into storefront requests: only what is new or changed is sent."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.clean import clean_rows, first_per_key
from shelfline.operators.sequences import chunk_previous
from shelfline.publishing import build
from shelfline.sources.files import read_catalog
from shelfline.sources.shipping import ship_package
from shelfline.sources.tables import with_arrival
from shelfline.streaming.jobs import FEED_SCHEMA, _reader, _run

PRODUCT = ["title", "vendor"]
SENT_FIELDS = ("product_type", "tags", "price")
LATEST_SCHEMA = "title string, vendor string, product_type string, tags string, price string, in_batch int"
REQUEST_SCHEMA = ("delivery_id long, line_no int, title string, vendor string, action string, "
                  "product_type string, tags string, price string, batch long")


class ProductSink(Protocol):
    """A storefront that takes product requests; it ignores a key that it has already handled."""

    def send(self, request: dict, idempotency_key: str) -> None: ...


def product_requests(rows: DataFrame, sent: DataFrame | None) -> DataFrame:
    """The creates and updates that newly arrived feed rows call for.

    Of a delivery, each product's last row counts.  It is compared with the
    product's row in the delivery before or, for the first one, with what
    ``sent`` says was sent last.
    """
    cleaned = clean_rows(rows).where(F.col("title") != "")
    listed = cleaned.select("delivery_id", "line_no", "arrived_at", *build.listing_columns(F.lit(""))) \
        .withColumn("price", F.get("variants", F.lit(0))["price"])
    last = first_per_key(listed.select("delivery_id", "line_no", "arrived_at", "title", "vendor", *SENT_FIELDS),
                         ["title", "vendor", "delivery_id"], [F.col("line_no")], last=True)
    chunks = last.select(F.struct("title", "vendor").alias("product"), "delivery_id", "line_no",
                         F.col("arrived_at").alias("_arrived_at"), F.struct(*SENT_FIELDS).alias("now"))
    compared = chunk_previous(chunks, "product", "now")
    if sent is not None:
        known = sent.select(F.struct("title", "vendor").alias("product"), F.struct(*SENT_FIELDS).alias("known"))
        compared = compared.join(known, "product", "left") \
            .withColumn("prev", F.when(F.col("has_prev"), F.col("prev")).otherwise(F.col("known")))
    action = (F.when(F.col("prev").isNull(), "create").when(~F.col("now").eqNullSafe(F.col("prev")), "update"))
    return compared.withColumn("action", action).where(F.col("action").isNotNull()) \
        .select("delivery_id", "line_no", "product.*", "action", "now.*", "_arrived_at")


def _send_all(requests: DataFrame, sink: Callable[[], ProductSink]) -> DataFrame:
    """Send each product's requests in arrival order; a failure stops the batch, which is then repeated."""
    key = F.sha2(F.to_json(F.struct("delivery_id", "line_no")), 256)
    ordered = requests.repartition("title", "vendor").sortWithinPartitions(
        F.col("_arrived_at").asc_nulls_last(), "delivery_id") \
        .select(key.alias("key"), F.struct("title", "vendor", "action", *SENT_FIELDS).alias("request"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = sink()
        for pdf in batches:
            for key, request in zip(pdf["key"], pdf["request"]):
                client.send(dict(request), key)
            yield pdf[["key"]]

    return ordered.mapInPandas(run, "key string")


def sync_storefront_stream(spark: SparkSession, feed_landing: str, deliveries: DataFrame, sink: Callable[[], ProductSink],
                           out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Send what each newly landed delivery adds or changes; keep every request in ``out/requests``.

    Files land in arrival order, each delivery whole.  A batch first writes
    its requests, then sends them and records that in ``out/sent``; a batch
    that is repeated after a restart sends nothing when that record exists.
    If it stopped halfway, the same keys are sent again for the storefront to
    recognise.

    What each product was last sent is kept in ``out/latest``, so a batch reads
    one row per product from each of a few tables, not all earlier requests.
    """
    ship_package(spark)
    feed = _reader(spark, FEED_SCHEMA, max_files_per_trigger).parquet(feed_landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if read_catalog(session, f"{out}/sent/batch={batch_id}") is not None:
            return
        path = f"{out}/requests/batch={batch_id}"
        sent = _read_latest(session, out, latest_tables(batch_id))
        product_requests(with_arrival(batch, deliveries), sent).write.mode("overwrite").parquet(path)
        requests = session.read.parquet(path)

        order = [F.col("_arrived_at").isNull(), F.col("_arrived_at"), F.col("delivery_id")]
        latest = first_per_key(requests, PRODUCT, order, last=True).select(*PRODUCT, *SENT_FIELDS, F.lit(batch_id).alias("in_batch"))
        covered = _read_latest(session, out, [n for n in latest_tables(batch_id) if n not in latest_tables(batch_id + 1)])
        if covered is not None:
            latest = first_per_key(latest.unionByName(covered), PRODUCT, [F.col("in_batch")], last=True)
        latest.write.mode("overwrite").parquet(f"{out}/latest/{batch_id + 1}")
        _send_all(requests, sink).write.mode("overwrite").parquet(f"{out}/sent/batch={batch_id}")

    _run(feed.writeStream.foreachBatch(process), checkpoint)


def latest_tables(batches: int) -> list[int]:
    """Numbers of the tables in ``out/latest`` that together cover the first ``batches`` batches.

    Table n covers the batches up to the n-th, as many as the largest power of
    two that divides n.  So a batch reads at most one table for each binary
    digit of its number, and no table is ever changed.
    """
    return [batches, *latest_tables(batches & (batches - 1))] if batches else []


def _read_latest(spark: SparkSession, out: str, tables: list[int]) -> DataFrame | None:
    """What each product was last sent, by the given tables; None without tables."""
    if not tables:
        return None
    rows = spark.read.schema(LATEST_SCHEMA).parquet(*(f"{out}/latest/{n}" for n in tables))
    return first_per_key(rows, PRODUCT, [F.col("in_batch")], last=True)


def read_requests(spark: SparkSession, out: str) -> DataFrame:
    """Every request made so far, with the batch that sent it."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(f"{out}/requests")
