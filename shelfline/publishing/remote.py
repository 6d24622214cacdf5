"""Stages that call remote services: description models and the storefront.

Both run as ``mapInPandas`` over Arrow batches.  Clients are created once per
partition on the executor from a factory, so credentials never travel in a
column, and every call is guarded so one failing row never fails the task.
The number of partitions bounds how many calls run at once.

Remote calls are side effects: a stage must be written out once (for
example with :func:`shelfline.plans.jobs.write_once`) before anything else
reads it, because Spark re-runs ``mapInPandas`` on every action and on task
retries.  Each listing carries an idempotency key so that a retried create
can be recognised by the storefront.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.publishing import build


class DescriptionModel(Protocol):
    """A description-writing model: returns the completion text, or raises."""

    def complete(self, request: dict) -> str | None: ...


class Storefront(Protocol):
    """A storefront API: creates a listing and returns (status, listing_id, error)."""

    def create(self, listing: dict, idempotency_key: str) -> tuple[str, int | None, str | None]: ...


# A provider is a name, the model it is asked for, and a factory that builds
# its client on the executor; the factory returns None when the provider is
# not configured there (for example, it has no key).
Provider = tuple[str, str, Callable[[], DescriptionModel | None]]

DESCRIPTION_SCHEMA = ("delivery_id bigint, line_no int, body_html string, "
                      "description_source string, generation_errors array<string>")
PUBLISH_SCHEMA = "idempotency_key string, status string, listing_id bigint, error string"


def _describe(request_json: str, template: str, clients: list[tuple[str, str, DescriptionModel | None]]):
    errors: list[str] = []
    request = json.loads(request_json)
    for name, model, client in clients:
        if client is None:
            continue
        try:
            text = client.complete({**request, "model": model})
        except Exception as exc:  # a failing provider hands over to the next one
            errors.append(f"{name}: {type(exc).__name__}: {exc}")
            continue
        if text is None:
            errors.append(f"{name}: no text returned")
            continue
        return text.strip(), name, errors
    return template, "template", errors


def generate_descriptions(products: DataFrame, providers: Sequence[Provider], threads: int = 1,
                          partitions: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Ask each provider in turn, falling back to the template; one row per product.

    ``products`` needs delivery_id, line_no, title, vendor, product_type and
    features.  The first provider whose call returns text wins (an empty text
    counts); a provider that raises or returns nothing is recorded in
    ``generation_errors`` and the next one is tried.  At most
    ``partitions * threads`` calls run at once when ``partitions`` is given.
    Text columns named in ``keep`` pass unchanged.
    """
    if partitions:
        products = products.repartition(partitions)
    requests = build.with_chat_request(products).select(
        "delivery_id", "line_no",
        F.to_json(F.struct("messages", "max_tokens", "temperature")).alias("request"),
        build.template_description().alias("template"), *keep,
    )
    providers, keep = list(providers), list(keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clients = [(name, model, factory()) for name, model, factory in providers]
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for pdf in batches:
                results = list(pool.map(lambda a: _describe(a[0], a[1], clients),
                                        zip(pdf["request"], pdf["template"])))
                yield pd.DataFrame({
                    "delivery_id": pdf["delivery_id"], "line_no": pdf["line_no"],
                    "body_html": [r[0] for r in results],
                    "description_source": [r[1] for r in results],
                    "generation_errors": [r[2] for r in results],
                    **{c: pdf[c] for c in keep},
                })

    return requests.mapInPandas(run, ", ".join([DESCRIPTION_SCHEMA, *[f"{c} string" for c in keep]]))


def _publish_one(listing_json: str, key: str, client: Storefront):
    try:
        status, listing_id, error = client.create(json.loads(listing_json), key)
    except Exception as exc:  # the row is recorded as an error and the batch goes on
        return "error", None, f"{type(exc).__name__}: {exc}"
    return status, listing_id, error


def listing_text() -> Column:
    """The listing columns built by :func:`shelfline.publishing.build.listing_columns` as the JSON text of a request."""
    return F.to_json(F.struct("title", "body_html", "vendor", "product_type", "tags", "published", "variants"))


def send_requests(requests: DataFrame, storefront: Callable[[], Storefront], threads: int = 1,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Send one create request per row (idempotency_key, listing); its outcome beside the text columns in ``keep``."""
    keep = list(keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = storefront()
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for pdf in batches:
                results = list(pool.map(lambda a: _publish_one(a[0], a[1], client),
                                        zip(pdf["listing"], pdf["idempotency_key"])))
                yield pd.DataFrame({
                    "idempotency_key": pdf["idempotency_key"],
                    "status": [r[0] for r in results],
                    "listing_id": pd.array([r[1] for r in results], dtype="Int64"),
                    "error": [r[2] for r in results],
                    **{c: pdf[c] for c in keep},
                })

    return requests.select("idempotency_key", "listing", *keep) \
        .mapInPandas(run, ", ".join([PUBLISH_SCHEMA, *[f"{c} string" for c in keep]]))


def publish(listings: DataFrame, storefront: Callable[[], Storefront], threads: int = 1,
            partitions: int | None = None) -> DataFrame:
    """Send one create request per idempotency key; record its outcome on every row with that key.

    The status is created, rejected or error.  Of rows that share a key, the
    first by delivery and line is sent.

    ``listings`` needs delivery_id, line_no, idempotency_key and the listing
    columns built by :func:`shelfline.publishing.build.listing_columns`.  At
    most ``partitions * threads`` requests run at once when ``partitions`` is given.
    """
    requests = listings.groupBy("idempotency_key") \
        .agg(F.min(F.struct("delivery_id", "line_no", listing_text().alias("listing"))).alias("first")) \
        .select("idempotency_key", "first.listing")
    if partitions:
        requests = requests.repartition(partitions)
    outcomes = send_requests(requests, storefront, threads)
    return listings.select("delivery_id", "line_no", "idempotency_key").join(outcomes, "idempotency_key") \
        .select("delivery_id", "line_no", "idempotency_key", "status", "listing_id", "error")


def publish_summary(results: DataFrame) -> DataFrame:
    """Rows read, rows created and the message of one publishing run."""
    out = results.agg(F.count(F.lit(1)).alias("total_products"),
                      F.count_if(F.col("status") == F.lit("created")).alias("processed_count"))
    return out.withColumn("message", F.concat(F.lit("Successfully processed "),
                                              F.col("processed_count").cast("string"), F.lit(" products")))


class ListingStore(Protocol):
    """A storefront API that can also update an existing listing."""

    def create(self, listing: dict, idempotency_key: str) -> tuple[str, int | None, str | None]: ...

    def update(self, listing_id: int, listing: dict) -> tuple[str, int | None, str | None]: ...


APPLY_SCHEMA = "title string, vendor string, action string, status string, listing_id bigint, error string"


def _apply_one(action: str, listing_id: str | None, listing_json: str, key: str, client: ListingStore):
    listing = json.loads(listing_json)
    try:
        if action == "create":
            return client.create(listing, key)
        return client.update(int(listing_id), listing)
    except Exception as exc:  # the product is recorded as an error and the batch goes on
        return "error", int(listing_id) if listing_id else None, f"{type(exc).__name__}: {exc}"


def apply_listing_plan(plan: DataFrame, listings: DataFrame, store: Callable[[], ListingStore],
                       threads: int = 1, partitions: int | None = None) -> DataFrame:
    """Send one create or update per planned product; ``unchanged`` products are skipped.

    ``plan`` has title, vendor, action and listing_id; ``listings`` has the
    listing columns and ``idempotency_key`` per (title, vendor).
    """
    todo = plan.where(F.col("action") != F.lit("unchanged")).join(listings, ["title", "vendor"], "inner")
    payload = todo.select(
        # Ids travel as text: pandas would turn a column with missing ids into floats.
        "title", "vendor", "action", F.col("listing_id").cast("string").alias("listing_id"), "idempotency_key",
        F.to_json(F.struct("title", "body_html", "vendor", "product_type", "tags", "published",
                           "variants")).alias("listing"))
    if partitions:
        payload = payload.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = store()
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for pdf in batches:
                args = zip(pdf["action"], pdf["listing_id"], pdf["listing"], pdf["idempotency_key"])
                results = list(pool.map(lambda a: _apply_one(*a, client), args))
                yield pd.DataFrame({
                    "title": pdf["title"], "vendor": pdf["vendor"], "action": pdf["action"],
                    "status": [r[0] for r in results],
                    "listing_id": pd.array([r[1] for r in results], dtype="Int64"),
                    "error": [r[2] for r in results],
                })

    return payload.mapInPandas(run, APPLY_SCHEMA)


class ListingRemover(Protocol):
    """A storefront API that can delete a listing; it raises when it can't, and LookupError when there is none."""

    def remove(self, listing_id: int) -> None: ...


def _remove_one(listing_id: int, client: ListingRemover) -> tuple[bool, str | None]:
    try:
        client.remove(int(listing_id))
    except LookupError:  # already gone, as after a repeated task
        return True, None
    except Exception as exc:  # the listing is recorded as still there and the batch goes on
        return False, f"{type(exc).__name__}: {exc}"
    return True, None


def remove_listings(listings: DataFrame, store: Callable[[], ListingRemover], threads: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Delete each listing once; one row per listing with ``removed`` and the error, if any."""
    ids = listings.select("listing_id")
    if partitions:
        ids = ids.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = store()
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for pdf in batches:
                results = list(pool.map(lambda i: _remove_one(i, client), pdf["listing_id"]))
                yield pd.DataFrame({"listing_id": pdf["listing_id"], "removed": [r[0] for r in results],
                                    "error": [r[1] for r in results]})

    return ids.mapInPandas(run, "listing_id bigint, removed boolean, error string")
