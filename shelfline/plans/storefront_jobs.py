"""Jobs that change the storefront through a client: apply the listing plan, remove leftovers.

Requests are side effects, so each stage that sends them is written out once,
and everything after it reads what was written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators import storefront
from shelfline.plans.jobs import write_once
from shelfline.publishing import build, remote
from shelfline.sources.shipping import ship_package


@dataclass
class StorefrontSync:
    """What was planned, and each planned product's outcome."""

    plan: DataFrame
    outcomes: DataFrame


def sync_storefront(clean_with_arrival: DataFrame, listings: DataFrame, store: Callable[[], remote.ListingStore],
                    threads: int = 1, partitions: int | None = None) -> StorefrontSync:
    """Create and update listings until the storefront agrees with the catalog.

    One request is sent per product that needs one; a rejected or failed
    request is recorded and the run goes on.  The outcomes name each product's
    ``next_action``: what a new plan would do after this run.
    """
    ship_package(clean_with_arrival.sparkSession)
    titled = clean_with_arrival.where(F.col("title").isNotNull())
    products = write_once(storefront.current_products(titled), "current-products")
    plan = write_once(storefront.upsert_plan(products, listings), "listing-plan")
    wanted = products.select(*build.listing_columns(build.template_description()),
                             build.idempotency_key("title", "vendor").alias("idempotency_key"))
    sent = write_once(remote.apply_listing_plan(plan, wanted, store, threads, partitions), "listing-requests")
    after = storefront.apply_outcomes(listings, sent, wanted)
    next_plan = storefront.upsert_plan(products, after).select("title", "vendor", F.col("action").alias("next_action"))
    answers = sent.select("title", "vendor", "status", F.col("listing_id").alias("sent_id"), "error")
    outcomes = plan.join(answers, ["title", "vendor"], "left").join(next_plan, ["title", "vendor"]).select(
        "title", "vendor", "action", F.coalesce("status", F.lit("unchanged")).alias("status"),
        F.coalesce("listing_id", "sent_id").alias("listing_id"), "error", "next_action")
    return StorefrontSync(plan, outcomes)


def remove_leftovers(clean: DataFrame, listings: DataFrame, store: Callable[[], remote.ListingRemover],
                     threads: int = 1, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Remove orphaned and repeated listings; returns the decisions and the record of what was removed."""
    ship_package(listings.sparkSession)
    decided = write_once(storefront.cleanup(clean, listings), "listing-cleanup")
    removed = write_once(remote.remove_listings(decided.where("remove"), store, threads, partitions), "removed-listings")
    return decided, removed
