"""Publishing that resumes from its journal."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

import pytest

from shelfline.publishing import journal

# Made-up products: (delivery_id, line_no, title, sku).
PRODUCTS = [(1, 2, "Mug", "M"), (1, 3, "Jug", "J"), (1, 4, None, None), (2, 2, "Pot", "P"), (2, 3, "Mug", "M"), (2, 4, "Cup", None),
            (2, 5, "Lid", "L")]


def note(folder, text):
    with open(os.path.join(folder, f"{text}-{uuid.uuid4().hex}"), "w"):
        pass


class NotingModel:
    """Made-up model that notes each title it is asked about."""

    def __init__(self, folder):
        self.folder = folder

    def complete(self, request):
        title = request["messages"][1]["content"].split("\n")[1].removeprefix("Product: ")
        note(self.folder, title)
        if title == "Cup":
            raise TimeoutError("read timed out")
        return f" About {title} "


class NotingStorefront:
    """Made-up storefront that notes each listing, and fails for lids."""

    def __init__(self, folder):
        self.folder = folder

    def create(self, listing, key):
        note(self.folder, listing["title"])
        if listing["title"] == "Lid":
            raise ConnectionError("bad gateway")
        return "created", int(key[:8], 16), None


class StoppingStorefront(NotingStorefront):
    """Made-up storefront at which the whole run stops, some time after the other listings."""

    def create(self, listing, key):
        if listing["title"] == "Lid":
            time.sleep(8)
            raise KeyboardInterrupt
        return super().create(listing, key)


@pytest.fixture
def run(spark):
    base = tempfile.mkdtemp(prefix="journal-")
    asked, sent = f"{base}/asked", f"{base}/sent"
    os.makedirs(asked)
    os.makedirs(sent)
    catalog = spark.createDataFrame(PRODUCTS, "delivery_id long, line_no int, title string, sku string").selectExpr(
        "*", "'V' AS vendor", "'T' AS product_type", "'' AS tags", "1.5D AS price", "'f' AS features",
        "timestamp'2026-01-01' AS arrived_at")
    calls = spark.createDataFrame([("Jug", "J", 1, " old "), ("Jug", "J", 2, " new "), ("Pot", "P", 3, None)],
                                  "title string, sku string, call_id long, completion string") \
        .selectExpr("*", "timestamp'2026-01-02' AS requested_at", "'ok' AS outcome", "'primary' AS provider")
    attempts = spark.createDataFrame([("Pot", "P", 8, "created", 80), ("Pot", "P", 7, "created", 70), (None, None, 9, "rejected", None)],
                                     "title string, sku string, attempt_id long, status string, listing_id long") \
        .selectExpr("*", "timestamp'2026-01-02' AS attempted_at", "cast(null AS string) AS error")

    def resume(storefront=lambda: NotingStorefront(sent), portion_rows=2, partitions=None):
        rows = journal.resume_publishing(
            catalog, journal.answers_of_calls(calls), journal.outcomes_of_attempts(attempts),
            [("primary", "m", lambda: NotingModel(asked))], storefront, f"{base}/journal", portion_rows, partitions=partitions).collect()
        return {(r["title"], r["sku"]): r for r in rows}

    resume.sent = sent
    return resume, lambda: sorted(n.split("-")[0] for n in os.listdir(asked)), lambda: sorted(n.split("-")[0] for n in os.listdir(sent))


def test_only_open_products_are_asked_and_sent(run):
    resume, asked, sent = run
    found = resume()
    assert len(found) == 6 and asked() == ["Cup", "Lid", "Mug"] and sent() == ["Cup", "Jug", "Lid", "Mug"]
    brief = {key: (r["status"], r["description_source"], r["body_html"]) for key, r in found.items()}
    assert brief["Mug", "M"] == ("created", "primary", "About Mug") and brief["Jug", "J"] == ("created", "journal", "new")
    assert brief["Pot", "P"] == ("present", None, None) and found["Pot", "P"]["listing_id"] == 70
    assert brief[None, None] == ("refused", None, None) and brief["Cup", None][:2] == ("created", "template")
    assert brief["Lid", "L"] == ("error", "primary", "About Lid") and "bad gateway" in found["Lid", "L"]["error"]
    again = resume()
    assert asked() == ["Cup", "Lid", "Mug"] and sent() == ["Cup", "Jug", "Lid", "Lid", "Mug"]
    assert again["Lid", "L"]["description_source"] == "journal" and again["Mug", "M"]["status"] == "present"


def test_a_stopped_run_is_continued(run):
    resume, asked, sent = run

    def broken():
        raise RuntimeError("no connection at all")

    with pytest.raises(Exception):
        resume(broken, portion_rows=100)
    assert asked() == ["Cup", "Lid", "Mug"] and sent() == []
    found = resume(portion_rows=100)
    assert asked() == ["Cup", "Cup", "Lid", "Mug"]  # the model had no answer for cups
    assert found["Mug", "M"]["description_source"] == "journal" and found["Mug", "M"]["status"] == "created"


def test_jobs_do_not_grow_with_the_portions(spark, run):
    resume, _, sent = run  # four products, each a portion
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "many portions")
    spark.range(1).count()
    try:
        first = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        resume(portion_rows=1)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) - first
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sent() == ["Cup", "Jug", "Lid", "Mug"]
    assert jobs < 30


def test_finished_portions_outlast_a_stop(run):
    resume, _, sent = run
    folder = resume.sent
    with pytest.raises(Exception):
        resume(lambda: StoppingStorefront(folder), portion_rows=1)
    assert sent() == ["Cup", "Jug", "Mug"]
    found = resume()
    assert sent() == ["Cup", "Jug", "Lid", "Mug"] and found["Cup", None]["status"] == "present"


def test_few_calls_at_once_settle_every_product(run):
    resume, asked, sent = run
    assert len(resume(portion_rows=1, partitions=2)) == 6
    assert asked() == ["Cup", "Lid", "Mug"] and sent() == ["Cup", "Jug", "Lid", "Mug"]
