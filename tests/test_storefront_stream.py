"""The storefront stream sends each new or changed product once, in order, across restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

from shelfline.sources.tables import FEED_COLUMNS
from shelfline.streaming import storefront
from shelfline.streaming.jobs import FEED_SCHEMA


def test_only_new_and_changed_products_are_sent(spark):
    base = tempfile.mkdtemp(prefix="storefront-stream-")
    log = f"{base}/sent.txt"

    class Notebook:
        """Made-up storefront that writes down what it is sent."""

        def send(self, request, idempotency_key):
            with open(log, "a") as f:
                f.write(f"{request['title']} {request['action']} {request['price']}\n")

    # Made-up feed lines: (delivery, line, title, price).
    def land(*lines):
        rows = [[{"delivery_id": d, "line_no": n, "title": t, "price": p}.get(c) for c in FEED_COLUMNS]
                for d, n, t, p in lines]
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(f"{base}/feed")

    day = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    deliveries = spark.createDataFrame([(i, day + datetime.timedelta(days=i)) for i in range(1, 5)],
                                       "delivery_id long, arrived_at timestamp")

    def run():
        if os.path.exists(log):
            os.truncate(log, 0)
        storefront.sync_storefront_stream(spark, f"{base}/feed", deliveries, Notebook, f"{base}/out", f"{base}/checkpoint")
        return sorted(open(log).read().splitlines())

    land((1, 1, "Cup", "1"), (1, 2, "Cup", "2"), (1, 3, " ", "5"), (1, 4, None, "5"), (2, 1, " Cup", "3"), (2, 2, "Jug", "4"))
    assert run() == ["Cup create 2.00", "Cup update 3.00", "Jug create 4.00"]
    assert run() == []
    land((3, 1, "Cup", "3.00"), (3, 2, "Jug", "5"), (4, 1, "Jug", "4"))
    assert run() == ["Jug update 4.00", "Jug update 5.00"]
    requests = storefront.read_requests(spark, f"{base}/out")
    assert requests.count() == 5
    assert requests.where("action = 'create'").count() == 2
    # Later batches compare with what was last sent, however long ago.
    land((3, 3, "Pen", "1"))
    assert run() == ["Pen create 1.00"]
    land((4, 2, "Pen", "1"), (4, 3, "Cup", "3"))
    assert run() == []
    land((4, 4, "Jug", "4"), (4, 5, "Cup", "6"))
    assert run() == ["Cup update 6.00"]


def test_few_tables_cover_all_earlier_batches():
    for batches in range(200):
        tables = storefront.latest_tables(batches)
        assert sorted(b for n in tables for b in range(n - (n & -n), n)) == list(range(batches))
        assert len(tables) <= batches.bit_length()
