"""Laws of the clean catalog on generated feeds with awkward values."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfline.operators import clean
from shelfline.sources.tables import with_arrival

# Made-up field values: blanks, padding, tabs, case variants and bad prices.
TEXT = st.sampled_from([None, "", " ", "  A ", "A", "a", "\tA", "B", "Wide Desk"])
PRICE = st.sampled_from([None, "", "0", "-3", "NaN", "TBD", "$4", "4.5", " 12 ", "1e2", "45."])
ROW = st.tuples(st.integers(1, 4), st.integers(2, 6), TEXT, TEXT, TEXT, TEXT, PRICE)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=40))
def test_clean_catalog_laws(spark, rows):
    # Lines equal in (delivery_id, line_no) are copies of each other.
    first = {}
    for r in rows:
        first.setdefault((r[0], r[1]), r)
    rows = [first[(r[0], r[1])] for r in rows]
    schema = "delivery_id bigint, line_no int, title string, sku string, vendor string, product_type string, price string"
    feed = spark.createDataFrame(rows, schema)
    log = spark.sql("SELECT * FROM VALUES (1L, timestamp'2026-01-03 00:00:00'), (2L, timestamp'2026-01-01 00:00:00'),"
                    " (3L, timestamp'2026-01-02 00:00:00') AS t(delivery_id, arrived_at)")
    out = clean.clean_catalog(with_arrival(feed, log)).collect()
    assert len(out) <= len(rows)
    assert all(r.price is not None and r.price >= 0 for r in out)
    assert all(r.vendor and r.vendor.strip(" ") and r.product_type for r in out)
    kept = [(r.delivery_id, r.line_no) for r in out]
    assert len(kept) == len(set(kept))
    raw = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    pairs = [raw[k] for k in kept]
    assert sorted(pairs, key=repr) == sorted(set(raw.values()), key=repr)
    order = {1: 2, 2: 0, 3: 1, 4: 3}
    for k in kept:
        same = [key for key, v in raw.items() if v == raw[k]]
        assert min(same, key=lambda x: (order[x[0]], x[0], x[1])) == k
    again = clean.clean_catalog(with_arrival(feed.repartition(3), log)).select("delivery_id", "line_no").collect()
    assert sorted(map(tuple, again)) == sorted(kept)
    assert clean.clean_catalog(with_arrival(feed, log)).where(F.col("features").isNull()).count() == 0
