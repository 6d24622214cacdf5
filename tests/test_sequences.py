"""Split look-backs and numbering agree with a plain ordered pass over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from shelfline.operators import sequences


def made_up_rows(seed: int):
    """Rows for a few keys over deliveries that share days; some deliveries have no arrival time."""
    rnd = random.Random(seed)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    deliveries = {}
    for d in range(1, 16):
        arrived = None if d in (7, 13) else start + dt.timedelta(hours=rnd.randrange(0, 72))
        deliveries[d] = arrived
    rows = []
    for d, arrived in deliveries.items():
        for line in range(2, 2 + rnd.randrange(1, 6)):
            key = "HOT" if rnd.random() < 0.5 else rnd.choice(["A", "B", "C"])
            rows.append((key, d, line, arrived, rnd.choice([1.0, 2.0, None])))
    return rows


def ordered(rows):
    return sorted(rows, key=lambda r: (r[3] is None, r[3] or dt.datetime.min.replace(tzinfo=dt.timezone.utc), r[1], r[2]))


def test_previous_value_and_numbering(spark):
    for seed in range(3):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, "k string, delivery_id bigint, line_no int, arrived_at timestamp, v double")
        got = {(r.k, r.delivery_id, r.line_no): (r.prev, r.has_prev)
               for r in sequences.previous_value(df, "k", "v").collect()}
        numbered = {(r.k, r.delivery_id, r.line_no): (r.seq, r.next_arrived_at, r.is_last)
                    for r in sequences.number_in_order(df, "k").collect()}
        by_key = {}
        for r in ordered(rows):
            by_key.setdefault(r[0], []).append(r)
        for k, seq in by_key.items():
            for i, r in enumerate(seq):
                ident = (k, r[1], r[2])
                want_prev = (seq[i - 1][4], True) if i else (None, False)
                assert got[ident] == want_prev, (seed, ident)
                nxt = seq[i + 1][3] if i + 1 < len(seq) else None
                seqno, next_at, last = numbered[ident]
                assert seqno == i + 1 and last == (i + 1 == len(seq)), (seed, ident)
                want_next = None if nxt is None else nxt.replace(tzinfo=None)
                assert next_at == want_next, (seed, ident)
