"""One-pass approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import math
from collections import defaultdict

from shelfline.plans import catalog, reports, runs
from shelfline.sources.tables import read_table


def rank_ok(values, v, q):
    """v occurs in values and its ascending rank range is within 1% of n of the nearest-rank position."""
    s = sorted(values)
    n = len(s)
    if v not in s:
        return False
    first = s.index(v) + 1
    last = n - s[::-1].index(v)
    target = math.ceil(q * n)
    return first - 0.01 * n <= target <= last + 0.01 * n


def test_price_quantiles(spark, tables_dir):
    exact = defaultdict(list)
    for r in catalog.clean_catalog(spark, tables_dir).collect():
        if r.price > 0:
            exact[r.product_type].append(r.price)
    got = reports.approx_price_quantiles_by_type(spark, tables_dir).collect()
    assert {r.product_type for r in got} == set(exact)
    for r in got:
        assert r.n == len(exact[r.product_type])
        assert rank_ok(exact[r.product_type], r.p50, 0.5) and rank_ok(exact[r.product_type], r.p90, 0.9)


def test_latency_quantiles(spark, tables_dir):
    exact = defaultdict(list)
    for r in read_table(spark, tables_dir, "model_calls").collect():
        if r.latency_ms is not None:
            exact[r.provider].append(r.latency_ms)
    for r in runs.approx_latency_quantiles(spark, tables_dir).collect():
        vals = exact[r.provider]
        assert r.n == len(vals)
        for v, q in ((r.p50_ms, 0.5), (r.p90_ms, 0.9), (r.p99_ms, 0.99)):
            assert rank_ok(vals, v, q)


def test_distinct_skus(spark, tables_dir):
    rows, skus = defaultdict(int), defaultdict(set)
    for r in catalog.clean_catalog(spark, tables_dir).collect():
        rows[r.vendor] += 1
        if r.sku is not None:
            skus[r.vendor].add(r.sku)
    for r in reports.approx_distinct_skus_by_vendor(spark, tables_dir).collect():
        assert r.rows == rows[r.vendor]
        assert abs(r.distinct_skus - len(skus[r.vendor])) <= 0.1 * len(skus[r.vendor])


def test_preview_rows_come_from_the_catalog(spark, tables_dir):
    clean = [(r.title, r.vendor, r.product_type, r.price) for r in catalog.clean_catalog(spark, tables_dir).collect()]
    shown = [tuple(r) for r in reports.preview_catalog(spark, tables_dir).collect()]
    assert len(shown) == min(5, len(clean))
    for row in shown:
        assert shown.count(row) <= clean.count(row)
