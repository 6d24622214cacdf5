"""Multiset comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None) - (v.utcoffset() or pd.Timedelta(0))
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(rel) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _shape(v):
    """The row with every float replaced by a marker, for grouping rows before matching floats."""
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, tuple):
        return tuple(_shape(x) for x in v)
    return v


def _floats(v) -> list[float]:
    if isinstance(v, float):
        return [v]
    if isinstance(v, tuple):
        return [f for x in v for f in _floats(x)]
    return []


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Equal as multisets; floats compare with a relative tolerance."""
    a, e = Counter(map(_shape, actual)), Counter(map(_shape, expected))
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing={missing}\nextra={extra}\n({len(actual)} vs {len(expected)} rows)"
    groups: dict = {}
    for side, rows in ((0, actual), (1, expected)):
        for r in rows:
            groups.setdefault(_shape(r), ([], []))[side].append(_floats(r))
    for shape, (fa, fe) in groups.items():
        for x, y in zip(sorted(fa), sorted(fe)):
            for p, q in zip(x, y):
                assert math.isclose(p, q, rel_tol=rel, abs_tol=1e-9), f"{shape}: {x} vs {y}"
