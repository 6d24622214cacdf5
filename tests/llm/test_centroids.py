"""Clusters from bit planes against whole-number arithmetic on every component."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from shelfline.llm import centroids, queries


def plainly(rows, clusters, rounds):
    """Assignments, and the final centroids, of the usable (vec_id, embedding) rows."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    middles = [v for _, v in first[:clusters]]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, m)) for m in middles] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in apart]

    for _ in range(rounds):
        found = assign()
        for c in range(len(middles)):
            members = [v for (_, v), (cluster, _) in zip(kept, found) if cluster == c]
            if members:
                middles[c] = [sum(column) // len(members) for column in zip(*members)]
    return sorted(((i, c, d) for (i, _), (c, d) in zip(kept, assign())), key=str), middles


def made_up_vectors(n):
    draw = random.Random(11)
    rows = [(i, [float(np.float32(draw.gauss(0, 0.1 + i % 3))) for _ in range(64)]) for i in range(n)]
    odd = [(n, None), (n + 1, []), (n + 2, [0.5] * 63), (n + 3, [None] + [0.5] * 63), (n + 4, [float("nan")] * 64),
           (n + 5, [float("inf")] + [0.0] * 63), (None, [0.25] * 64), (2, rows[0][1]), (2, rows[1][1]), (n + 6, [0.0] * 64)]
    return rows + odd


def check(spark, rows, clusters, rounds):
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, cluster int")
    found = centroids.cluster_vectors(vectors.repartition(3), clusters, rounds)
    expected, middles = plainly(rows, clusters, rounds)
    assert sorted(map(tuple, found.vectors.collect()), key=str) == expected
    assert [r["centroid"] for r in found.centroids.orderBy("cluster").collect()] == middles


def test_like_whole_number_arithmetic(spark):
    check(spark, made_up_vectors(150), 7, 3)


def test_equal_few_and_no_vectors(spark):
    check(spark, [(i, [0.5] * 64) for i in range(9)], 4, 2)
    check(spark, made_up_vectors(3), 40, 2)
    check(spark, [(1, None)], 3, 2)


def test_very_large_components_count_as_the_largest(spark):
    vectors = spark.createDataFrame([(1, [1e30] * 64), (2, [-1e30] * 64)], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(vectors, 1, 0).vectors.orderBy("distance").collect()
    assert [r["distance"] for r in found] == [0, 64 * (2 << 27) ** 2]


def test_products_are_exact():
    draw = np.random.default_rng(2)
    for largest in (1, 200, 1 << 27):
        left, right = draw.integers(-largest, largest, (20, 64)), draw.integers(-largest, largest, (9, 64))
        planes = lambda v: centroids.pack(v, centroids.planes_needed(v))
        assert (centroids.products(planes(left), planes(right)) == left @ right.T).all()
        assert (centroids.squares(planes(left)) == (left * left).sum(axis=1)).all()


def test_query_sums_add_up(spark, tables_dir):
    rows = queries.vector_clusters(spark, tables_dir).collect()
    assert len({r["inertia"] for r in rows}) == 1 and rows[0]["inertia"] == sum(r["distance"] for r in rows)
    assert len({(r["cluster"], r["cluster_inertia"], r["centroid_sha256"]) for r in rows}) == len({r["cluster"] for r in rows})
