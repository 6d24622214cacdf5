"""Centroid clustering of 64-component vectors with bit planes and population counts.

Components are whole numbers.  A vector's 64 components are stored as bit
planes: plane b is one 64-bit number whose bit i is bit b of component i.  The
inner product of two vectors is then the sum, over all pairs of their planes,
of the population count of both planes' common bits times the two planes'
weights (powers of two, negative for the sign plane).  That is exact, and so are
the squared distances it gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.stored import stored
from shelfline.sources.shipping import ship_package

COMPONENTS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
# Components beyond this size count as this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27
# Vectors that are compared with all centroids at a time, to bound memory.
VECTORS_PER_STEP = 4096


def planes_needed(values: np.ndarray) -> int:
    """Bits that hold all ``values`` with their signs."""
    return int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1


def pack(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of vectors (rows of 64 whole numbers): one 64-bit number per vector and plane."""
    bits = (vectors[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(planes: int) -> list[int]:
    """What a set bit of each plane adds to its component; the last plane holds the sign."""
    return [1 << b for b in range(planes - 1)] + [-(1 << (planes - 1))]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of every left vector with every right one, both given as bit planes."""
    total = np.zeros((len(left), len(right)), np.int64)
    for a, weight in enumerate(weights(left.shape[1])):
        for b, other in enumerate(weights(right.shape[1])):
            total += np.bitwise_count(left[:, a, None] & right[None, :, b]) * np.int64(weight * other)
    return total


def squares(planes: np.ndarray) -> np.ndarray:
    """Inner product of every vector with itself."""
    total = np.zeros(len(planes), np.int64)
    for a, weight in enumerate(weights(planes.shape[1])):
        for b, other in enumerate(weights(planes.shape[1])):
            total += np.bitwise_count(planes[:, a] & planes[:, b]) * np.int64(weight * other)
    return total


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector and the squared distance; ties go to the smaller number."""
    center = pack(centroids, planes_needed(centroids))
    center_squares = squares(center)
    clusters, distances = [], []
    for start in range(0, len(vectors), VECTORS_PER_STEP):
        planes = pack(part := vectors[start:start + VECTORS_PER_STEP], planes_needed(part))
        apart = squares(planes)[:, None] - 2 * products(planes, center) + center_squares
        clusters.append(apart.argmin(axis=1))
        distances.append(apart.min(axis=1))
    nothing = [np.empty(0, np.int64)]
    return np.concatenate(clusters or nothing), np.concatenate(distances or nothing)


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)


@dataclass(frozen=True)
class Clustering:
    """``vectors``: (vec_id, cluster, distance); ``centroids``: (cluster, centroid), numbered from 0."""

    vectors: DataFrame
    centroids: DataFrame


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows with exactly 64 components, none null or non-finite, as whole numbers."""
    number = lambda x: F.least(F.greatest(F.floor(x.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where((F.size("embedding") == COMPONENTS) & finite) \
        .select("vec_id", F.transform("embedding", number).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hash of seed and vec_id is smallest; rows without a vec_id come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in chosen], np.int64).reshape(-1, COMPONENTS)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the mean of its vectors, rounded down; those without vectors stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), COMPONENTS), np.int64)
        counts = np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = matrix(batch.column(0)).astype(np.int64)
            cluster, _ = nearest(rows, centroids)
            np.add.at(sums, cluster, rows)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            names=["cluster", "n", "total"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster int, n long, total array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(COMPONENTS)])
    result = centroids.copy()
    for row in totals.collect():
        result[row["cluster"]] = [row[f"c{i}"] // row["n"] for i in range(COMPONENTS)]
    return result


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> Clustering:
    """Assign every vector to the nearest of ``clusters`` centroids, after moving them ``rounds`` times.

    Component x counts as ``floor(256 * x)``.  Rows that aren't 64 finite
    components take no part; components above 2**19 in size count as that.
    Fewer vectors than ``clusters`` give as many centroids as there are
    vectors.  Rows that repeat a vec_id are assigned each for itself.  Only
    the centroids and their sums reach the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = stored(whole_vectors(vectors), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed)
    for _ in range(rounds):
        centroids = moved(whole, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(matrix(batch.column(1)).astype(np.int64), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    assigned = stored(whole.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    rows = [(number, row.tolist()) for number, row in enumerate(centroids)]
    return Clustering(assigned, spark.createDataFrame(rows, "cluster int, centroid array<long>"))
