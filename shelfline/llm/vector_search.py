"""Exact top-k search by inner product over an impact-ordered index.

Vector components are whole numbers.  The index keeps, for blocks of similar
vectors, posting segments by quantised impact: the first holds the largest
components of all vectors of the block, the next those down to half that size,
and so on.  Many queries are answered together, score at a time: segments are
processed by descending impact, each adding to one accumulator per query and
vector.  What a vector still lacks is at most the query's length times the
length of its unprocessed part, which bounds its final score.  Processing stops
only when the bounds prove that few vectors can still reach the k best; these
are then scored exactly.

A query visits its most promising block first.  The smallest and largest value
of every dimension bound all scores of a block, so blocks that can't reach the
query's k best scores are skipped.

Vectors and queries are dealt into parts of bounded size.  Every pair of parts
is searched on its own, and the best of all parts are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.sources.shipping import ship_package

TOP = 20
SCALE = 64
# Components beyond this size count as this size, so that scores fit 48 bits.
LARGEST = 1 << 16
VECTORS_PER_PART = 16_384
QUERIES_PER_PART = 4_096
VECTORS_PER_BLOCK = 1_024
SEGMENTS = 4
# Share of a block's accumulators that, once no more are left, are cheaper to score exactly than to bound further.
FEW = 0.01
# Bounds are a little wider than computed, to cover rounding.
ROUNDING = 1.0001
# A score and the place of its vector in one number: higher scores first, then smaller places.
PLACES = 1 << 15
NOTHING = np.iinfo(np.int64).min


def as_matrix(lists: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Rows of whole numbers; shorter vectors are filled up with zeros."""
    rows = lists.combine_chunks()
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(rows), max(width, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return matrix


class Block:
    """Posting segments of similar vectors, by descending impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, places: np.ndarray):
        self.ids, self.vectors, self.places = ids, vectors, places
        self.lowest, self.highest = vectors.min(axis=0), vectors.max(axis=0)
        size = np.abs(vectors)
        least = int(size.max(initial=0)) // 2 + 1
        self.segments = []
        rest = vectors
        for number in range(SEGMENTS):
            segment = np.where(size >= least, rest, 0) if number < SEGMENTS - 1 else rest
            rest = rest - segment
            self.segments.append((segment.T.astype(np.float32), np.sqrt((rest * rest).sum(axis=1)).astype(np.float32)))
            least //= 2

    def possible_members(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
                         top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, vector row, exact score) of all pairs that may be among a query's ``top`` best.

        They have a score of at least the query's ``least`` and another vec_id.
        """
        lengths = np.sqrt((queries * queries).sum(axis=1, keepdims=True)) * queries.dtype.type(ROUNDING)
        least = least[:, None].astype(queries.dtype)
        others = self.ids != query_ids[:, None]
        scores = np.zeros(others.shape, queries.dtype)
        for segment, rest in self.segments:
            scores += queries @ segment
            possible = scores + lengths * rest >= least
            possible &= others
            if np.count_nonzero(possible) <= FEW * possible.size:
                break
        else:  # all is added up, so only the best of each query need to be looked at
            if top < len(self.ids):
                scores[~others] = -np.inf
                possible &= scores >= np.partition(scores, -top, axis=1)[:, -top, None]
        rows, members = np.nonzero(possible)
        return rows, members, np.einsum("ij,ij->i", queries[rows].astype(np.int64), self.vectors[members])


class ImpactIndex:
    """Blocks of similar vectors, searched by many queries at a time."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        blocks = -(-len(ids) // VECTORS_PER_BLOCK)
        # Vectors that are nearest to the same of a few of them lie together.
        pivots = vectors[np.linspace(0, len(ids) - 1, blocks, dtype=np.int64)]
        together = np.argsort((vectors.astype(float) @ pivots.T.astype(float)).argmax(axis=1), kind="stable")
        self.blocks = [Block(self.ids[rows], vectors[rows], rows) for rows in np.array_split(together, blocks)]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, id, score) of the ``top`` best vectors other than the query's own, ties to smaller ids."""
        highest, lowest = (np.array(side, float) for side in zip(*((b.highest, b.lowest) for b in self.blocks)))
        reach = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
        largest = max(highest.max(initial=1), -lowest.min(initial=0)) * np.abs(queries).max(initial=1) * queries.shape[1]
        queries = queries.astype(np.float32 if largest < 1 << 24 else np.float64)  # exact for whole numbers up to there
        visits = np.argsort(-reach, axis=1, kind="stable")
        best = np.full((len(queries), top), NOTHING)
        everyone = np.arange(len(queries))
        for turn in range(len(self.blocks)):
            block_of = visits[:, turn]
            least = best[:, 0] // PLACES
            going = reach[everyone, block_of] >= least
            if not going.any():
                break
            for number in np.unique(block_of[going]):
                asking = np.flatnonzero(going & (block_of == number))
                block = self.blocks[number]
                rows, members, scores = block.possible_members(query_ids[asking], queries[asking], least[asking], top)
                keep_best(best, asking[rows], scores * PLACES + (PLACES - 1 - block.places[members]))
        rows, columns = np.nonzero(best != NOTHING)
        found = best[rows, columns]
        return rows, self.ids[PLACES - 1 - found % PLACES], found // PLACES


def keep_best(best: np.ndarray, rows: np.ndarray, found: np.ndarray) -> None:
    """Put the numbers ``found`` for each row among the row's highest ones, which stay in rising order."""
    order = np.lexsort((-found, rows))
    rows, found = rows[order], found[order]
    begins = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]][:len(rows)])
    rank = np.arange(len(rows)) - np.repeat(begins, np.diff(np.r_[begins, len(rows)]))
    high = rank < best.shape[1]
    new = np.full((len(begins), best.shape[1]), NOTHING)
    new[np.searchsorted(rows[begins], rows[high]), rank[high]] = found[high]
    changed = rows[begins]
    best[changed] = np.sort(np.concatenate([best[changed], new], axis=1), axis=1)[:, best.shape[1]:]


def top_scores(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` vectors with the highest inner product for each query.

    Both tables have vec_id and embedding.  A component x counts as
    ``floor(64 * x)``, and beyond 1024 in size as 1024.  Vectors that are null,
    or hold a null or non-finite component, take no part; missing components of
    shorter vectors count as 0.  Ties go to the smaller vec_id.  A query never
    finds rows of its own vec_id.  Of queries that share a vec_id, the one whose
    vector comes first in order is answered.
    """
    ship_package(vectors.sparkSession)

    def usable(table: DataFrame) -> DataFrame:
        component = lambda x: F.least(F.greatest(F.floor(x.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST))
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        return table.where("vec_id IS NOT NULL").where(finite) \
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", component).alias("vector"))

    def parts(table: DataFrame, rows: int) -> int:
        # A hash deals rows unevenly, so parts are three quarters full on average.
        return max(1, -(-table.count() * 4 // (rows * 3)))

    vectors = usable(vectors)
    queries = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vector_parts, query_parts = parts(vectors, VECTORS_PER_PART), parts(queries, QUERIES_PER_PART)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("vec_id", "vector", dealt(vector_parts).alias("v"), every(query_parts).alias("q"))
    right = queries.select("vec_id", "vector", every(vector_parts).alias("v"), dealt(query_parts).alias("q"))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        query_rows = as_matrix(asked["vector"])
        rows = as_matrix(candidates["vector"], query_rows.shape[1])
        query_rows = as_matrix(asked["vector"], rows.shape[1])
        query_ids, ids = asked["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        found = [(query_ids[:0], query_ids[:0], query_ids[:0])]
        for start in range(0, len(rows) if len(query_ids) else 0, PLACES):  # one turn, unless a vec_id is very common
            index = ImpactIndex(ids[start:start + PLACES], rows[start:start + PLACES])
            asking, best, scores = index.search(query_ids, query_rows, top)
            found.append((query_ids[asking], best, scores))
        return pa.table({name: np.concatenate(column).astype(np.int64)
                         for name, column in zip(("query_id", "vec_id", "score"), zip(*found))})

    per_part = left.groupBy("v", "q").cogroup(right.groupBy("v", "q")) \
        .applyInArrow(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return per_part.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top) \
        .select("query_id", "rank", "vec_id", "score")
