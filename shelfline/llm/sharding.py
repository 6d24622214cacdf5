"""Uniform random shuffle of a corpus into shards of exactly known sizes.

Dealing every row to a random shard gives shards of uneven sizes.  Here the
number of rows that each part of the corpus sends to each shard is drawn
first, from the distribution that a uniform shuffle of all rows would have (a
multivariate hypergeometric draw: fixed part sizes, fixed shard sizes).  Then
each part is permuted and cut by its counts, the pieces are exchanged, and
each shard is permuted again.  Two shuffles of the rows do it all, and no step
sorts the corpus as a whole.
"""

from __future__ import annotations

import json
import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
SEED = 20_260
# Rows that one part, and one block of a shard, should hold.
ROWS_PER_BLOCK = 250_000
# Bounds on the matrix of counts, which is drawn on Spark's driver.
MAX_PARTS = 512
MAX_BLOCKS = 1024


def draw_hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken from ``good + bad`` without putting back, are good.

    Walks outwards from the most likely value, so the time grows with the
    standard deviation, not with the counts.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    at_mode = math.exp(log_choose(good, mode) + log_choose(bad, drawn - mode) - log_choose(good + bad, drawn))
    left = rng.random() - at_mode
    below, above, p_below, p_above = mode, mode, at_mode, at_mode
    while left > 0 and (p_below or p_above):
        p_above *= (good - above) * (drawn - above) / ((above + 1) * (bad - drawn + above + 1)) if above < high else 0
        above += p_above > 0
        left -= p_above
        if left <= 0:
            return above
        p_below *= below * (bad - drawn + below) / ((good - below + 1) * (drawn - below + 1)) if below > low else 0
        below -= p_below > 0
        left -= p_below
        if left <= 0:
            return below
    return mode


def draw_counts(part_sizes: list[int], block_sizes: list[int], seed: int = SEED) -> list[list[int]]:
    """Rows that each part sends to each block under a uniform shuffle; rows and columns add up exactly."""
    rng = random.Random(seed)
    room = list(block_sizes)
    matrix = []
    for part in part_sizes:
        rest, left, counts = sum(room), part, []
        for free in room:
            rest -= free
            counts.append(draw_hypergeometric(rng, free, rest, left))
            left -= counts[-1]
        room = [free - taken for free, taken in zip(room, counts)]
        matrix.append(counts)
    return matrix


def even_sizes(total: int, pieces: int) -> list[int]:
    """``total`` split into ``pieces`` whole numbers that differ by at most one."""
    return [total // pieces + (i < total % pieces) for i in range(pieces)]


def shard_documents(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Shard sizes differ by at most one row, and slots have no gaps.  Existing
    columns of these two names are replaced.  The result depends only on the
    rows' doc_ids and texts, their number and ``seed``; rows that are equal in
    all columns are interchangeable.
    """
    documents = documents.drop("shard", "slot")
    key = F.col("key")
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("key"))
    everything = F.xxhash64("document")  # orders rows that share doc_id and text, also when a task is repeated
    fine = rows.groupBy(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(MAX_PARTS)).cast("int").alias("cell")).count()
    found = {r["cell"]: r["count"] for r in fine.collect()}
    total = sum(found.values())
    parts = min(MAX_PARTS, 1 << max(4, math.ceil(total / ROWS_PER_BLOCK).bit_length()))
    part_sizes = [sum(found.get(cell, 0) for cell in range(part, MAX_PARTS, parts)) for part in range(parts)]
    per_shard = max(1, min(MAX_BLOCKS // shards, math.ceil(total / shards / ROWS_PER_BLOCK)))
    block_sizes = [block for size in even_sizes(total, shards) for block in even_sizes(size, per_shard)]
    block_starts = [start for shard in range(shards)
                    for start in accumulate(block_sizes[shard * per_shard:(shard + 1) * per_shard - 1], initial=0)]
    cuts = [list(accumulate(counts)) for counts in draw_counts(part_sizes, block_sizes, seed)]

    as_array = lambda values, kind: F.from_json(F.lit(json.dumps(values)), kind)
    part = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(parts)).cast("int")
    within_part = Window.partitionBy("part").orderBy(F.xxhash64(key, F.lit(seed + 1)), everything)
    sent = rows.withColumn("part", part).withColumn("place", F.row_number().over(within_part)) \
        .withColumn("cuts", as_array(cuts, "array<array<bigint>>")[F.col("part")]) \
        .select("document", "key", F.size(F.filter("cuts", lambda cut: cut < F.col("place"))).alias("block"))
    within_block = Window.partitionBy("block").orderBy(F.xxhash64(key, F.lit(seed + 2)), everything)
    start = as_array(block_starts, "array<bigint>")[F.col("block")]
    return sent.withColumn("slot", start + F.row_number().over(within_block) - 1) \
        .select("document.*", F.floor(F.col("block") / per_shard).cast("int").alias("shard"), "slot")
