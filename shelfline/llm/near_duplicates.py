"""Near-duplicate documents by SimHash fingerprints, compared with bit-sliced counters.

A document's fingerprint takes the majority, bit by bit, over the 64-bit
hashes of its word shingles, so texts that share most shingles get
fingerprints that differ in few bits.  Documents whose fingerprints differ in
at most ``radius`` bits are linked, and links chain into groups.

Finding the links takes three steps:

1. Equal fingerprints are merged first, so exact copies cost one entry.
2. If two fingerprints differ in at most r bits, then of any r + 1 disjoint
   blocks of bits at least one agrees.  Applying this twice (blocks, then
   blocks of the remaining bits) gives (r + 1)**2 bit masks such that every
   linked pair agrees on all bits of at least one mask.  Fingerprints meet
   only in buckets of equal masked bits; no linked pair is missed.
3. Within a bucket the fingerprints are stored as vertical bit planes: one
   long integer per bit position.  A fingerprint is compared with the whole
   bucket at once by adding its differences plane by plane into carry-save
   counters, and the comparison stops when no member is within the radius.

A bucket above ``BUCKET_ROWS`` fingerprints is dealt into chunks, and every
pair of chunks is compared in a group of its own, so no task gets an unbounded
bucket and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.stored import stored
from shelfline.operators.similarity import connected_components
from shelfline.sources.shipping import ship_package

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
HASH_SEED = 42
# Fingerprints of one bucket that are compared in one group.
BUCKET_ROWS = 2048
# Shingle hashes whose bits are counted at a time, to bound memory on very long texts.
HASHES_PER_STEP = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text, as an unsigned number.

    Letters A-Z count as lower case and words end at ASCII white space.  A
    text with fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)]
    shingles = map(b" ".join, zip(*runs)) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        part = hashes[start:start + HASHES_PER_STEP].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits are held in a signed long."""
    ship_package(documents.sparkSession)
    slim = documents.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts),
                                dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def block_masks(radius: int) -> list[int]:
    """Bit masks of which any two 64-bit values within ``radius`` bits agree on at least one."""

    def blocks(bits: list[int]) -> list[list[int]]:
        cuts = [len(bits) * i // (radius + 1) for i in range(radius + 2)]
        return [bits[a:b] for a, b in zip(cuts, cuts[1:])]

    everything = list(range(64))
    return [sum(1 << b for b in first + second)
            for first in blocks(everything)
            for second in blocks([b for b in everything if b not in first])]


def bit_planes(values: np.ndarray) -> list[int]:
    """One integer per bit position; bit i of plane b is bit b of ``values[i]``."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in np.packbits(bits.T, axis=1, bitorder="little")]


def within_radius(planes: list[int], member: int, candidates: int, everyone: int, radius: int) -> int:
    """The ``candidates`` (a bit set) whose distance to ``member`` is at most ``radius``.

    Distances are kept in vertical counters preset so that one of them
    overflows exactly when its distance passes the radius.  Two planes are
    added at a time with a carry-save adder.  The scan ends once every
    candidate has overflowed.
    """
    levels = max(1, radius.bit_length())
    preset = (1 << levels) - 1 - radius
    counters = [everyone if preset >> b & 1 else 0 for b in range(levels)]
    differences = [p ^ everyone if p >> member & 1 else p for p in planes]
    if len(differences) % 2:
        differences.append(0)
    for one, two in zip(differences[::2], differences[1::2]):
        low = counters[0]
        counters[0] = low ^ one ^ two
        carry = (low & one) | (low & two) | (one & two)
        for b in range(1, levels):
            counters[b], carry = counters[b] ^ carry, counters[b] & carry
        candidates &= ~carry
        if not candidates:
            break
    return candidates


def bucket_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect each group of a bucket: its first member with every other one."""
    everyone = (1 << len(values)) - 1
    planes = [p for p in bit_planes(values) if p not in (0, everyone)]
    links = []
    waiting = everyone
    while waiting:
        root = (waiting & -waiting).bit_length() - 1
        waiting ^= 1 << root
        reached = [root]
        while reached and waiting:
            near = within_radius(planes, reached.pop(), waiting, everyone, radius)
            waiting &= ~near
            while near:
                member = (near & -near).bit_length() - 1
                near &= near - 1
                reached.append(member)
                links.append((int(values[root]), int(values[member])))
    return links


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """(src, dst) links between distinct fingerprints that connect every group within ``radius``."""
    ship_package(distinct.sparkSession)
    value = F.col("fingerprint")
    masked = F.array(*[
        F.struct(F.lit(i).alias("mask"), value.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bits"))
        for i, m in enumerate(block_masks(radius))])
    entries = distinct.select("fingerprint", F.inline(masked))
    shared = entries.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A bucket of n fingerprints has `chunks` chunks; a fingerprint joins every pair of chunks that holds its own.
    chunked = entries.join(shared, ["mask", "bits"]) \
        .withColumn("chunks", F.ceil(F.col("n") / BUCKET_ROWS).cast("int")) \
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: (c != F.col("own")) | (F.col("chunks") == 1))
    groups = chunked.withColumn("other", F.explode(others)) \
        .groupBy("mask", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")) \
        .agg(F.collect_list("fingerprint").alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            links = [link for m in members if len(m) > 1
                     for link in bucket_links(m.values.to_numpy(zero_copy_only=False), radius)]
            src, dst = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())],
                                             names=["src", "dst"])

    return groups.select("members").mapInArrow(run, "src long, dst long").distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = MAX_BIT_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``documents``.

    ``component_id`` is the smallest doc_id of the row's group: all documents
    reachable over links of at most ``radius`` differing bits, itself
    included.  Texts without words have fingerprint 0 and link like any other.
    Rows without a doc_id get a fingerprint but never name a group (a group of
    only such rows has a null component_id).  Other columns are not read.
    """
    signed = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = stored(fingerprint_links(distinct, radius), "fingerprint-links")
    labels = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(labels, "fingerprint")
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("group_id"))
    named = distinct.join(linked.join(smallest, "label").select("fingerprint", "group_id"), "fingerprint", "left") \
        .select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    # Stored, so that both sides of the join are plain tables and Spark can split a fingerprint of very many copies.
    return signed.join(stored(named, "fingerprint-groups"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       radius: int = MAX_BIT_DISTANCE) -> DataFrame:
    """``documents`` without the near-duplicates: of each group one row stays, that of the smallest doc_id.

    Rows that repeat a doc_id count each for itself, and rows without a doc_id
    come after all others, so one of them stays only if its whole group has none.
    """
    # Stored, so that every row keeps its number whenever the table is read.
    numbered = stored(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")),
                      "numbered-documents")
    key = F.struct(F.col("document.doc_id").isNull().alias("missing"), F.col("document.doc_id").alias("doc_id"), "row")
    groups = near_duplicate_groups(numbered.select(key.alias("doc_id"), F.col("document.text").alias("text")),
                                   shingle_words, radius)
    surplus = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id.row")
    return numbered.join(surplus, "row", "left_anti").select("document.*")
