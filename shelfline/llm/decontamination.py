"""Find benchmark items inside training documents.

An item is contained in a document when at least ``MIN_CONTAINMENT`` of its
distinct five-word shingles occur there.  Documents are far longer than items,
so their similarity as whole sets is near zero; the search looks for the item's
side only:

1. Items are partitioned by size (powers of two of their shingle count), and a
   document is searched only for partitions that fit into it.
2. Of each item the shingles with the smallest hashes are indexed, one more
   than a contained item may miss.  A document that has none of this MinHash
   sketch cannot contain the item, so the search misses nothing.
3. Every candidate is verified on the actual words of all its shingles.

The benchmark is taken in blocks of bounded size, each sent to all tasks; the
documents are read once per block.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfline.sources.shipping import ship_package

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Characters of benchmark text that are held by every task at a time.
BLOCK_CHARACTERS = 16_000_000

_PUNCTUATION_TO_SPACE = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation and white space separate them."""
    return text.lower().encode("utf-8", "replace").translate(_PUNCTUATION_TO_SPACE).split() if text else []


def shingles(words: list[bytes]) -> Iterator[tuple[bytes, ...]]:
    """Runs of five words; a shorter text is one shingle, a text without words has none."""
    if 0 < len(words) < SHINGLE_WORDS:
        return iter([tuple(words)])
    return zip(*[words[i:] for i in range(SHINGLE_WORDS)])


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """One hash per shingle, in the order of ``shingles``."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    combined = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
    for k in range(width):
        combined = (combined ^ hashes[k:k + len(combined)]) * _MIX
        combined ^= combined >> np.uint64(29)
    return combined


@dataclass
class Partition:
    """Items of similar size: the sketch hashes, a first filter on their top bits, and whose they are."""

    fewest: int
    items_by_hash: dict[int, list[int]]
    top_bits: np.ndarray
    hashes: np.ndarray


class ItemIndex:
    """Sketches of benchmark items, searched with one document at a time."""

    def __init__(self, items: list[tuple[object, str | None]], min_containment: float = MIN_CONTAINMENT):
        self.min_containment = min_containment
        self.ids = [item_id for item_id, _ in items]
        self.shingles = []
        by_size: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        fewest: dict[int, int] = {}
        for item, (_, text) in enumerate(items):
            words = words_of(text)
            self.shingles.append(frozenset(shingles(words)))
            count = len(self.shingles[-1])
            if count:
                needed = self.needed(count)
                size = count.bit_length()
                fewest[size] = min(fewest.get(size, needed), needed)
                for value in np.unique(shingle_hashes(words))[:count - needed + 1].tolist():
                    by_size[size][value].append(item)
        self.partitions = []
        for size, by_hash in by_size.items():
            hashes = np.array(sorted(by_hash), np.uint64)
            top_bits = np.zeros(1 << 16, bool)
            top_bits[hashes >> np.uint64(48)] = True
            self.partitions.append(Partition(fewest[size], dict(by_hash), top_bits, hashes))

    def needed(self, count: int) -> int:
        """Shingles that must be found of an item that has ``count``."""
        return max(1, int(np.ceil(self.min_containment * count - 1e-9)))

    def search(self, text: str | None) -> list[tuple[object, float]]:
        """(item_id, containment) of every item that the text contains."""
        words = words_of(text)
        hashes = shingle_hashes(words)
        candidates: set[int] = set()
        for part in self.partitions:
            if part.fewest <= len(hashes):
                likely = hashes[part.top_bits[hashes >> np.uint64(48)]]
                for value in np.intersect1d(likely, part.hashes).tolist():
                    candidates.update(part.items_by_hash[value])
        if not candidates:
            return []
        present = set(shingles(words))
        shared = ((item, len(self.shingles[item] & present)) for item in sorted(candidates))
        return [(self.ids[item], n / len(self.shingles[item])) for item, n in shared
                if n >= self.needed(len(self.shingles[item]))]


def _blocks(benchmark: DataFrame, min_containment: float) -> Iterator[ItemIndex]:
    """Indexes of the whole benchmark, each over items of about BLOCK_CHARACTERS."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = characters // BLOCK_CHARACTERS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([tuple(r) for r in rows], min_containment)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame,
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for every benchmark item that a document contains.

    Rows without text have no matches.  An item of fewer than five words
    matches only a document that consists of just these words.  Repeated rows
    of either table give a row each.
    """
    spark = documents.sparkSession
    ship_package(spark)
    slim = documents.select("doc_id", "text")
    item_kind = benchmark.schema["item_id"].dataType
    item_type = to_arrow_type(item_kind)
    result = f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, item_id {item_kind.simpleString()}, containment double"

    def found_in(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, *leak) for row, text in enumerate(batch.column(1))
                         for leak in index.value.search(text.as_py())]
                rows, items, shares = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, item_type),
                     pa.array(shares, pa.float64())], names=["doc_id", "item_id", "containment"])

        return slim.mapInArrow(run, result)

    results = [found_in(spark.sparkContext.broadcast(index)) for index in _blocks(benchmark, min_containment)]
    leaks = results[0]
    for more in results[1:]:
        leaks = leaks.unionAll(more)
    return leaks


def drop_contaminated(documents: DataFrame, benchmark: DataFrame,
                      min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``documents`` without those that contain a benchmark item; all others stay as they are."""
    spark = documents.sparkSession
    ship_package(spark)
    text_at = documents.columns.index("text")

    def without(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not index.value.search(t.as_py()) for t in batch.column(text_at)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run

    for index in _blocks(benchmark, min_containment):
        documents = documents.mapInArrow(without(spark.sparkContext.broadcast(index)), documents.schema)
    return documents
