"""Token counts per section of a document, from one encoding of the whole text.

A tokenizer merges across line ends, so encoding each section on its own gives
other tokens than training will see.  Here a document is encoded once as a
whole, every token gets its character span, and the spans are joined to the
spans of the sections.  A token that crosses a boundary counts for the section
that holds its first character, so the counts of a document's sections always
add up to the tokens of the document.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from shelfline.sources.shipping import ship_package

# Split pattern that belongs to byte-level BPE rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer's pattern matcher runs out of stack on far longer runs of white space.
LONG_BLANK = re.compile(r"\s{100000}")


@cache
def encoder(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file's content, and the bytes each token id stands for."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def encode(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """Token ids of a whole text; only white space is cut, after every 100,000 characters of one run."""
    cuts = [0, *(m.end() for m in LONG_BLANK.finditer(text)), len(text)]
    return [token for a, b in zip(cuts, cuts[1:]) for token in encoding.encode_ordinary(text[a:b])]


def section_counts(text: str, rank_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """End of each section in characters, and its tokens.

    Sections are lines; a line end belongs to the line that it ends.
    """
    encoding, lengths = encoder(rank_file)
    sections = text.split("\n")
    ends = np.fromiter(map(len, sections), np.int64, len(sections)) + 1
    byte_ends = np.fromiter((len(s.encode()) for s in sections), np.int64, len(sections)) + 1
    ends[-1] -= 1
    tokens = lengths[encode(text, encoding)]
    starts = np.cumsum(tokens) - tokens
    section = np.searchsorted(np.cumsum(byte_ends), starts, side="right")
    return np.cumsum(ends), np.bincount(section, minlength=len(sections))


def count_section_tokens(documents: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, section, start, end, tokens): one row per line of every text.

    ``rank_path`` names a byte-level BPE rank file that this process can
    read; its content travels to the tasks.  ``section`` counts from 0, and
    ``start`` and ``end`` (exclusive) are character offsets.  A null or empty
    text has one empty section.  Rows that repeat a doc_id are counted each
    for itself; other columns are not read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(rank_path, "rb") as file:
        rank_file = spark.sparkContext.broadcast(file.read())
    slim = documents.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [section_counts(t.as_py() or "", rank_file.value) for t in batch.column(1)]
            rows = np.fromiter((len(ends) for ends, _ in counted), np.int64, len(counted))
            ends = np.concatenate([e for e, _ in counted] or [np.empty(0, np.int64)])
            first = np.cumsum(rows) - rows
            starts = np.roll(ends, 1)
            starts[first] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), rows))),
                 pa.array(np.arange(len(ends)) - np.repeat(first, rows), pa.int32()),
                 pa.array(starts), pa.array(ends),
                 pa.array(np.concatenate([t for _, t in counted] or [np.empty(0, np.int64)]))],
                names=["doc_id", "section", "start", "end", "tokens"])

    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {kind}, section int, start long, end long, tokens long")
