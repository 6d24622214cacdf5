"""Cut documents at two line ends and reorder them, so that a model learns to fill in the middle.

A text is cut into prefix, middle and suffix at line ends chosen by a hash of
its doc_id, and written with a marker before each part: prefix-suffix-middle
(psm) or suffix-prefix-middle (spm).

The cuts need "the end of line k" and "the characters before byte p" of every
text.  Both are answered for a whole batch at once from its UTF-8 bytes, taken
eight at a time as 64-bit numbers: plain arithmetic marks the bytes that end a
line, or that begin a character, by their highest bit; a population count gives
the marks per number; the running total is searched for the number that holds
mark k; and the place within it follows from the running total of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.sources.shipping import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
# Share of the texts that are reordered at all, and of these the share in the spm form, in percent.
REORDERED_PERCENT = 100
SPM_PERCENT = 50
# Bytes that are marked at a time; a longer text is marked as one.
BYTES_PER_STEP = 1 << 24

LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
HIGH_BITS = np.uint64(0x8080808080808080)
ONES = np.uint64(0x0101010101010101)
LINE_ENDS = np.uint64(0x0A0A0A0A0A0A0A0A)


class Marks:
    """Marked bytes of a long row of bytes: how many lie before a place, and where the k-th one is."""

    def __init__(self, marked: np.ndarray):
        """``marked`` has the highest bit set in every marked byte."""
        self.marked = marked
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marked), dtype=np.int64)])

    def count_before(self, places: np.ndarray) -> np.ndarray:
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        # The mask has the bits of the bytes before `byte`; the last place may lie after all numbers.
        within = np.append(self.marked, np.uint64(0))[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.before[word] + np.bitwise_count(within)

    def place_of(self, numbers: np.ndarray) -> np.ndarray:
        """Places of the marks with these numbers, counted from 1."""
        word = np.searchsorted(self.before, numbers, side="left") - 1
        wanted = (numbers - self.before[word]).astype(np.uint8)
        # Multiplying adds up the marks: each byte then holds how many there are up to it.
        running = (self.marked[word] >> np.uint64(7)) * ONES
        return word * 8 + (running.astype("<u8").view(np.uint8).reshape(-1, 8) < wanted[:, None]).sum(axis=1)


def mark_line_ends(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that is a line end: exactly those bytes differ from it in no bit."""
    different = words ^ LINE_ENDS
    return ~(((different & LOW_BITS) + LOW_BITS) | different) & HIGH_BITS


def mark_characters(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that begins a character: all but those of the form 10xxxxxx."""
    return ~(words & ~(words << np.uint64(1))) & HIGH_BITS


@dataclass(frozen=True)
class Cuts:
    """For each text: its lines, the two cuts in bytes, and the characters before the first and between both."""

    lines: np.ndarray
    first: np.ndarray
    second: np.ndarray
    prefix_characters: np.ndarray
    middle_characters: np.ndarray


def cut_at_lines(texts: list[bytes], draws: np.ndarray) -> Cuts:
    """Cut every text after two numbers of lines, the remainders of its two draws by (lines + 1).

    A line goes up to and including its line end; what follows the last one is a line too.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    data = b"".join(texts)
    words = np.frombuffer(data + bytes(-len(data) % 8), "<u8")
    line_ends, characters = Marks(mark_line_ends(words)), Marks(mark_characters(words))
    earlier = line_ends.count_before(starts)
    closed = line_ends.count_before(ends) - earlier
    open_end = np.fromiter((bool(t) and not t.endswith(b"\n") for t in texts), bool, len(texts))
    lines = closed + open_end
    units = np.sort(draws % (lines + 1)[:, None], axis=1)

    def cut_after(count: np.ndarray) -> np.ndarray:
        places = np.where(count > closed, ends, starts)
        inside = (count > 0) & (count <= closed)
        places[inside] = line_ends.place_of((earlier + count)[inside]) + 1
        return places

    first, second = cut_after(units[:, 0]), cut_after(units[:, 1])
    before_first = characters.count_before(first)
    return Cuts(lines, first - starts, second - starts, before_first - characters.count_before(starts),
                characters.count_before(second) - before_first)


def steps(texts: list[bytes]) -> Iterator[slice]:
    """Runs of texts that are marked together."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BYTES_PER_STEP:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


def draw(number: int, seed: int = SEED) -> Column:
    """The ``number``-th of a document's random numbers (32 bits), from a hash of seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = SEED, reordered_percent: int = REORDERED_PERCENT,
                   spm_percent: int = SPM_PERCENT) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row of ``documents``.

    ``n`` counts the text's lines, ``form`` is psm, spm or plain, and
    ``output`` is the text to train on.  Texts stay plain, with null
    character counts, when they are empty, contain a marker themselves, or
    aren't drawn.  A null text is an empty one.  Rows that repeat a doc_id are
    cut alike, and so are all rows without one; other columns are not read.
    """
    ship_package(documents.sparkSession)
    form = F.when(draw(3, seed) % 100 >= reordered_percent, "plain") \
        .when(draw(4, seed) % 100 < spm_percent, "spm").otherwise("psm")
    slim = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), form.alias("form"),
                            draw(1, seed).alias("one"), draw(2, seed).alias("two"))
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    prefix, suffix, middle = markers

    def reorder(text: bytes, form: str, first: int, second: int) -> tuple[str, bytes]:
        if form == "plain" or not text or any(m in text for m in markers):
            return "plain", text
        if form == "psm":
            return form, b"".join([prefix, text[:first], suffix, text[second:], middle, text[first:second]])
        return form, b"".join([suffix, text[second:], prefix, text[:first], middle, text[first:second]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(1).cast(pa.large_binary()).to_pylist()
            draws = np.stack([batch.column(3).to_numpy(), batch.column(4).to_numpy()], axis=1)
            for step in steps(every):
                texts = every[step]
                cuts = cut_at_lines(texts, draws[step])
                made = list(map(reorder, texts, batch.column(2)[step].to_pylist(), cuts.first, cuts.second))
                plain = np.fromiter((form == "plain" for form, _ in made), bool, len(made))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[step], pa.array(cuts.lines), pa.array([form for form, _ in made], pa.string()),
                     pa.array(cuts.prefix_characters, mask=plain), pa.array(cuts.middle_characters, mask=plain),
                     pa.array([output for _, output in made], pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a transformed one."""
    part = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]), -1)
    return F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2])) \
        .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output))
