"""Byte-pair encoding and decoding of whole texts, with frequent words looked up in a transducer.

A byte-level tokenizer splits a text into words and merges the bytes of each
word on its own, so a word always gets the same ids.  The most frequent words
of the corpus are therefore encoded once and compiled into a minimal acyclic
transducer: words that end alike share their last states, and the numbers on
the transitions along a word add up to its place in a table of ids.  The
compiled lexicon is one file that every worker of a machine maps into memory.
Words that it lacks are merged exactly, pair by pair.

The lexicon only saves time; the ids are those of the tokenizer file with or
without it.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

from shelfline.llm.stored import stored
from shelfline.sources.shipping import ship_package

# Kinds of characters.  Words are runs of one kind, with a space before them if there is one; see ``Vocabulary.split``.
OTHER, LETTER, NUMBER, SPACE, SPECIAL = range(5)
SHORT_FORMS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")
WIDE_SPACES = map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
# Words never go on across the start of white space, so a long text can be cut there.
CUT = re.compile(rb"(?<!\s)" + b"".join(b"(?<!%b)" % space.encode() for space in WIDE_SPACES) + rb"\s")
# UTF-8 bytes that are split together, to bound memory.
CHARACTERS_PER_PIECE = 1 << 20
# Words that are looked up together, to bound memory.
WORDS_PER_STEP = 1 << 18
# Texts or ids of about so many bytes are worked on and handed on together; a longer one goes alone.
BYTES_PER_PORTION = 1 << 21
# Words that the lexicon holds at most, and their longest length in bytes; both bound what reaches the driver.
LEXICON_WORDS = 1 << 17
LONGEST_WORD = 32
# Ids are written as unsigned numbers of this size.
BYTES_PER_ID = 4
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
# Frequencies in one class differ by less than a ninth.
CLASSES_PER_DOUBLING = 8
# Words that a task collects before it counts them and hands the counts on.
WORDS_PER_COUNT = 1 << 22


def character_kinds(splitter: PreTokenizer) -> np.ndarray:
    """Kind of every character by its code point.

    Pattern libraries may disagree on characters of newer Unicode versions, so the tokenizer's own splitter is asked for those.
    """
    every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    newer = np.array([c for c in np.flatnonzero(kinds != OTHER).tolist() if unicodedata.category(chr(c)) == "Cn"], np.int64)
    kinds[newer] = SPACE
    for kind, like in ((LETTER, "a"), (NUMBER, "1"), (OTHER, ".")):
        pairs = splitter.pre_tokenize_str("\n".join(like + chr(c) for c in newer))
        kinds[newer[[start // 3 for _, (start, end) in pairs if end - start == 2]]] = kind
    return kinds


def laid_out(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values in a row, and where each begins, with the end of the last; nulls are empty."""
    values = pc.fill_null(values.cast(pa.binary()), b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def cut_up(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The opposite of ``laid_out``; the values share the memory of ``data``."""
    offsets = pa.array(bounds).cast(pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(data)])


def gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start in order, as many values from there on as its count says."""
    return values[np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes in order for those from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merges, ids and special tokens of a byte-level tokenizer file (JSON)."""

    def __init__(self, content: str):
        stated = json.loads(content)
        ids = stated["model"]["vocab"]
        byte_of = byte_characters()
        # By pair of ids: the rank of its merge, and the merged id in the lowest bits.
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(stated["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = rank << ID_BITS | ids[left + right]
        self.byte_table = np.zeros(256, np.int64)
        for character, byte in byte_of.items():
            self.byte_table[byte] = ids[character]
        # The same merges as arrays: pairs in order with their ranks, and merged ids by rank.
        pairs = np.array([left << ID_BITS | right for left, right in self.merges], np.int64)
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]
        self.merged_ids = np.array([merge & ID_MASK for merge in self.merges.values()], np.int64)
        self.special = {token["content"]: token["id"] for token in stated["added_tokens"]}
        self.special_bytes = {text.encode(): number for text, number in self.special.items()}
        longest_first = sorted(self.special_bytes, key=len, reverse=True)
        self.any_special = re.compile(b"|".join(map(re.escape, longest_first)))
        # The bytes of every id; the last entry stands for unknown ids.
        tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 2)
        for token, number in ids.items():
            if token not in self.special:
                tokens[number] = bytes(map(byte_of.__getitem__, token))
        for text, number in self.special_bytes.items():
            tokens[number] = text
        self.tokens = pa.array(tokens, pa.binary())
        # Splitting needs none of the tokens, which would take most of the memory.
        no_tokens = {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.kinds = character_kinds(Tokenizer.from_str(json.dumps(stated | no_tokens)).pre_tokenizer)

    def words(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The words of all texts in a row, piece by piece: where the piece begins, its bytes and the bounds of its words.

        A special token is a word of its own.
        """
        data, bounds = laid_out(texts)
        content = data.tobytes()
        special = np.array(self.find_special(content, bounds), np.int64).reshape(-1, 2)
        edges = np.unique(np.concatenate([bounds, special.ravel()]))
        start = 0
        while start < len(data):
            end = len(data)
            if end - start > CHARACTERS_PER_PIECE:
                end = int(edges[np.searchsorted(edges, start + CHARACTERS_PER_PIECE)])
                token = np.searchsorted(special[:, 1], end)
                if token == len(special) or special[token, 1] != end:
                    cut = CUT.search(content, start + CHARACTERS_PER_PIECE, end)
                    end = cut.start() if cut else end
            inside = slice(*np.searchsorted(edges, [start, end]))
            tokens = special[slice(*np.searchsorted(special[:, 0], [start, end]))]
            yield start, data[start:end], self.split(data[start:end], edges[inside] - start, tokens - start)
            start = end

    def find_special(self, content: bytes, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Start and end of every special token that a text spells out."""
        if not any(token in content for token in self.special_bytes):
            return []
        return [found.span() for start, end in pairwise(bounds.tolist()) for found in self.any_special.finditer(content, start, end)]

    def split(self, data: np.ndarray, edges: np.ndarray, special: np.ndarray) -> np.ndarray:
        """Bounds of all words in ``data``, which is split at ``edges`` in any case.

        A word is a short form such as 've, or a run of letters, of numbers or
        of other visible characters, each with one space before it if there
        is one.  The white space that remains between two words is a word,
        and so is its last character if that is no plain space.
        """
        kinds = self.kinds[data]
        wide = np.flatnonzero(data >= 0x80)
        if len(wide):
            characters = np.frombuffer(data[wide].tobytes().decode().encode("utf-32-le"), np.uint32)
            kinds[wide] = np.repeat(self.kinds[characters], 2 + (characters >= 0x800) + (characters >= 0x10000))
        for start, end in special.tolist():
            kinds[start:end] = SPECIAL
        edge = np.zeros(len(data) + 1, bool)
        edge[edges] = edge[0] = edge[-1] = True
        begins = edge.copy()
        begins[1:-1] |= kinds[1:] != kinds[:-1]

        after = np.flatnonzero(begins[1:-1] & ~edge[1:-1] & (kinds[:-1] == SPACE)) + 1
        last = after - 1
        begins[after[data[last] == ord(" ")]] = False
        while (inner := (data[last] & 0xC0) == 0x80).any():
            last = last - inner
        begins[last] = True

        quotes = np.flatnonzero((data == ord("'")) & begins[:-1])
        for form in SHORT_FORMS:
            at = quotes[quotes + len(form) < len(data)]
            for i, letter in enumerate(form, 1):
                at = at[(data[at + i] == letter) & ~edge[at + i]]
            begins[at + 1] = False
            begins[at + 1 + len(form)] = True
        return np.flatnonzero(begins)

    def merge(self, words: pa.Array | Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many belong to each word.

        A word's earliest merge of the file comes first, the leftmost one if
        it occurs repeatedly, until none applies.
        """
        words = pa.array(words, pa.binary())
        special = pc.is_in(words, value_set=pa.array(list(self.special_bytes), pa.binary()))
        apart = pc.or_(special, pc.greater(pc.binary_length(words), LONGEST_WORD)).to_numpy(zero_copy_only=False)
        ids, short = self.merge_short(words.filter(pa.array(~apart)))
        if not apart.any():
            return ids, short
        long = [self.merge_long(word) for word in words.filter(pa.array(apart)).to_pylist()]
        counts = np.zeros(len(words), np.int64)
        counts[~apart], counts[apart] = short, list(map(len, long))
        starts = np.zeros(len(words), np.int64)
        starts[~apart] = np.cumsum(short) - short
        starts[apart] = len(ids) + np.cumsum(counts[apart]) - counts[apart]
        return gathered(np.concatenate([ids, *long]).astype(np.int64), starts, counts), counts

    def merge_short(self, words: pa.Array | Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words make their next merge together; their number bounds the steps by the longest word."""
        data, bounds = laid_out(pa.array(words, pa.binary()))
        word = np.repeat(np.arange(len(words)), np.diff(bounds))
        ids = self.byte_table[data]

        def ranks(left: np.ndarray) -> np.ndarray:
            """Rank of the merge of each id at ``left`` with the next one; ``none`` at the end of a word."""
            right = np.minimum(left + 1, len(ids) - 1)
            pairs = ids[left] << ID_BITS | ids[right]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            joined = (right > left) & (word[left] == word[right]) & (self.pairs[at] == pairs)
            return np.where(joined, self.pair_ranks[at], none)

        none = len(self.merged_ids)
        rank = ranks(np.arange(len(ids))) if len(ids) else ids
        while len(ids):
            begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            least = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.r_[begins, len(ids)]))
            hits = np.flatnonzero((rank == least) & (rank < none))
            if not len(hits):
                break
            hits = hits[np.r_[True, word[hits[1:]] != word[hits[:-1]]]]
            ids[hits] = self.merged_ids[rank[hits]]
            stays = np.ones(len(ids), bool)
            stays[hits + 1] = False
            ids, word, rank = ids[stays], word[stays], rank[stays]
            hits -= np.arange(len(hits))
            rank[hits] = ranks(hits)
            before = hits[hits > 0] - 1
            rank[before] = ranks(before)
        return ids, np.bincount(word, minlength=len(words))

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges for one word, from a heap, so that a long one takes little more time than its length."""
        if word in self.special_bytes:
            return [self.special_bytes[word]]
        ids = self.byte_table[np.frombuffer(word, np.uint8)].tolist()
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = []

        def offer(left: int, right: int) -> None:
            merge = self.merges.get((ids[left], ids[right]))
            if merge:
                heapq.heappush(waiting, (merge, left, ids[left], ids[right]))

        for i in range(end - 1):
            offer(i, i + 1)
        while waiting:
            merge, left, first, second = heapq.heappop(waiting)
            right = after[left]
            if ids[left] != first or right == end or ids[right] != second:
                continue  # one of the two was merged meanwhile
            ids[left], ids[right] = merge & ID_MASK, -1
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [i for i in ids if i >= 0]


def minimal_automaton(words: Sequence[bytes]) -> tuple[dict, int]:
    """The smallest acyclic automaton of ``words`` (sorted, distinct), and its first state.

    States are numbered so that every state comes after those it leads to; each
    is (whether a word ends here, its (byte, next state) transitions).  The
    states along the latest word stay open; once the next word departs from
    them they are closed and merged with an equal state, if there is one.
    """
    states: dict = {}
    path = [[False, []]]
    latest = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, edges = path.pop()
            state = states.setdefault((ends, tuple(edges)), len(states))
            path[-1][1].append((latest[len(path) - 1], state))

    for word in words:
        shared = len(os.path.commonprefix([latest, word]))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        latest = word
    close(0)
    return states, states.setdefault((path[0][0], tuple(path[0][1])), len(states))


def compile_lexicon(words: Sequence[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """The transducer of ``words`` and their ids as one array of whole numbers.

    Four lengths and the first state come first, then, for every transition,
    its key (state * 256 + byte, rising), the state it leads to and its
    output; then, for every state, whether a word ends there; then, for every
    word in order, where its ids begin; then the ids.
    """
    words = sorted(set(words))
    states, first = minimal_automaton(words)
    sizes: list[int] = []
    keys, targets, outputs = [], [], []
    for number, (ends, edges) in enumerate(states):
        passed = int(ends)
        for byte, target in edges:
            keys.append(number * 256 + byte)
            targets.append(target)
            outputs.append(passed)
            passed += sizes[target]
        sizes.append(passed)
    flat, counts = vocabulary.merge(words)
    starts = np.cumsum([0, *counts])
    return np.concatenate([
        [len(keys), len(states), len(words), len(flat), first], keys, targets, outputs,
        [int(ends) for ends, _ in states], starts, flat]).astype(np.int32)


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, content: np.ndarray):
        transitions, states, words, ids, self.first = map(int, content[:5])
        cuts = np.cumsum([5, transitions, transitions, transitions, states, words + 1, ids])
        self.keys, self.targets, self.outputs, self.ends, self.starts, self.ids = \
            (content[a:b] for a, b in zip(cuts, cuts[1:]))

    def places(self, words: pa.Array | Sequence[bytes]) -> np.ndarray:
        """Place of each word in the lexicon, or -1; all words take one byte at a time together."""
        data, begins = laid_out(pa.array(words, pa.binary()))
        lengths = np.diff(begins)
        places = np.full(len(words), -1, np.int64)
        going = np.flatnonzero((lengths <= LONGEST_WORD) & (lengths > 0)) if len(self.keys) else np.empty(0, np.int64)
        state = np.full(len(going), self.first, np.int64)
        total = np.zeros(len(going), np.int64)
        step = 0
        while len(going):
            key = state * 256 + data[begins[going] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            going, at = going[found], at[found]
            state, total = self.targets[at].astype(np.int64), total[found] + self.outputs[at]
            step += 1
            over = lengths[going] == step
            accepted = over & (self.ends[state] == 1)
            places[going[accepted]] = total[accepted]
            going, state, total = going[~over], state[~over], total[~over]
        return places


@dataclass
class Codec:
    """Encodes texts with a vocabulary and a lexicon."""

    vocabulary: Vocabulary
    lexicon: Lexicon

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many belong to each word."""
        coded = words.dictionary_encode()
        order, distinct = coded.indices.to_numpy(), coded.dictionary
        places = self.lexicon.places(distinct)
        known = places >= 0
        starts = np.zeros(len(distinct), np.int64)
        counts = np.zeros(len(distinct), np.int64)
        starts[known] = self.lexicon.starts[places[known]]
        counts[known] = self.lexicon.starts[places[known] + 1] - starts[known]
        merged, lengths = self.vocabulary.merge(distinct.filter(pa.array(~known)))
        counts[~known] = lengths
        starts[~known] = len(self.lexicon.ids) + np.cumsum(lengths) - lengths
        taken = counts[order]
        return gathered(np.concatenate([self.lexicon.ids, merged]).astype("<u4"), starts[order], taken), taken

    def encode(self, texts: pa.Array | Sequence[str | None]) -> pa.Array:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        texts = pa.array(texts, pa.string())
        text_bounds = laid_out(texts)[1]
        found = [np.empty(0, "<u4")]
        ends = np.zeros(len(text_bounds), np.int64)
        total = 0
        for start, data, bounds in self.vocabulary.words(texts):
            words = cut_up(data, bounds)
            steps = [self.encode_words(words.slice(i, WORDS_PER_STEP)) for i in range(0, len(words), WORDS_PER_STEP)]
            found += [ids for ids, _ in steps]
            before = total + np.cumsum(np.concatenate([[0], *(taken for _, taken in steps)]))
            inside = slice(*np.searchsorted(text_bounds, [start, start + len(data)]))
            ends[inside] = before[np.searchsorted(bounds, text_bounds[inside] - start)]
            total = before[-1]
        ends[np.searchsorted(text_bounds, text_bounds[-1]):] = total
        return cut_up(np.concatenate(found).view(np.uint8), ends * BYTES_PER_ID)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts that ids stand for; unknown ids stand for nothing, broken characters for U+FFFD."""
        data, bounds = laid_out(ids)
        tokens = self.vocabulary.tokens
        numbers = np.minimum(np.frombuffer(data.tobytes(), "<u4"), len(tokens) - 1)
        content, ends = laid_out(tokens.take(pa.array(numbers)))
        texts = cut_up(content, ends[bounds // BYTES_PER_ID])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


@cache
def vocabulary_of(shared_name: str) -> Vocabulary:
    """The vocabulary of a file that the session has handed to its executors; read once per worker."""
    with open(SparkFiles.get(shared_name), encoding="utf-8") as file:
        return Vocabulary(file.read())


@cache
def codec_of(shared_name: str, lexicon_name: str) -> Codec:
    return Codec(vocabulary_of(shared_name), Lexicon(np.load(SparkFiles.get(lexicon_name), mmap_mode="r")))


def portions(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in portions of about ``BYTES_PER_PORTION`` of a column.

    A worker then holds the words and results of one portion, however many
    rows Spark puts into a batch.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(sizes, dtype=np.int64) // BYTES_PER_PORTION
    cuts = (np.flatnonzero(np.diff(portion)) + 1).tolist()
    for start, end in pairwise([0, *cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def share(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Hand a file to all executors, later ones included; returns the name under which they find it."""
    name = f"{uuid.uuid4().hex}{suffix}"
    path = os.path.join(tempfile.mkdtemp(prefix="shelfline-shared-"), name)
    with open(path, "wb") as file:
        file.write(content)
    spark.sparkContext.addFile(path)
    return name


def frequent_words(documents: DataFrame, vocabulary_name: str, most: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all texts, at most ``most`` and none above ``LONGEST_WORD`` bytes.

    Words are taken by classes of nearly equal frequency, as many whole
    classes as fit, so that only chosen words reach the driver.  Words that
    occur once are never taken.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(vocabulary_name)
        waiting: list[pa.Array] = []

        def counted() -> pa.RecordBatch:
            words, n = pa.chunked_array(waiting, pa.binary()).value_counts().flatten()
            waiting.clear()
            every = pa.RecordBatch.from_arrays([words, n], names=["word", "n"])
            return every.filter(pc.less_equal(pc.binary_length(words), LONGEST_WORD))

        for batch in batches:
            for portion in portions(batch, 0):
                for _, data, bounds in vocabulary.words(portion.column(0)):
                    waiting.append(cut_up(data, bounds))
                    if sum(map(len, waiting)) >= WORDS_PER_COUNT:
                        yield counted()
        yield counted()

    totals = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    classed = stored(totals.where("n > 1").select("word", F.floor(F.log2("n") * CLASSES_PER_DOUBLING).alias("class")),
                     "word-frequencies")
    taken = 0
    lowest = None
    for row in sorted(classed.groupBy("class").count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        lowest = row["class"]
    if lowest is None:
        return []
    return [bytes(row["word"]) for row in classed.where(F.col("class") >= lowest).select("word").collect()]


@dataclass(frozen=True)
class SharedCodec:
    """Names under which the executors find a tokenizer file and the lexicon compiled for a corpus."""

    vocabulary: str
    lexicon: str


def compile_codec(documents: DataFrame, tokenizer_path: str, most: int = LEXICON_WORDS) -> SharedCodec:
    """Compile the frequent words of ``documents`` for the byte-level tokenizer file at ``tokenizer_path``.

    The file must be readable by this process; the executors get copies.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    vocabulary_name = share(spark, content, ".json")
    lexicon = compile_lexicon(frequent_words(documents, vocabulary_name, most), Vocabulary(content.decode()))
    with tempfile.TemporaryFile() as file:
        np.save(file, lexicon)
        file.seek(0)
        return SharedCodec(vocabulary_name, share(spark, file.read(), ".npy"))


def encode_documents(documents: DataFrame, codec: SharedCodec) -> DataFrame:
    """(doc_id, ids) of every row: the ids of its whole text as little-endian unsigned 32-bit numbers.

    Special tokens that a text spells out get their own ids.  A null text is
    an empty one and has no ids.  Rows that repeat a doc_id, or have none, are
    encoded each for itself; other columns are not read.
    """
    slim = documents.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in portions(batch, 1):
                ids = codec_of(codec.vocabulary, codec.lexicon).encode(portion.column(1))
                yield pa.RecordBatch.from_arrays([portion.column(0), ids], names=["doc_id", "ids"])

    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, codec: SharedCodec) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for; null ids stand for an empty text."""
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decode = codec_of(codec.vocabulary, codec.lexicon).decode
            for portion in portions(batch, at):
                yield pa.RecordBatch.from_arrays([*portion.columns, decode(portion.column(at))], names=[*portion.schema.names, "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, text string")
