"""Byte-pair encoding with a compiled lexicon gives what the tokenizer's own library gives."""

from __future__ import annotations

import cProfile
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfline.llm import byte_pairs, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)

# Made-up texts: spelled-out special tokens, odd white space, several scripts, unassigned characters, long runs.
TEXTS = [
    "The cat sat on the mat.\n\nThe cat's mat.", "", None, " ", "\n \n  \t x  ", "a<|endoftext|>b  <|endoftext|>", "<|endoftext|>",
    "naïve Straße １２ 世界 🌍🌍 é", "x\x1c\x1d y\x85z​  w", "՘a1\U00031350b ࢏c", "a" * 3000, "ab " * 3000,
    " " * 5000 + "x", "'s 're'LL it'd don't", "the the the the",
]


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return byte_pairs.Vocabulary(file.read())


def test_documents_encode_and_decode_like_the_library(spark):
    rows = [(i if i != 4 else None, text, "other") for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    codec = byte_pairs.compile_codec(documents, PATH, most=20)
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, codec), codec).collect()
    library = Tokenizer.from_file(PATH)
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    actual = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["text"]) for r in found]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_large_batches_are_worked_on_in_portions(monkeypatch):
    monkeypatch.setattr(byte_pairs, "BYTES_PER_PORTION", 10)
    batch = pa.RecordBatch.from_pydict({"n": [1, 2, 3, 4, 5, 6], "text": ["four", None, "four", "x" * 50, "", "é"]})
    found = list(byte_pairs.portions(batch, 1))
    assert [p.column(0).to_pylist() for p in found] == [[1, 2, 3], [4, 5], [6]]
    assert pa.Table.from_batches(found).to_pydict() == batch.to_pydict()
    assert [p.num_rows for p in byte_pairs.portions(batch.slice(0, 0), 1)] == [0]


def test_most_frequent_words_are_taken(spark):
    documents = spark.createDataFrame([(" a b" * 40 + " c" * 9 + " d",), (" b" * 30 + " c" * 9 + "x" * 50,)], "text string")
    with open(PATH, "rb") as file:
        name = byte_pairs.share(spark, file.read(), ".json")
    assert sorted(byte_pairs.frequent_words(documents, name)) == [b" a", b" b", b" c"]
    assert sorted(byte_pairs.frequent_words(documents, name, 2)) == [b" a", b" b"]
    assert byte_pairs.frequent_words(documents, name, 0) == []


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    codec = byte_pairs.compile_codec(empty, PATH)
    assert byte_pairs.encode_documents(empty, codec).collect() == []
    texts = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    assert len(byte_pairs.encode_documents(texts, codec).first()["ids"]) == 8


def test_every_character_splits_words_like_the_library(vocabulary):
    splitter = Tokenizer.from_file(PATH).pre_tokenizer
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(every), 1 << 13):
        text = "".join(f"a{c}1{c}.{c} \n{c}'s" for c in every[i:i + (1 << 13)])
        (_, data, bounds), = vocabulary.words(pa.array([text]))
        found = [word.decode() for word in byte_pairs.cut_up(data, bounds).to_pylist()]
        assert found == [text[start:end] for _, (start, end) in splitter.pre_tokenize_str(text)]


def test_words_of_a_column_never_become_python_objects_one_by_one(vocabulary):
    """A column takes as many Python calls as one text, so that time per word stays small."""

    def calls(texts: list[str]) -> int:
        column = pa.array(texts)
        profile = cProfile.Profile()
        profile.runcall(lambda: codec.decode(codec.encode(column)))
        return sum(entry.callcount for entry in profile.getstats())

    codec = byte_pairs.Codec(vocabulary, byte_pairs.Lexicon(byte_pairs.compile_lexicon([b" the"], vocabulary)))
    calls(["the cat"])
    assert calls(["the cat's mat é"] * 5000) < 2 * calls(["the cat's mat é"])


def test_broken_characters_and_unknown_ids_decode_like_the_library(vocabulary):
    codec = byte_pairs.Codec(vocabulary, byte_pairs.Lexicon(byte_pairs.compile_lexicon([], vocabulary)))
    half = codec.encode(["a\U00031350"])[0].as_py()[:-4]
    unknown = np.array([1 << 31], "<u4").tobytes()
    library = Tokenizer.from_file(PATH).decode(np.frombuffer(half, "<u4").tolist(), skip_special_tokens=False)
    assert codec.decode(pa.array([half, None, unknown, b""], pa.binary())).to_pylist() == [library, "", "", ""]


def test_long_texts_are_cut_without_changing_ids(vocabulary, monkeypatch):
    codec = byte_pairs.Codec(vocabulary, byte_pairs.Lexicon(byte_pairs.compile_lexicon([b" the"], vocabulary)))
    texts = [t for t in TEXTS if t]
    whole = codec.encode(texts)
    monkeypatch.setattr(byte_pairs, "CHARACTERS_PER_PIECE", 3)
    monkeypatch.setattr(byte_pairs, "WORDS_PER_STEP", 2)
    assert codec.encode(texts) == whole


def test_both_ways_of_merging_agree(vocabulary):
    draw = random.Random(5)
    words = ["".join(draw.choices("aeinrstü ", k=draw.randint(0, 60))).encode() for _ in range(300)] + [b"<|endoftext|>"]
    ids, counts = vocabulary.merge(words)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [vocabulary.merge_long(w) for w in words]
    short, counts = vocabulary.merge_short(words[:-1])
    assert [part.tolist() for part in np.split(short, np.cumsum(counts)[:-1])] == [vocabulary.merge_long(w) for w in words[:-1]]


def test_lexicon_finds_its_words_and_no_others(vocabulary):
    words = sorted({w.encode() for w in "a an ant ants want wants pants über aber ab".split()})
    lexicon = byte_pairs.Lexicon(byte_pairs.compile_lexicon(words, vocabulary))
    assert lexicon.places(words).tolist() == list(range(len(words)))
    assert set(lexicon.places([b"", b"w", b"wan", b"antss", b"x", "ü".encode(), b"a" * 99]).tolist()) == {-1}


def test_words_that_end_alike_share_states():
    shared, _ = byte_pairs.minimal_automaton([b"sings", b"wings"])
    apart, _ = byte_pairs.minimal_automaton([b"sings", b"winks"])
    assert len(shared) == 6 < len(apart)


def test_query_digests(spark, tables_dir):
    found = queries.encoded_documents(spark, tables_dir)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    from pyspark.sql import functions as F
    texts = spark.read.parquet(f"{tables_dir}/documents.parquet") \
        .select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("decoded_sha256"))
    rows = sorted(map(tuple, found.select("doc_id", "decoded_sha256").collect()), key=str)
    assert rows == sorted(map(tuple, texts.collect()), key=str)
