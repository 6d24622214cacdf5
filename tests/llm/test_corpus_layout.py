"""Mixing, sharding, web archives, vector search and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import statistics
import tempfile
import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.llm import mixing, near_duplicates, queries, sharding, vector_search, web_archives

SCHEMA = "doc_id long, text string, source string, shard string, position string"


def test_mix_comes_near_its_targets(spark, tables_dir):
    mix = queries.source_mix(spark, tables_dir)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source")
    rows = mix.join(docs, "doc_id").collect()
    sizes, longest, taken, targets = {}, {}, {}, {}
    for r in rows:
        assert r.taken in (0, r["size"], 2 * r["size"]) and all(0 <= p <= 1 for p in r.positions)
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        longest[r.source] = max(longest.get(r.source, 0), r["size"])
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    # Share out by weight again and again until no source is above twice its size.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    shares, capped = {}, {}
    while len(capped) < len(order):
        rest = 1.5 * sum(sizes.values()) - sum(capped.values())
        free = [s for s in order if s not in capped]
        shares = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s: 2.0 * sizes[s] for s in free if shares[s] > 2 * sizes[s]}
        if not above:
            break
        capped |= above
    expected = capped | {s: v for s, v in shares.items() if s not in capped}
    for s in order:
        assert math.isclose(targets[s], expected[s], rel_tol=1e-9, abs_tol=1e-6)
        assert abs(taken[s] - targets[s]) <= longest[s]


def test_schedule_decides_when_documents_come(spark):
    rows = [(i, "one two three", source, "x", "y") for i, source in enumerate(["early", "late"] * 1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_report(docs, schedules=((2.0, 0.0), (0.0, 2.0)), budget=1.0).join(docs, "doc_id")
    mean = {r.source: r.mean for r in mix.select("source", F.explode("positions").alias("p"))
            .groupBy("source").agg(F.avg("p").alias("mean")).collect()}
    assert abs(mean["early"] - 1 / 3) < 0.02 and abs(mean["late"] - 2 / 3) < 0.02


def test_mixing_odd_rows(spark):
    odd = spark.createDataFrame([(None, None, None, "a", "b"), (1, "", None, "a", "b"), (2, "w " * 50_000, "s", "a", "b"),
                                 (2, "w w", "s", "a", "b")], SCHEMA)
    report = mixing.mix_report(odd).collect()
    assert len(report) == 4
    assert [(r.doc_id, r.target, r.taken, r.positions) for r in report if r.source_size == 0] == [(None, 0, 0, []), (1, 0, 0, [])]
    mixed = mixing.mix_documents(odd)
    assert mixed.columns == odd.columns
    assert len(mixed.collect()) == sum(len(r.positions) for r in report) > 0
    assert mixing.mix_documents(odd.limit(0)).count() == mixing.mix_report(odd.limit(0)).count() == 0


def test_hypergeometric_draws():
    rng = random.Random(6)
    drawn = [sharding.draw_hypergeometric(rng, 30, 50, 20) for _ in range(20_000)]
    assert abs(statistics.mean(drawn) - 7.5) < 0.06
    assert abs(statistics.variance(drawn) - 20 * 0.375 * 0.625 * 60 / 79) < 0.15
    for good, bad, n in ((0, 5, 3), (5, 0, 3), (5, 5, 10), (1, 9, 0), (3, 2, 4)):
        assert max(0, n - bad) <= sharding.draw_hypergeometric(rng, good, bad, n) <= min(good, n)
    matrix = sharding.draw_counts([7, 0, 13], [5, 5, 10])
    assert [sum(r) for r in matrix] == [7, 0, 13] and [sum(c) for c in zip(*matrix)] == [5, 5, 10]


def test_shards_are_even_and_gapless(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 20)  # several blocks in each shard
    rows = [(i // 2 if i else None, "t", "s", "old", "p") for i in range(1003)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sharded = sharding.shard_documents(docs, shards=5).collect()
    slots = {}
    for r in sharded:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [200, 200, 201, 201, 201]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r.doc_id or 0) for r in sharded) == sorted((r[0] or 0) for r in rows)
    again = sharding.shard_documents(docs.repartition(7), shards=5).collect()
    place = lambda out: sorted((r.doc_id or 0, r.shard, r.slot) for r in out)
    assert place(again) == place(sharded)
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_texts_are_sharded_with_their_documents(spark, tables_dir, monkeypatch):
    given = []
    shard = sharding.shard_documents
    monkeypatch.setattr(sharding, "shard_documents", lambda documents: given.append(documents) or shard(documents))
    arrived = queries.document_shards(spark, tables_dir).select("doc_id", "text_crc32").collect()
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    assert given[0].columns == documents.columns
    assert sorted(arrived) == sorted((r.doc_id, zlib.crc32((r.text or "").encode())) for r in documents.collect())


def test_archives_round_trip(spark):
    # Made-up pages, among them one that looks like an archive record.
    fake = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    html = ["<p>é</p>", None, "", "<p>é</p>", fake, "\r\n\r\n", "x" * 300_000, "<p>é</p>", fake]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}\r\nX: y", h, "z") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, value string")
    for least in (0, 10):
        location = tempfile.mkdtemp(prefix="archives-") + "/out"
        web_archives.write_archives(pages, location, least)
        got = web_archives.resolve_revisits(web_archives.read_archives(spark, location)).collect()
        payloads = [(h or "").encode() for h in html]
        last = {p: i for i, p in enumerate(payloads)}
        expected = []
        for i, p in enumerate(payloads):
            revisit = last[p] != i and len(p) >= least
            digest = base64.b32encode(hashlib.sha1(p).digest()).decode()
            expected.append((i, "revisit" if revisit else "response", len(p), digest, last[p] if revisit else None))
        assert sorted(map(tuple, got)) == expected


def test_vector_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_PER_PART", 300)
    monkeypatch.setattr(vector_search, "QUERIES_PER_PART", 10)
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", 50)
    monkeypatch.setattr(vector_search, "FEW", 0.1)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 16))
    vectors = [(i, [float(x) for x in centres[i % 6] * 0.3 + rng.normal(size=16) * 0.1]) for i in range(900)]
    vectors += [(900 + i, vectors[0][1]) for i in range(40)]  # ties
    odd = [(2000, None), (2020, [None] * 16), (2040, [float("nan")] * 16), (2060, [float("inf")] + [0.0] * 15)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = {tuple(r) for r in vector_search.top_scores(table, table.where("vec_id % 20 = 0"), 7).collect()}
    ids = np.array([i for i, _ in vectors])
    whole = np.floor(64 * np.array([v for _, v in vectors], dtype=np.float32).astype(float)).astype(int)
    expected = set()
    for i, query in zip(ids, whole):
        if i % 20 == 0:
            scores = whole @ query
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:7]
            expected |= {(int(i), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    assert got == expected


def best_of_all(ids, vectors, query_id, query, top):
    scores = vectors @ query
    return [(int(ids[i]), int(scores[i])) for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:top]


def test_documents_without_ids_are_spread(spark):
    rows = [(None, f"text {i} with six words here", "s", "x", "y") for i in range(3000)] + [(1, "a b", "t", "x", "y")] * 3
    documents = spark.createDataFrame(rows, SCHEMA)
    taken = {r.source_size: r for r in mixing.mix_report(documents).groupBy("source_size", "target")
             .agg(F.sum("taken").alias("taken")).collect()}
    assert abs(taken[18000].taken - taken[18000].target) <= 12
    parts = sharding.shard_documents(documents, 4)
    slots = parts.select("shard", "slot").distinct().groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()
    assert sorted(r.n for r in slots) == [750, 751, 751, 751] and all(r.last == r.n - 1 for r in slots)
    half = parts.where("doc_id IS NULL").withColumn("first", F.regexp_extract("text", r"(\d+)", 1).cast("int") < 1500)
    assert all(250 < r["count"] < 500 for r in half.where("first").groupBy("shard").count().collect())


def test_blocks_that_cannot_help_are_skipped(monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", 100)
    rng = np.random.default_rng(9)
    vectors = np.repeat(np.eye(8, dtype=np.int64) * 60, 100, axis=0) + rng.integers(-5, 5, (800, 8))
    ids = np.arange(800)
    visited = []
    look = vector_search.Block.possible_members
    monkeypatch.setattr(vector_search.Block, "possible_members",
                        lambda block, asking, *rest: visited.extend(asking) or look(block, asking, *rest))
    asked = ids[::9]
    rows, found, scores = vector_search.ImpactIndex(ids, vectors).search(asked, vectors[asked], 5)
    assert len(visited) < 3 * len(asked)
    for row, query_id in enumerate(asked):
        actual = sorted(zip(found[rows == row].tolist(), scores[rows == row].tolist()), key=lambda r: (-r[1], r[0]))
        assert actual == best_of_all(ids, vectors, query_id, vectors[query_id], 5)


def test_last_segments_are_left_out_once_few_vectors_remain():
    rng = np.random.default_rng(10)
    vectors = rng.integers(-3, 3, (500, 8))
    vectors[7] = 100
    block = vector_search.Block(np.arange(500), vectors, np.arange(500))
    read = []

    class Counted(np.ndarray):
        def __rmatmul__(self, other):
            read.append(1)
            return other @ np.asarray(self)

    block.segments = [(segment.view(Counted), rest) for segment, rest in block.segments]
    query = np.full((1, 8), 9.0, np.float32)
    _, members, scores = block.possible_members(np.array([-1]), query, np.array([5000]), 5)
    assert members.tolist() == [7] and scores.tolist() == [7200] and len(read) < vector_search.SEGMENTS


def test_pipeline_keeps_clean_documents_once(spark, tables_dir):
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, tables_dir)
        assert kept.columns == documents.columns
    kept = {r.doc_id for r in kept.collect()}
    groups = near_duplicates.near_duplicate_groups(documents.where("text rlike '[a-zA-Z]'")).collect()
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, tables_dir).collect()}
    assert kept == {r.doc_id for r in groups if r.doc_id == r.component_id} - leaks
    out = corpus_pipeline.run(spark, tables_dir)
    assert out.columns == [*documents.columns, "shard", "slot"]
    assert {r.doc_id for r in out.select("doc_id").distinct().collect()} <= kept
