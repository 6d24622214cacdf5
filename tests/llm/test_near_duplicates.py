"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from shelfline.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_bucket_links_connect_what_brute_force_connects():
    rng = random.Random(3)
    for radius in (0, 1, 2, 3, 5):
        values = {rng.getrandbits(64) for _ in range(5)}
        for _ in range(60):
            value = rng.choice(sorted(values))
            for _ in range(rng.randint(1, 5)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
        near = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= radius]
        links = nd.bucket_links(np.array(sorted(values), dtype=np.uint64), radius)
        assert components(values, links) == components(values, near)


def test_every_close_pair_agrees_on_a_mask():
    rng = random.Random(4)
    for radius in (1, 3, 4):
        masks = nd.block_masks(radius)
        for _ in range(300):
            bits = rng.sample(range(64), radius)
            assert any(all(not m >> b & 1 for b in bits) for m in masks)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BUCKET_ROWS", 4)  # so that buckets are dealt into chunks
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "ONE", "one two", "É x y z", "\x1c a"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(40, 300))]
        for _ in range(6):
            texts.append(" ".join(base))
            base[rng.randrange(len(base))] = rng.choice(words)
    rows = [(i, t, "a column of another meaning") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in nd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    near = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in got.items()} == components(prints, near)


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "same words in here", "x"), (2, "same words in here", "y"), (2, "quite another text now", "y"),
            (2, "same words in here", "y"), (None, "same words in here", "z"), (7, "a third text of its own", "w"),
            (None, "nobody named this one", "v"), (None, "nobody named this one", "v")]
    kept = nd.keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "nobody named this one"), (2, "quite another text now"), (2, "same words in here"), (7, "a third text of its own")]
    assert nd.keep_one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0
