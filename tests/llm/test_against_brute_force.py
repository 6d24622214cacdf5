"""Corpus operators against plain versions that try everything, on small made-up texts; and on empty tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from shelfline.llm import languages, licences, mixing, queries, secret_scan, token_counts, vector_search, web_archives

SCHEMA = "doc_id long, text string, source string, lang string"


def documents(spark, texts, source=None, lang=None):
    return spark.createDataFrame([(i, t, source, lang) for i, t in enumerate(texts)], SCHEMA)


def ranked_grams(texts):
    """The most frequent n-grams, ties by their code points as one number."""
    counts = Counter()
    for text in texts:
        words = re.findall(r"[^\W\d_]+", text.lower())
        spaced = "".join(f" {w}" for w in words) + (" " if words and text[-1].isalpha() else "")
        counts.update(g for n in (1, 2, 3) for g in (spaced[i:i + n] for i in range(len(spaced) - n + 1)) if g != " ")
    number = lambda g: sum(ord(c) << 21 * i for i, c in enumerate(reversed(g)))
    return sorted(counts, key=lambda g: (-counts[g], number(g)))[:languages.PROFILE_SIZE]


def test_nearest_profile_is_the_one_with_the_least_distance(spark):
    taught = {"de": ["Der Hund und die Katze schlafen über dem alten Ofen.", "Wir gehen heute nicht in die Schule"],
              "en": ["The dog and the cat sleep above the old stove.", "We are not going to school today"],
              "fr": ["Le chien et le chat dorment sur le vieux poêle.", "Nous n'allons pas à l'école aujourd'hui"]}
    labelled = spark.createDataFrame([(i, t, None, lang) for i, (lang, t) in enumerate(
        (lang, t) for lang, texts in taught.items() for t in texts)], SCHEMA)
    profiles = {lang: {g: rank for rank, g in enumerate(ranked_grams(texts))} for lang, texts in taught.items()}
    draw = random.Random(1)
    words = " ".join(t for texts in taught.values() for t in texts).split() + ["xyz", "42", "日本", "-"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 12))) for _ in range(200)]
    expected = {}
    for i, text in enumerate(texts):
        own = ranked_grams([text])
        most = languages.PROFILE_SIZE
        distance = {lang: sum(min(most, abs(known[g] - at)) if g in known else most for at, g in enumerate(own))
                    for lang, known in profiles.items()}
        best = min(distance, key=lambda lang: (distance[lang], lang))
        expected[i] = (best, 1 - distance[best] / most / len(own)) if own else ("und", 0.0)
    found = languages.predict_languages(documents(spark, texts), languages.learn_profiles(labelled)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.lang_pred == expected[row.doc_id][0] and math.isclose(row.score, expected[row.doc_id][1], abs_tol=1e-9)


def test_documents_lie_where_the_demand_reaches_them(spark):
    """Positions against a search for the moment at which a source's demand reaches the document's middle."""
    draw = random.Random(2)
    docs = spark.createDataFrame([(i, "w " * draw.randint(0, 40), draw.choice(["a", "b", None]), None) for i in range(300)], SCHEMA)
    schedules = ((4.0, 1.0), (1.0, 1.0), (0.0, 3.0))
    places = {r.doc_id: r for r in docs.select("doc_id", "source", mixing._draw(mixing.document_key()).alias("place")).collect()}
    report = mixing.mix_report(docs, schedules).collect()
    sources = sorted({r.source for r in places.values()}, key=lambda s: (s is None, s or ""))
    for row in report:
        mine, size = places[row.doc_id], row["size"]
        same = [(places[r.doc_id].place, r["size"]) for r in report if places[r.doc_id].source == mine.source]
        before = sum(s for place, s in same if int(place) < int(mine.place))
        cell = sum(s for place, s in same if int(place) == int(mine.place))
        middle = before + mine.place % 1 * (cell - size) + size / 2
        first, last = schedules[sources.index(mine.source)]
        expected = []
        for turn in range(2):
            wanted = turn * row.source_size + middle
            demand = lambda t: row.target * (first * t + (last - first) * t * t / 2) / ((first + last) / 2)
            if wanted < demand(1.0):
                low, high = 0.0, 1.0
                for _ in range(60):
                    half = (low + high) / 2
                    low, high = (half, high) if demand(half) < wanted else (low, half)
                expected.append(low)
        assert len(row.positions) == len(expected)
        assert all(math.isclose(p, e, abs_tol=1e-6) for p, e in zip(row.positions, expected))


def test_random_strings_are_those_that_the_random_model_explains_better(spark):
    # Made-up values in assignments, made-up identifiers, and mixtures of both.
    draw = random.Random(3)
    value = lambda n: hashlib.sha256(str(draw.random()).encode()).hexdigest()[:n]
    parts = ["configuration", "manager", "Factory", "internal", "_document", "Builder", "value", "-"]
    identifier = lambda: "".join(draw.choices(parts, k=4))
    taught = [f"password={value(24)} {identifier()} {identifier()}" for _ in range(200)]
    counts = {True: Counter(), False: Counter()}
    for text in taught:
        secret, *ordinary = text.removeprefix("password=").split()
        for is_random, string in [(True, secret), *((False, s) for s in ordinary if len(s) >= 8)]:
            counts[is_random].update(zip(string, string[1:]))

    def log_ratio(string):
        total = 0.0
        for first, second in zip(string, string[1:]):
            chance = {k: (c[first, second] + 1) / (sum(n for (f, _), n in c.items() if f == first) + 128) for k, c in counts.items()}
            total += math.log(chance[True] / chance[False])
        return total

    texts = [" ".join(draw.choice([value(draw.randint(10, 30)), identifier(), identifier()[:9] + value(12)]) for _ in range(6))
             for _ in range(60)]
    found = secret_scan.find_secrets(documents(spark, texts), secret_scan.train_models(documents(spark, taught))).collect()
    reported = 0
    for row in found:
        expected = [(m.start(), m[0]) for m in re.finditer(r"[A-Za-z0-9+/_=-]{16,}", texts[row.doc_id])
                    if log_ratio(m[0]) >= secret_scan.MIN_LOG_RATIO]
        assert [(s.start, s.value) for s in row.spans] == expected
        reported += len(expected)
    assert 50 < reported < 300


def test_anchors_lose_no_line_like_a_template(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    start = draw.sample(words, 12)
    # Made-up templates that differ in a few words.
    templates = [("first", start), ("second", start[:9] + draw.sample(words, 3)), ("third", draw.sample(words, 12))]
    lines = []
    for _ in range(400):
        line = list(draw.choice(templates)[1])
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(line))
            line[at:at + 1] = draw.choice([[], [draw.choice(words)]])
        lines.append(" ".join(line))
    pairs = lambda line: set(zip(line, line[1:]))
    expected = {}
    for i, line in enumerate(lines):
        own = pairs(line.split())
        dice, name = max((2 * len(own & pairs(t)) / (len(own) + len(pairs(t))), name) for name, t in templates)
        if dice >= licences.MIN_DICE:
            expected[i] = (name, dice)
    found = licences.find_licences(documents(spark, lines), [(name, " ".join(t)) for name, t in templates]).collect()
    assert {r.doc_id: (r.licence, r.dice) for r in found} == expected and len(found) == len(expected) > 100


@pytest.mark.parametrize("operator", ["tokens", "vectors", "archives", "secrets", "licences"])
def test_empty_tables_give_no_rows(spark, tmp_path, operator):
    none = documents(spark, [])
    if operator == "tokens":
        ranks = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
        found = token_counts.count_section_tokens(none, ranks)
    elif operator == "vectors":
        vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
        found = vector_search.top_scores(vectors, vectors)
    elif operator == "archives":
        web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "archives"))
        found = web_archives.resolve_revisits(web_archives.read_archives(spark, str(tmp_path / "archives")))
    elif operator == "secrets":
        found = secret_scan.find_secrets(none, secret_scan.train_models(none))
    else:
        found = licences.find_licences(none)
    assert found.collect() == []
