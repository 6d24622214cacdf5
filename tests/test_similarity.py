"""Near-duplicate titles and clusters against a brute-force pass over all title pairs."""

from __future__ import annotations

import itertools
import re

from shelfline.plans import reports
from tests.compare import assert_same_rows, rows_of_spark

_WS = re.compile(r"\s+")


def words(title: str) -> frozenset:
    return frozenset(w for w in _WS.split(title.lower()) if w)


def brute_pairs(titles):
    sets = {t: words(t) for t in set(titles) if t is not None and words(t)}
    out = []
    for a, b in itertools.combinations(sorted(sets), 2):
        i = len(sets[a] & sets[b])
        u = len(sets[a] | sets[b])
        if 5 * i >= 4 * u:
            out.append((a, b, i / u))
    return out


def test_near_duplicate_titles_match_brute_force(spark, tables_dir):
    clean = reports.clean_catalog(spark, tables_dir).select("title").collect()
    expected = brute_pairs([r.title for r in clean])
    actual = rows_of_spark(reports.near_duplicate_titles(spark, tables_dir))
    assert_same_rows(actual, [tuple(e) for e in expected])


def test_title_clusters_match_brute_force(spark, tables_dir):
    clean = reports.clean_catalog(spark, tables_dir).select("title").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    titles = {r.title for r in clean if r.title is not None and words(r.title)}
    for t in titles:
        find(t)
    for a, b, _ in brute_pairs(list(titles)):
        parent[find(a)] = find(b)
    groups = {}
    for t in titles:
        groups.setdefault(find(t), []).append(t)
    expected = [(t, min(g), len(g)) for g in groups.values() if len(g) > 1 for t in g]
    actual = rows_of_spark(reports.title_clusters(spark, tables_dir))
    assert_same_rows(actual, expected)


def test_similarity_on_made_up_titles(spark):
    # Titles made up for the test: case and spacing variants, a chain, a near miss.
    titles = ["Red Cotton Shirt", "red  cotton shirt", "RED COTTON SHIRT XL", "Red Cotton Shirt XL Blue",
              "a b c d e", "a b c d f", "\t", "", None, "solo"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    from shelfline.operators import similarity
    got = rows_of_spark(similarity.near_duplicate_titles(df))
    assert_same_rows(got, [tuple(p) for p in brute_pairs(titles)])
    clusters = rows_of_spark(similarity.title_clusters(df))
    assert sorted(clusters) == sorted([
        ("Red Cotton Shirt", "Red Cotton Shirt", 2), ("red  cotton shirt", "Red Cotton Shirt", 2),
        ("RED COTTON SHIRT XL", "RED COTTON SHIRT XL", 2),
        ("Red Cotton Shirt XL Blue", "RED COTTON SHIRT XL", 2),
    ])


def test_minhash_pairs_are_exact_and_nearly_complete(spark, tables_dir):
    from shelfline.operators import similarity
    titles = reports.clean_catalog(spark, tables_dir, [])
    exact = set(rows_of_spark(similarity.near_duplicate_titles(titles)))
    found = rows_of_spark(similarity.near_duplicate_titles(titles, method="minhash"))
    assert len(found) == len(set(found))
    assert set(found) <= exact
    assert len(found) >= 0.95 * len(exact)


def test_components_compute_their_edges_once(spark):
    from shelfline.operators import similarity
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "src long, dst long").mapInPandas(count, "src long, dst long").distinct()
    assert sorted(rows_of_spark(similarity.connected_components(edges))) == [(1, 1), (2, 1), (3, 1), (5, 5), (6, 5)]
    assert seen.value == 3


def test_candidates_meet_without_their_words(spark):
    from shelfline.operators import similarity
    nodes = similarity.title_nodes(spark.createDataFrame([("a b c d e",), ("a b c d e f",), ("x y",)], "title string"))
    assert {len(row.set_id) for row in nodes.collect()} == {16}
    pairs = similarity.similar_sets(nodes).collect()
    assert [round(pair.jaccard, 6) for pair in pairs] == [0.833333] and pairs[0].set_a < pairs[0].set_b
