"""Near-duplicate product titles by word-set Jaccard similarity, and their clusters.

Candidate pairs come from prefix filtering, which is exact: order all words
by how many distinct word sets hold them (rarest first); two sets with
Jaccard similarity at least t must share two words among the first
``s - ceil(t * s) + 2`` words of each (s being the set's size), and their
sizes must lie within a factor t of each other.  A set of one word is similar
to no other set.  Candidates are joined on (pair of prefix words, size), so
only sets sharing two rare words and of compatible sizes are ever compared,
and no group is paired off wholesale.  The join carries hashes in place of words
and keeps every pair that may be similar; those few are then compared word by
word.  Titles with identical word sets are handled once as one node.

The threshold is a fraction ``num / den`` and every test on it uses integer
arithmetic, so no pair is lost to rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import word_set
from shelfline.sources.storage import shared_dir

# Jaccard similarity threshold 0.8, as a fraction.
THRESHOLD = (4, 5)


def title_nodes(titles: DataFrame) -> DataFrame:
    """Distinct non-blank titles with their word set and the id of that word set."""
    t = titles.select("title").where(F.col("title").isNotNull()).distinct()
    ws = t.select("title", F.array_sort(word_set("title")).alias("words")).where(F.size("words") > 0)
    return ws.withColumn("set_id", F.unhex(F.substring(F.sha2(F.to_json("words"), 256), 1, 32)))


def similar_sets(nodes: DataFrame, threshold: tuple[int, int] = THRESHOLD) -> DataFrame:
    """Pairs of distinct word sets (set_a < set_b) with Jaccard >= threshold, and the value.

    The threshold must be above one half: only then do two similar sets of two
    or more words share at least two.
    """
    num, den = threshold
    if 2 * num <= den:
        raise ValueError("the similarity threshold must be above one half")
    sets = nodes.select("set_id", "words").dropDuplicates(["set_id"])
    tokens = sets.select("set_id", F.explode("words").alias("word"))
    freq = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ordered = tokens.join(freq, ["word"], "inner").groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("df", "word"))).alias("order"))
    hashed = ordered.select("set_id", F.size("order").alias("n"), F.transform("order", lambda x: F.xxhash64(x["word"])).alias("hashes")) \
        .where(F.col("n") > 1)
    # Prefix length: n - ceil(num * n / den) + 2.
    least = F.floor((F.col("n") * num + (den - 1)) / den).cast("int")
    keep = F.least("n", F.col("n") - least + 2)
    word_pairs = F.flatten(F.transform(F.sequence(F.lit(1), F.size("prefix") - 1), lambda i: F.transform(
        F.slice("prefix", i + 1, F.size("prefix")), lambda w: F.xxhash64(F.col("prefix")[i - 1], w))))
    prefixes = hashed.withColumn("prefix", F.slice("hashes", F.lit(1), keep)) \
        .select("set_id", "n", F.array_distinct("hashes").alias("hashes"), F.explode(word_pairs).alias("pair"))
    # A set of size n can pair with sizes from ceil(num*n/den) up to n, and with larger
    # sets that list its own size.  The join key is (word pair, size), so sets of
    # incompatible sizes never meet, even under very common words.
    larger = prefixes.select(F.col("set_id").alias("x"), F.col("hashes").alias("hx"), F.col("n").alias("nx"), "pair",
                             F.explode(F.sequence(least, "n")).alias("n"))
    smaller = prefixes.select(F.col("set_id").alias("y"), F.col("hashes").alias("hy"), "pair", "n")
    # Words of one set that share a hash count as shared, so no similar pair is lost here.
    shared = F.size(F.array_intersect("hx", "hy")) + F.col("n") - F.size("hy")
    near = larger.join(smaller, ["pair", "n"]).where((F.col("nx") > F.col("n")) | (F.col("x") < F.col("y"))) \
        .where(shared * den >= (F.col("nx") + F.col("n") - shared) * num) \
        .select(F.least("x", "y").alias("set_a"), F.greatest("x", "y").alias("set_b")).distinct()
    cand = near.join(sets.select(F.col("set_id").alias("set_a"), F.col("words").alias("wa")), "set_a") \
        .join(sets.select(F.col("set_id").alias("set_b"), F.col("words").alias("wb")), "set_b")
    return _verified(cand, threshold)


def _verified(cand: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """Keep candidate set pairs whose exact Jaccard similarity reaches the threshold."""
    num, den = threshold
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size("wa") + F.size("wb") - inter
    scored = cand.select("set_a", "set_b", inter.alias("i"), union.alias("u"))
    return scored.where(F.col("i") * den >= F.col("u") * num) \
        .select("set_a", "set_b", (F.col("i") / F.col("u")).alias("jaccard")).dropDuplicates(["set_a", "set_b"])


def similar_sets_minhash(nodes: DataFrame, threshold: tuple[int, int] = THRESHOLD,
                         bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs of word sets found by MinHash locality-sensitive hashing, verified exactly.

    Each set gets ``bands * rows`` min-hashes (seeded 64-bit hashes of its
    words, all computed by built-in functions); two sets become candidates
    when all ``rows`` values of some band agree.  A pair with similarity s is
    found with probability ``1 - (1 - s**rows)**bands``: about 99.96% at 0.8
    with the defaults.  Every candidate is checked against the exact
    similarity, so no pair below the threshold is returned.  Buckets hold sets
    whose hashes agree on a whole band, so a common word alone never builds a
    large bucket.
    """
    sets = nodes.select("set_id", "words").dropDuplicates(["set_id"])
    seeds = F.sequence(F.lit(0), F.lit(bands * rows - 1))
    signature = F.transform(seeds, lambda i: F.array_min(F.transform("words", lambda w: F.xxhash64(w, i))))
    signed = sets.select("set_id", "words", signature.alias("sig"))
    banded = signed.select(
        "set_id", "words",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    a = banded.select(F.col("set_id").alias("set_a"), F.col("words").alias("wa"), "band", "bucket")
    b = banded.select(F.col("set_id").alias("set_b"), F.col("words").alias("wb"), "band", "bucket")
    cand = a.join(b, ["band", "bucket"], "inner").where(F.col("set_a") < F.col("set_b"))
    return _verified(cand, threshold)


def near_duplicate_titles(titles: DataFrame, threshold: tuple[int, int] = THRESHOLD,
                          method: str = "exact") -> DataFrame:
    """Pairs of distinct titles (title_a < title_b) whose word sets have Jaccard >= threshold.

    ``method="exact"`` (prefix filtering) finds every pair; ``method="minhash"``
    uses :func:`similar_sets_minhash`, which may miss a small share of pairs
    but keeps candidate buckets small however skewed the vocabulary is.
    The title nodes feed several joins, so they are checkpointed once to the
    session's shared checkpoint folder instead of being recomputed per join.
    """
    shared_dir(titles.sparkSession)
    all_nodes = title_nodes(titles).checkpoint()
    nodes = all_nodes.select("title", "set_id")
    find = similar_sets_minhash if method == "minhash" else similar_sets
    pairs = find(all_nodes, threshold)
    x, y = nodes.alias("x"), nodes.alias("y")
    across = pairs.join(x, F.col("set_a") == F.col("x.set_id")).join(y, F.col("set_b") == F.col("y.set_id")) \
        .select(F.least("x.title", "y.title").alias("title_a"),
                F.greatest("x.title", "y.title").alias("title_b"), "jaccard")
    same = x.join(y, (F.col("x.set_id") == F.col("y.set_id")) & (F.col("x.title") < F.col("y.title"))) \
        .select(F.col("x.title").alias("title_a"), F.col("y.title").alias("title_b"),
                F.lit(1.0).alias("jaccard"))
    return across.unionByName(same)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component, for every node on an edge.

    Min-label propagation with pointer jumping; each round is checkpointed to
    the session's shared checkpoint folder, so lineage stays short and a lost
    executor only costs the current round.  Rounds continue until no label
    changes; the loop runs on the driver but moves no data through it.
    """
    shared_dir(edges.sparkSession)
    # Both directions come from one pass, so that the edges are computed once.
    directions = [F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in (("src", "dst"), ("dst", "src"))]
    both = edges.select(F.inline(F.array(*directions))).checkpoint()
    labels = both.groupBy("v").agg(F.least(F.col("v"), F.min("u")).alias("label")) \
        .withColumnRenamed("v", "node").checkpoint()
    while True:
        spread = both.join(labels.withColumnRenamed("node", "u"), "u") \
            .groupBy("v").agg(F.min("label").alias("nbr"))
        step = labels.join(spread.withColumnRenamed("v", "node"), "node", "left") \
            .select("node", F.least("label", F.coalesce("nbr", "label")).alias("label"))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parent, "label", "left") \
            .select("node", F.least("label", F.coalesce("grand", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def title_clusters(titles: DataFrame, threshold: tuple[int, int] = THRESHOLD) -> DataFrame:
    """Titles in connected components of two or more near-duplicate titles.

    ``cluster_id`` is the component's smallest title, ``cluster_size`` its
    number of titles.
    """
    shared_dir(titles.sparkSession)
    all_nodes = title_nodes(titles).checkpoint()
    nodes = all_nodes.select("title", "set_id")
    pairs = similar_sets(all_nodes, threshold)
    comp = connected_components(pairs.select(F.col("set_a").alias("src"), F.col("set_b").alias("dst")))
    member = nodes.join(comp.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select("title", F.coalesce("label", "set_id").alias("component"))
    sizes = member.groupBy("component").agg(F.min("title").alias("cluster_id"),
                                            F.count(F.lit(1)).alias("cluster_size"))
    return member.join(sizes.where(F.col("cluster_size") >= 2), "component", "inner") \
        .select("title", "cluster_id", "cluster_size")
