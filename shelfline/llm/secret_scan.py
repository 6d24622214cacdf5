"""Find credentials in texts: known forms, and strings that look random.

Three known forms are matched by pattern.  Beyond them, every long run of
identifier characters is judged by two first-order Markov models of its
characters, one of random strings and one of ordinary identifiers.  The run is
reported when the random model explains it better by a wide margin (log
likelihood ratio).  Both models are trained on the corpus: the values that the
known forms match are labelled random, other identifiers ordinary.  Values of
known forms are rare, so up to a bound all of them are used, wherever they are.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.stored import stored

# Known forms; a match counts if its value has at least so many characters.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARACTERS = 8
# 16 characters or more in all.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
KNOWN_KINDS = KINDS[:3]

IDENTIFIER = r"[A-Za-z0-9+/_=-]{8,}"
LONG_IDENTIFIER = r"[A-Za-z0-9+/_=-]{16,}"
# A run is reported when it is e**14 (about a million) times likelier under the random model.
MIN_LOG_RATIO = 14.0
# About how many documents each model is trained on, chosen by a hash: of those with a known form, and of all.
TRAINING_DOCUMENTS = 4000
# Cells of the hash that documents are chosen by.
DRAWS = 1 << 16
# Numbers whose running totals are taken in one portion.
PORTION = 64
SPAN = "struct<start:int,place:int,end:int,kind:string,value:string>"
# Characters of identifiers are ASCII codes below 128.
CODES = 128


def _pair_code(text: Column, at: Column) -> Column:
    """Number of the pair of characters that starts at position ``at`` (from 1)."""
    return F.ascii(F.substr(text, at, F.lit(1))) * CODES + F.ascii(F.substr(text, at + 1, F.lit(1)))


def _all_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def train_models(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> list[float]:
    """Log ratio of the two models for each pair of characters, by ``first * CODES + second``.

    Every pair is counted once more than seen, so unseen pairs stay possible.
    Only if no document at all holds a labelled random string, all ratios are
    0 and nothing beyond the known forms is ever reported.
    """
    known = f"{ASSIGNMENT}|(?-i:{ACCESS_KEY}|{HEX_STRING})"
    values = F.filter(F.concat(F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(2)),
                               _all_matches(F.col("text"), ACCESS_KEY), _all_matches(F.col("text"), HEX_STRING)),
                      lambda v: F.length(v) >= ASSIGNED_CHARACTERS)
    ordinary = _all_matches(F.regexp_replace("text", F.lit(known), F.lit(" ")), IDENTIFIER)
    # The text takes part in the draw, so that documents without a doc_id are drawn one by one.
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(DRAWS)).cast("int").alias("draw")
    texts = documents.where("text IS NOT NULL").select("text", draw)

    def drawn(table: DataFrame) -> DataFrame:
        """The documents in the first cells that together hold ``training_documents``, or all if there are fewer."""
        last, held = DRAWS, 0
        for cell, count in sorted((r["draw"], r["count"]) for r in table.groupBy("draw").count().collect()):
            held += count
            if held >= training_documents:
                last = cell
                break
        return table.where(F.col("draw") <= last)

    examples = stored(texts.select("draw", F.explode(F.array(values)).alias("strings")).where(F.size("strings") > 0),
                      "secret-examples")
    labelled = drawn(examples).select(F.lit(True).alias("random"), F.explode("strings").alias("string")).unionAll(
        drawn(texts).select(F.lit(False).alias("random"), F.explode(ordinary).alias("string")))
    pairs = labelled.select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("string") - 1), lambda at: _pair_code(F.col("string"), at))).alias("pair"))
    seen = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    if not any(random for random, _ in seen):
        return [0.0] * (CODES * CODES)
    ratios = []
    for first in range(CODES):
        row = range(first * CODES, (first + 1) * CODES)
        odds = [[seen.get((random, pair), 0) + 1 for pair in row] for random in (True, False)]
        scale = math.log(sum(odds[1]) / sum(odds[0]))
        ratios += [round(math.log(r / o) + scale, 4) for r, o in zip(*odds)]
    return ratios


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once; in a lambda it would be computed for every element."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of whole numbers from 0 on, for a ``combine`` such as + or the greater of two.

    Spark copies an array whenever it grows, so totals are taken within
    portions, then over the portions: time stays nearly in proportion to the length.
    """
    # The first number of each list is where it starts from.
    zero = F.array(F.lit(0))

    def extend(done: Column, value: Column) -> Column:
        return F.array_append(done, combine(F.element_at(done, -1), value))

    def cut(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(PORTION))
        return F.transform(starts, lambda at: F.aggregate(F.slice(numbers, at, F.lit(PORTION)), zero, extend))

    def join(parts: Column) -> Column:
        bases = F.aggregate(parts, zero, lambda done, part: extend(done, F.element_at(part, -1)))
        return F.flatten(F.zip_with(parts, F.slice(bases, F.lit(1), F.size(parts)), lambda part, base: F.transform(
            F.slice(part, F.lit(2), F.size(part)), lambda value: combine(base, value))))

    return _once(_once(values, cut), join)


def _spans(text: Column, matches: Column, pattern: str, kind: str) -> Column:
    """Where the matches lie: the text between them, cut at the same pattern, gives the distances."""
    place = KINDS.index(kind)
    steps = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"))
    ends = _running(F.transform(steps, lambda s: F.length(s["gap"]) + F.length(s["match"])), lambda a, b: a + b)
    found = F.transform(F.arrays_zip(matches.alias("match"), ends.alias("end")), lambda s: F.struct(
        (s["end"] - F.length(s["match"])).alias("start"), F.lit(place).alias("place"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["match"].alias("value")))
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _without_overlaps(spans: Column) -> Column:
    """``spans`` in order, without the random strings that overlap a known form."""
    is_known = lambda s: s["place"] < len(KNOWN_KINDS)

    def chosen(ordered: Column) -> Column:
        reach = _running(F.transform(ordered, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), F.greatest)
        following = F.slice(ordered, F.lit(2), F.size(ordered))
        kept = F.filter(
            F.arrays_zip(ordered.alias("span"), reach.alias("reach"), following.alias("next")),
            lambda s: is_known(s["span"]) | ((s["reach"] <= s["span"]["start"]) & ~F.coalesce(
                is_known(s["next"]) & (s["next"]["start"] < s["span"]["end"]), F.lit(False))))
        return F.transform(kept, lambda s: s["span"])

    return F.when(F.exists(spans, lambda s: ~is_known(s)), _once(F.array_sort(spans), chosen)) \
        .otherwise(F.array_sort(spans))


def find_secrets(documents: DataFrame, log_ratios: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """(doc_id, spans) of every row; a null text counts as empty.

    ``spans`` is ordered by start, then kind (assign, access, hex, random),
    and each has ``start``, ``end`` (exclusive), ``kind`` and ``value``.
    Offsets count characters.  Matches of one kind never overlap; a random
    string is left out where it overlaps a known form.
    """
    text = F.col("text")
    matched = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", _all_matches(text, ASSIGNMENT).alias("assign"), _all_matches(text, ACCESS_KEY).alias("access"),
        _all_matches(text, HEX_STRING).alias("hex"), _all_matches(text, LONG_IDENTIFIER).alias("random"))
    ratios = F.from_json(F.lit(json.dumps(log_ratios)), "array<double>")

    def log_ratio(string: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0),
                           lambda total, at: total + ratios[_pair_code(string, at)])

    assigned = F.filter(_spans(text, F.col("assign"), ASSIGNMENT, "assign"),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= ASSIGNED_CHARACTERS)
    known = F.concat(assigned, _spans(text, F.col("access"), ACCESS_KEY, "access"),
                     _spans(text, F.col("hex"), HEX_STRING, "hex"))
    likely = F.exists("random", lambda string: log_ratio(string) >= min_log_ratio)
    random = F.when(likely, _spans(text, F.col("random"), LONG_IDENTIFIER, "random")) \
        .otherwise(F.slice(known, 1, 0))
    added = F.filter(random, lambda r: log_ratio(r["value"]) >= min_log_ratio)
    return matched.select("doc_id", F.concat(known, added).alias("spans")) \
        .select("doc_id", _without_overlaps(F.col("spans")).alias("spans"))


def secret_report(documents: DataFrame, log_ratios: list[float]) -> DataFrame:
    """Per row of ``documents``, counts of the known forms, a digest of their places, and all places.

    ``spans`` lists ``kind:start:end`` separated by commas; ``base_sha256`` is
    the SHA-256 of that list for the known forms alone.
    """
    places = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"].isin(*KNOWN_KINDS))
    return find_secrets(documents, log_ratios).select(
        "doc_id", *map(count, KNOWN_KINDS), F.sha2(places(known), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))
