"""Language identification with rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order.  A text's own
list is compared with each profile by out-of-place distance: every n-gram adds
the difference between its two ranks, or ``PROFILE_SIZE`` when the profile
lacks it.  The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.stored import stored
from shelfline.sources.shipping import ship_package

UNDETERMINED = "und"
PROFILE_SIZE = 400
LONGEST_GRAM = 3
# About how many documents per language profiles are learned from.
TRAINING_DOCUMENTS = 1000
# Texts that are no nearer than this to any profile are in none of the languages.  Texts in a known
# language reach 0.4 and more, a few words 0.25; those in another script 0.
LEAST_SCORE = 0.15
# A document is drawn if its hash lies in the first of so many parts.
DRAWS = 1 << 40
# Characters whose n-grams are counted at a time, to bound memory on very long texts.
CHARACTERS_PER_STEP = 1 << 20
SPACE = 32


@dataclass(frozen=True)
class Profiles:
    """Ranks of the profiled n-grams: ``ranks[i, j]`` is the rank of ``grams[i]`` in ``languages[j]``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter; built once per worker."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def spaced_words(text: str) -> np.ndarray:
    """Code points of a text's lower-cased runs of letters, with one space before each and one after a run that ends the text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = letters()[codes]
    kept = letter.copy()
    kept[:-1] |= letter[1:]  # the last character before a run
    kept[-1] |= letter[-2]
    return np.where(letter, codes, SPACE)[kept].astype(np.uint64)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text's lower-cased words, as numbers in rising order, and their counts.

    A number holds up to three code points of 21 bits.  Words are runs of
    letters with one space between them, so n-grams also tell where words
    begin and end.
    """
    codes = spaced_words(text) if text else np.empty(0, np.uint64)
    if not len(codes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    parts = []
    for start in range(0, len(codes), CHARACTERS_PER_STEP):
        step = codes[start:start + CHARACTERS_PER_STEP + LONGEST_GRAM - 1]
        grams = []
        for n in range(1, LONGEST_GRAM + 1):
            ends = max(0, min(len(step) - n + 1, CHARACTERS_PER_STEP))
            gram = step[:ends].copy()
            for k in range(1, n):
                gram = (gram << np.uint64(21)) | step[k:k + ends]
            grams.append(gram[gram != SPACE])
        parts.append(np.unique(np.concatenate(grams), return_counts=True))
    if len(parts) == 1:
        return parts[0]
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by their number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def identify(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language of a text and how near its profile is: 1 for equal order, 0 for nothing shared.

    A text without letters, or a null one, is undetermined with score 0.  On
    equal distances the language that comes first in the alphabet wins.
    """
    own = most_frequent(*gram_counts(text))
    if not len(own) or not profiles.languages:
        return UNDETERMINED, 0.0
    at = np.searchsorted(profiles.grams, own)
    at[at == len(profiles.grams)] = 0
    known = profiles.grams[at] == own
    apart = np.abs(profiles.ranks[at] - np.arange(len(own))[:, None])
    apart[~known] = PROFILE_SIZE
    distance = np.minimum(apart, PROFILE_SIZE).sum(axis=0)
    best = int(np.argmin(distance))
    return profiles.languages[best], 1.0 - float(distance[best]) / (PROFILE_SIZE * len(own))


def learn_profiles(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Profiles:
    """Profiles of every language in ``labelled`` (doc_id, text, lang).

    About ``training_documents`` documents per language are used, chosen by a
    hash of doc_id and text; a language with fewer uses all.  Rows that are
    equal in both teach once.  Rows whose text or lang is null teach nothing.
    Only the profiles reach the driver: ``PROFILE_SIZE`` n-grams per language.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL") \
        .select("lang", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(DRAWS)).alias("draw"))
    sizes = stored(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("documents")), "language-sizes")
    sample = usable.join(sizes, "lang").where(F.col("draw") * F.col("documents") / DRAWS < training_documents) \
        .groupBy("lang", "draw").agg(F.min("text").alias("text")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, counts = gram_counts(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"])

    totals = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1).where(F.col("rank") < PROFILE_SIZE)
    rows = ranked.select("lang", "gram", "rank").collect()
    languages = sorted({r["lang"] for r in rows})
    grams = np.array(sorted({r["gram"] for r in rows}), dtype=np.uint64)
    ranks = np.full((len(grams), len(languages)), 2 * PROFILE_SIZE, dtype=np.int64)
    for r in rows:
        ranks[np.searchsorted(grams, np.uint64(r["gram"])), languages.index(r["lang"])] = r["rank"]
    return Profiles(languages, grams, ranks)


def predict_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text alone."""
    ship_package(documents.sparkSession)
    slim = documents.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(t.as_py(), profiles) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(documents: DataFrame, profiles: Profiles, least_score: float = LEAST_SCORE) -> DataFrame:
    """``documents`` in one of the profiled languages: those whose nearest profile scores at least ``least_score``.

    A null text, or one without a letter, has no language.  Without any
    profile, as for documents that carry no labels, every text with a letter stays.
    """
    ship_package(documents.sparkSession)
    text_at = documents.columns.index("text")

    def stays(text: str | None) -> bool:
        if not profiles.languages:
            return bool(text) and len(spaced_words(text)) > 0
        language, score = identify(text, profiles)
        return language != UNDETERMINED and score >= least_score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([stays(t.as_py()) for t in batch.column(text_at)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
