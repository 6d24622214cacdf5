"""Prepare a training corpus: from raw documents to shuffled shards of a weighted mix.

Each stage takes (spark, documents, tables_dir) and works on all documents that
the stage before it kept.  All stages but the last return the columns of
``documents``; the last adds each row's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import decontamination, languages, mixing, near_duplicates, sharding
from shelfline.llm.stored import stored
from shelfline.sources.tables import read_table


def identify_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or without a letter."""
    return languages.keep_identified(documents, languages.learn_profiles(documents))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.keep_one_per_group(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(documents, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by source weight, some of them twice, in training order."""
    return mixing.mix_documents(documents)


def shuffle_into_shards(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle all rows uniformly into shards of equal row counts."""
    return sharding.shard_documents(documents)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written out before the next one reads it."""
    documents = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        documents = stored(stage(spark, documents, tables_dir), f"corpus-stage-{number}")
    return documents
