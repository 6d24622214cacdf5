"""Ready-made runs of the corpus operators over whole tables.

Each function takes (spark, tables_dir) and reads the Parquet datasets
``documents``, ``embeddings``, ``pages`` and ``benchmark`` that it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm import (
    byte_pairs, centroids, decontamination, languages, licences, middle_filling, mixing, near_duplicates, secret_scan,
    sharding, token_counts, vector_search, web_archives,
)
from shelfline.sources.storage import fresh_location
from shelfline.sources.tables import read_table

# Every fourth document, by a checksum of its id, is kept out of training to measure the language profiles.
FOLDS = 4
HELD_OUT_FOLD = 2
# Every so many vectors, one is a query.
QUERY_STEP = 20
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def held_out(doc_id="doc_id"):
    """Whether a document is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from profiles learned on those not held out."""
    documents = read_table(spark, tables_dir, "documents")
    profiles = languages.learn_profiles(documents.where(~held_out()))
    return languages.predict_languages(documents, profiles) \
        .select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    rank_path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_counts.count_section_tokens(read_table(spark, tables_dir, "documents"), rank_path)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.top_scores(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the training mix takes of every document, in training order."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.benchmark_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    # Size and checksum are taken of the texts that arrive in the shards.
    return sharding.shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to new web archives, without repeated payloads, and describe what they hold."""
    location = fresh_location(spark, "web-archives")
    web_archives.write_archives(read_table(spark, tables_dir, "pages"), location)
    return web_archives.resolve_revisits(web_archives.read_archives(spark, location)) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of credentials in every document."""
    documents = read_table(spark, tables_dir, "documents")
    return secret_scan.secret_report(documents, secret_scan.train_models(documents))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.find_licences(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every text's token ids and of the text they decode to; TOKENIZER_DIR names the tokenizer's folder."""
    documents = read_table(spark, tables_dir, "documents")
    codec = byte_pairs.compile_codec(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, codec), codec)
    return decoded.select("doc_id", (F.octet_length("ids") / byte_pairs.BYTES_PER_ID).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document reordered for filling in its middle, and of the text rebuilt from that."""
    made = middle_filling.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(middle_filling.restored_text(), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with the squared distances summed per cluster and over all."""
    found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    per_cluster = found.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per centroid: small enough for one window over all, and for a broadcast.
    described = per_cluster.join(found.centroids, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return found.vectors.join(F.broadcast(described), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
