"""The corpus operations applied to a folder of tables, one function for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import (decontamination, embedding_dedup, extraction, line_dedup, mixing, quality, resampling, sharding,
                         simhash, toxicity)
from tessera.session import read_table, written


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines found in 10 or more: line counts and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(read_table(spark, folder, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("size") * F.col("copies")).alias("taken"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document when 16 shards get equal bytes.

    ``law`` names what holds for the shards. ``grown_shard``, the place among 17 shards, is
    null: equal bytes need new boundaries when a shard is added.
    """
    placed = sharding.shard_by_bytes(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near-duplicates."""
    prints = written(simhash.add_fingerprints(read_table(spark, folder, "documents").select("doc_id", "text")), "fingerprints")
    return simhash.near_duplicates(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model that never saw the labels of a quarter of the ids."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents, a row for each document and passage."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length in code points."""
    pages = extraction.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each vector to others of its label at a cosine of 0.98 or more, and its group."""
    return embedding_dedup.link_vectors(read_table(spark, folder, "embeddings"), min_cosine=0.98)


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each document for text like the benchmark's, and the rank of those drawn."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by a model that never saw the labels of a quarter of the ids."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = quality.train_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
