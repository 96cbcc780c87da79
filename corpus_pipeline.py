"""A training corpus from raw documents: filtered, de-duplicated, decontaminated, mixed, sharded.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables. All but the last return documents with unchanged columns, whatever their names; the
last adds ``size``, ``shard`` and ``slot``, or replaces columns so named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import decontamination, mixing, sharding, simhash, toxicity
from tessera.session import read_table, written

# Documents at or above this toxicity go.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that a model fitted on the labelled ones finds toxic."""
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("score") < TOXIC).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: one with the smallest id.

    Rows are told apart by a number of their own, so of rows that repeat an id or have none
    one stays as well. A document without an id stays only if none of its group has one.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    prints = written(simhash.add_fingerprints(rows.select("row", "doc.doc_id", "doc.text"), shingle=3), "fingerprints")
    groups = simhash.near_duplicates(prints, "row")
    kept = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    removed = prints.select("row").join(kept, "row", "left_anti")
    return rows.join(removed, "row", "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources contribute words by their weights."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source", "lang")
    copies = F.explode(F.array_repeat("doc", F.col("copies").cast("int")))
    return mixing.mix_sources(rows).select(copies.alias("doc")).select("doc.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and slot; shards have nearly equal bytes."""
    return sharding.shard_by_bytes(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each one's result before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
