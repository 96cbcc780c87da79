"""Streaming job that appends messages to tables whose columns follow the fields seen.

Each topic has a table of Parquet files with a column for every field, added when the field
first appears. Files hold values as text, and the type of a column follows from all of its
values so far. So a column widens without a file being written again, and no value is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from tessera.operators.messages import MESSAGE_KEY, distinct_messages, json_kind, with_json
from tessera.streaming.ingest import run_batches

_KINDS = ("boolean", "integer", "number", "text")


def _flat_fields(objects: DataFrame) -> DataFrame:
    """A row for each message and field, with ``path``, ``kind`` and ``text``.

    Fields of inner objects have their path as name, joined by dots. Nulls and the objects themselves
    have no kind, and neither has the one row of a message without fields. Each round opens the objects
    one level further down; what it finds is kept in memory as text, so that no later step parses it again.
    """
    level = objects.select(*MESSAGE_KEY, "sent_at", F.lit("").alias("at"), "v")
    found = []
    while not found or not level.isEmpty():
        opened = F.explode if found else F.explode_outer
        inner = level.select(*MESSAGE_KEY, "sent_at", "at", opened(F.col("v").try_cast("map<string, variant>")).alias("name", "v"))
        inner = inner.select(*MESSAGE_KEY, "sent_at", F.concat("at", "name").alias("path"), "v", json_kind(F.col("v")).alias("json"))
        whole = F.schema_of_variant("v").isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        kind = F.when(F.col("json") == "number", F.when(whole, "integer").otherwise("number")).when(F.col("json") == "boolean", "boolean").otherwise("text")
        text = F.when(F.col("json") == "string", F.try_variant_get("v", "$", "string")).otherwise(F.to_json("v"))
        is_value = F.col("path").isNotNull() & ~F.col("json").isin("object", "null")
        inner = inner.select(*MESSAGE_KEY, "sent_at", "path", F.when(is_value, kind).alias("kind"), F.when(is_value, text).alias("text"),
                             F.when(F.col("json") == "object", F.col("v")).alias("v")).persist()
        found.append(inner.drop("v"))
        level = inner.where("v IS NOT NULL").select(*MESSAGE_KEY, "sent_at", F.concat("path", F.lit(".")).alias("at"), "v")
    return reduce(DataFrame.union, found)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The files of all micro-batches written to ``path`` so far; None before the first."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException:
        return None


def _not_yet(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Rows whose message no other micro-batch has brought. Only offsets within the batch are looked up."""
    known = _stored(rows.sparkSession, path)
    if known is None:
        return rows
    low, high = rows.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    known = known.where((F.col("batch") != batch_id) & F.col("msg_offset").between(F.lit(low), F.lit(high)))
    return rows.join(known.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")


def messages_to_evolving_tables(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, every: str = "2 seconds"):
    """Append the messages of each topic to ``<path>/rows``, values that are no JSON object to ``<path>/quarantine``.

    ``<path>/fields`` has how many values of each kind a micro-batch brought. Every folder has a part for each
    micro-batch, which a replay replaces, and messages that an earlier one brought are left out.
    Names differ by case as well. :func:`table_columns` and :func:`read_evolving` give the tables.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession  # the stream's own session
        spark.conf.set("spark.sql.caseSensitive", "true")
        place = lambda folder: f"{path}/{folder}/batch={batch_id}"
        messages = with_json(distinct_messages(batch)).persist()
        rejected = messages.where("reason IS NOT NULL").select(*MESSAGE_KEY, "sent_at", "msg_value", "reason")
        _not_yet(rejected, f"{path}/quarantine", batch_id).write.mode("overwrite").parquet(place("quarantine"))
        objects = _not_yet(messages.where("reason IS NULL"), f"{path}/rows", batch_id)
        fields = _flat_fields(objects)
        counts = fields.where("kind IS NOT NULL").groupBy("topic", "path").agg(
            F.count_distinct("part_id", "msg_offset").alias("n_values"), *[F.count_if(F.col("kind") == kind).alias(kind) for kind in _KINDS])
        counts.write.mode("overwrite").parquet(place("fields"))
        names = sorted({row["path"] for row in spark.read.parquet(place("fields")).select("path").distinct().collect()})
        value = lambda name: F.max(F.when(F.col("path") == name, F.col("text"))).alias(f"field:{name}")
        wide = fields.groupBy(*MESSAGE_KEY, "sent_at").agg(F.nullif(F.count("kind"), F.lit(0)).alias("n_fields"), *map(value, names))
        wide.write.mode("overwrite").parquet(place("rows"))
        spark.catalog.clearCache()

    return run_batches(stream, write_batch, checkpoint, available_now, every)


def _type() -> Column:
    """Narrowest type that holds all values of a column."""
    return (F.when((F.col("text") > 0) | (F.col("boolean") > 0) & (F.col("integer") + F.col("number") > 0), "STRING")
            .when(F.col("boolean") > 0, "BOOLEAN").when(F.col("number") > 0, "DOUBLE").otherwise("BIGINT"))


def table_columns(spark: SparkSession, path: str) -> DataFrame:
    """Columns of the tables: ``topic``, ``column_name``, ``column_type`` and ``n_values`` that are not null."""
    found = spark.read.parquet(f"{path}/fields").groupBy("topic", "path").agg(*[F.sum(c).alias(c) for c in ("n_values", *_KINDS)])
    return found.select("topic", F.col("path").alias("column_name"), _type().alias("column_type"), "n_values")


def read_evolving(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """The table of a topic: message key, time, and a typed column for each field.

    Names that differ by case only need ``spark.sql.caseSensitive``.
    """
    columns = table_columns(spark, path).where(F.col("topic") == topic).orderBy("column_name").collect()
    rows = spark.read.option("mergeSchema", "true").parquet(f"{path}/rows").where(F.col("topic") == topic)
    return rows.select("part_id", "msg_offset", "sent_at", *[
        F.col(f"`field:{c['column_name']}`").cast(c["column_type"]).alias(c["column_name"]) for c in columns])
