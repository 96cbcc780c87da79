"""Dropping lines that many documents share: menus, licence texts, signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.tables import WHITE
from tessera.session import written

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes two lines equal: outer white space removed, A-Z lower-cased."""
    line = F.btrim(line, F.lit(WHITE))
    # lower() is fast but also changes other alphabets, so it serves plain ASCII only.
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, _UPPER, _UPPER.lower()))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key is found in at least ``min_docs`` documents.

    Returns ``doc_id``, ``text`` (the remaining lines joined by a line feed), ``n_lines``
    (before dropping) and ``n_dropped``; other columns are left out. Keys shorter than
    ``min_chars`` code points are always kept. A null or empty text is one empty line. Each
    row counts as a document, also if rows repeat; a document that holds a line many times
    counts once for it.

    Only hashes of lines (96 bits) are shuffled to be counted, after combining per task. The
    shared ones are written, so that the join with them can be planned by their true size
    and a line found nearly everywhere is divided among tasks.
    The positions to drop then meet the texts again by document.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = own.select("*", F.xxhash64("doc_id", "text").alias("row_a"), F.hash("text", "doc_id").alias("row_b"))
    hashes = [F.xxhash64("key").alias("key_a"), F.hash("key").alias("key_b")]
    shared = (own.select(F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("key"))
              .where(F.length("key") >= min_chars)
              .groupBy(*hashes).count().where(F.col("count") >= min_docs).drop("count"))
    shared = written(shared, "shared-lines")
    drops = (own.select("row_a", "row_b", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("row_a", "row_b", "pos", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= min_chars)
             .select("row_a", "row_b", "pos", *hashes)
             .join(shared, ["key_a", "key_b"])
             .groupBy("row_a", "row_b").agg(F.collect_set("pos").alias("dropped")))
    lines = own.withColumn("lines", F.split("text", "\n")).drop("text")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return lines.join(drops, ["row_a", "row_b"], "left").select(
        "doc_id", F.array_join(F.transform(places, lambda i: F.col("lines")[i]), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
