"""Drawing documents that resemble a target text, by importance weights over hashed n-grams."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import written

# Places of the hashed feature counts.
BUCKETS = 10_000
# Bits of a key that one pass of the radix sort orders, and blocks of rows for each shuffle
# partition: blocks are so small that one with a single digit value burdens no task.
DIGIT_BITS = 14
BLOCKS_PER_PARTITION = 16
# Letters, digits and all characters beyond ASCII, which have no byte below 0x80 in UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the buckets of all runs of one to three words.

    Only A-Z are lower-cased. A run's checksum goes on from that of the run one word shorter.
    """
    words = _WORD.findall((text or b"").lower())
    added = [b" " + word for word in words[1:]]
    single = list(map(crc32, words))
    double = list(map(crc32, added, single))
    triple = list(map(crc32, added[1:], double))
    return len(words), np.array(single + double + triple, dtype="int64") % BUCKETS


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Occurrences of features in all texts, by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype="int64")
        for batch in batches:
            for value in batch.column("text"):
                total += np.bincount(feature_buckets(value.as_py())[1], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    found = (texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # BUCKETS rows at most
    counts = np.zeros(BUCKETS, dtype="int64")
    for bucket, n in found:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and the source."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float(t + 1) * s_all / (float(s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype="int64")


def add_weights(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``weighed``: a struct of ``n_words``, ``n_features`` and ``weight``, the sum of the gains."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for value in batch:
                n_words, buckets = feature_buckets(value)
                rows.append((n_words, len(buckets), int(gains[buckets].sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return docs.withColumn("weighed", weigh(F.col(text).cast("binary")))


def random_share(doc_id: str, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the seed and the id alone.

    The highest sums of log weight and such numbers are a draw without replacement in which
    each document's chance follows its weight.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def radix_rank(rows: DataFrame, keys: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... by ascending ``keys`` (whole numbers, the first counts most).

    Passes go from the last digit of the last key to the first of the first. Each is a stable
    counting sort: rows are counted by digit and block, running sums of the counts over digits,
    then blocks, tell where each block's rows with a digit go, and there they keep their order.
    Digits that all rows share take no pass. Nulls come last; rows with equal keys get
    neighbouring ranks.
    """
    spark = rows.sparkSession
    columns = {}
    for i, key in enumerate(keys):
        columns |= {f"_null{i}": key.isNull().cast("long"), f"_key{i}": F.coalesce(key.cast("long"), F.lit(0))}
    placed = written(rows.withColumns(columns).withColumn("_at", F.monotonically_increasing_id()), "radix-keys")
    spans = placed.agg(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}{c}") for c in columns for f in (F.min, F.max)]).first()
    block_rows = -(-max(1, spans["n"]) // (BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    block = F.shiftright("_at", 33)  # at first each partition is a block
    for column in reversed(columns):
        # Above the highest bit in which the least and the greatest value differ, all are alike.
        bits = ((spans[f"min{column}"] ^ spans[f"max{column}"]) & (1 << 64) - 1).bit_length() if spans["n"] else 0
        unsigned = F.col(column).bitwiseXOR(F.lit(-1 << 63))
        for low in range(0, bits, DIGIT_BITS):
            digit = F.shiftrightunsigned(unsigned, low).bitwiseAND(F.lit((1 << min(DIGIT_BITS, bits - low)) - 1))
            placed = written(_counting_pass(placed, digit, block), "radix-pass")
            block = F.floor(F.col("_at") / block_rows)
    if not any(spans[f"min{c}"] != spans[f"max{c}"] for c in columns):
        placed = written(_counting_pass(placed, F.lit(0), block), "radix-pass")  # any order will do
    return placed.withColumn(name, F.col("_at") + 1).drop("_at", *columns)


def _counting_pass(placed: DataFrame, digit: Column, block: Column) -> DataFrame:
    """Move rows to their places (``_at``, from 0) in a stable order by ``digit``."""
    keyed = placed.withColumns({"_digit": digit, "_block": block})
    counts = keyed.groupBy("_digit", "_block").agg(F.count("*").alias("n"))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.groupBy("_digit").agg(F.sum("n").alias("n")).select(
        "_digit", before(Window.orderBy("_digit")).alias("_start"))  # at most a row for each digit value
    offsets = counts.withColumn("_before", before(Window.partitionBy("_digit").orderBy("_block"))).join(
        F.broadcast(starts), "_digit").select("_digit", "_block", (F.col("_start") + F.col("_before")).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_at"))
    return keyed.join(offsets, ["_digit", "_block"]).withColumn("_at", F.col("_offset") + within - 1).select(*placed.columns)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents so that their n-grams are distributed as in ``target``.

    Returns for every document ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``,
    which is null unless it was drawn; :func:`drawn_documents` gives the drawn ones in full.
    Only documents of ``min_words`` words or more take part, and the share is one of them.
    A null text has no words; without a target text, rare features count most. Equal scores
    go to the smaller id, and a null id comes last. Rows that repeat an id each take part.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    rows = add_weights(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), gains)
    scored = written(rows.select("doc_id", "weighed.*").withColumn(
        "score", F.col("weight") + random_share("doc_id", seed)), "importance")
    wanted = ["doc_id", "n_features", "weight", "score"]
    ranked = radix_rank(scored.where(F.col("n_words") >= min_words).select(*wanted), [-F.col("score"), F.col("doc_id")])
    drawn = ranked.count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(F.col("n_words") < min_words).select(*wanted, F.lit(None).cast("long").alias("rank")))


def drawn_documents(docs: DataFrame, ranks: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents that :func:`resample` drew, with all their columns."""
    return docs.join(ranks.where("rank is not null").select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_semi")
