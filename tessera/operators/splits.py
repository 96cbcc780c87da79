"""Repeatable train/test splits and row positions that do not depend on partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from tessera.operators.ranking import global_rank


# Characters by which a hash prefix grows, and rows among which the cut is found by sorting.
PREFIX_STEP = 3
SORTED_ROWS = 10_000


def hash_key(id_col: str, seed: str = "0") -> F.Column:
    """Lower-case hex MD5 of ``'<seed>:<id>'``: a shuffle order that any engine reproduces."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def shuffled_split(df: DataFrame, id_col: str, train_share: tuple[int, int] = (130, 178),
                   seed: str = "0", order: DataFrame | None = None) -> DataFrame:
    """Add ``split``: the first ``floor(n * a / b + 0.5)`` rows in hash order are 'train'.

    Rows are ordered by :func:`hash_key`, ties by id. Only the row at the cut is sought; the
    table is neither sorted nor moved. Repeats of that row go to the same side. ``order``, a table of ``(id, rank)``,
    replaces the hash order to reproduce a split made elsewhere; rows missing from it
    come last.
    """
    a, b = train_share
    if order is not None:
        ranks = order.select(F.col(order.columns[0]).alias(id_col), F.col(order.columns[1]).alias("_given"))
        keyed = df.join(ranks, id_col, "left").withColumn(
            "_hkey", F.format_string("%020d", F.coalesce(F.col("_given").cast("bigint"), F.lit(2 ** 62)))
        ).drop("_given")
    else:
        keyed = df.withColumn("_hkey", hash_key(id_col, seed))
    keyed = keyed.withColumn("_hkey", F.coalesce("_hkey", F.lit("")))
    last = _last_of_first(keyed.select("_hkey", F.col(id_col).alias("_id")), a, b)
    if last is None:
        return keyed.withColumn("split", F.lit("test")).drop("_hkey")
    first = (F.col("_hkey") < last[0]) | ((F.col("_hkey") == last[0]) & F.coalesce(F.col(id_col) <= last[1], F.lit(True)))
    return keyed.withColumn("split", F.when(first, "train").otherwise("test")).drop("_hkey")


def _last_of_first(keys: DataFrame, a: int, b: int) -> tuple | None:
    """(hash, id) of row number ``floor(n * a / b + 0.5)`` in that order; None if that is 0.

    Rows are counted by the first characters of their hash, of which ever more are looked at
    where the row must lie, until so few rows remain that they are sorted at once.
    """
    prefix, left = "", None
    while True:
        rows = keys.where(F.col("_hkey").startswith(prefix)) if prefix else keys
        width = len(prefix) + PREFIX_STEP
        counts = sorted(map(tuple, rows.groupBy(F.substring("_hkey", 1, width)).count().collect()))
        if left is None:
            left = math.floor(sum(n for _, n in counts) * a / b + 0.5)
            if not left:
                return None
        for start, n in counts:
            if left <= n:
                break
            left -= n
        if n <= SORTED_ROWS or len(start) < width:
            inside = rows.where(F.substring("_hkey", 1, width) == start).orderBy("_hkey", "_id").limit(left)
            return tuple(inside.orderBy(F.desc("_hkey"), F.desc("_id")).first())
        prefix = start


def row_positions(df: DataFrame, order_col: str, name: str = "pos") -> DataFrame:
    """Add a zero-based position of every row in the order of ``order_col`` (unique)."""
    return global_rank(df, [F.col(order_col).asc()], name=name, start=0)


def range_split(df: DataFrame, pos: str, n: int, test_ranges: list[tuple[int, int]],
                scale: int) -> DataFrame:
    """Add ``q = floor(pos * scale / n)`` and ``split``: 'test' inside any half-open range."""
    q = F.floor(F.col(pos) * F.lit(scale) / F.lit(n)).cast("bigint")
    inside = None
    for lo, hi in test_ranges:
        cond = (q >= lo) & (q < hi)
        inside = cond if inside is None else inside | cond
    return df.withColumn("q", q).withColumn("split", F.when(inside, "test").otherwise("train"))


def concat_slices(df: DataFrame, pos: str, slices: list[tuple[int, int]], key: str = "q") -> DataFrame:
    """Stack row slices ``lo <= key < hi`` in the given order, each by ``pos``.

    Adds ``slice`` (1-based) and ``new_pos``, a zero-based position in the stack.
    Rows in no slice are dropped.
    """
    which = None
    for k, (lo, hi) in enumerate(slices, start=1):
        cond = (F.col(key) >= lo) & (F.col(key) < hi)
        which = F.when(cond, F.lit(k)) if which is None else which.when(cond, F.lit(k))
    tagged = df.withColumn("slice", which).where(F.col("slice").isNotNull())
    return global_rank(tagged, [F.col("slice").asc(), F.col(pos).asc()], name="new_pos", start=0)
