"""Index mappings that gather a sparse matrix around its diagonal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.operators.components import connected_components
from tessera.operators.ranking import global_rank, small_rank
from tessera.operators.reindex import InvalidMappingError, reorder_matrix
from tessera.session import written

# Rows that one task may put in order.
SORTED_AT_ONCE = 100_000


def bandwidth(entries: DataFrame, mapping: DataFrame | None = None) -> int | None:
    """Largest distance of an entry from the diagonal, once reordered by ``mapping`` if given."""
    if mapping is not None:
        entries = reorder_matrix(entries, mapping)
    return entries.agg(F.max(F.abs(F.col("row_id") - F.col("col_id")))).first()[0]


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    return small_rank(rows, order) if rows.count() <= SORTED_AT_ONCE else global_rank(rows, order)


def narrowing_map(entries: DataFrame, n: int) -> DataFrame:
    """The mapping ``(new_pos, old_pos)`` of the reverse Cuthill-McKee order of ``n`` positions.

    Positions are neighbours if an entry joins them in either direction, whatever its value.
    The order begins with the position of fewest neighbours, goes breadth first, and takes
    the neighbours of each position by rising number of their own; what remains begins again in
    the same way. Ties go to the lower position. The mapping has this order reversed.

    All connected parts of the matrix are walked at once, a level in each step: a position
    comes after the first of its neighbours in the level before, so a level is put in order
    by that one's place, its own degree and its position. Steps follow the longest distance
    from a start, not the size of the matrix. An entry outside of 0..n-1 is an error.
    """
    spark = entries.sparkSession
    low, high = entries.agg(F.min(F.least("row_id", "col_id")), F.max(F.greatest("row_id", "col_id"))).first()
    if low is not None and (low < 0 or high >= n):
        raise InvalidMappingError(f"an entry lies outside of 0..{n - 1}")
    pairs = entries.where("row_id <> col_id").select(F.col("row_id").alias("a"), F.col("col_id").alias("b"))
    both = written(pairs.union(pairs.select("b", "a")).distinct(), "neighbours")
    degrees = written(both.groupBy("a").agg(F.count("*").alias("degree")).withColumnRenamed("a", "pos"), "degrees")
    links = written(both.join(degrees.withColumnRenamed("pos", "b"), "b"), "links")
    parts = connected_components(both.where("a < b"))
    firsts = written(degrees.join(parts.withColumnRenamed("node", "pos"), "pos").groupBy("root").agg(
        F.min(F.struct("degree", "pos")).alias("first")).select("first.degree", "first.pos"), "starts")

    level = written(_ranked(firsts, [F.col("degree"), F.col("pos")]).select("pos", "rank", F.col("rank").alias("part")), "level")
    before, levels = level.limit(0), []
    while not level.isEmpty():
        levels.append(level.withColumn("level", F.lit(len(levels))))
        # Neighbours of a level lie in it, in the one before or in the next.
        placed = level.select("pos").union(before.select("pos"))
        found = written(links.join(level.withColumnRenamed("pos", "a"), "a").groupBy(F.col("b").alias("pos"), "degree").agg(
            F.min("rank").alias("parent"), F.min("part").alias("part")).join(placed, "pos", "left_anti"), "found")
        before, level = level, written(_ranked(found, [F.col("parent"), F.col("degree"), F.col("pos")]).select("pos", "rank", "part"), "level")

    alone = spark.range(n).select(F.col("id").alias("pos")).join(degrees, "pos", "left_anti").select(
        "pos", F.col("pos").alias("rank"), F.lit(0).alias("part"), F.lit(0).alias("level"))
    for level in levels:
        alone = alone.union(level)
    order = [F.desc("part"), F.desc("level"), F.desc("rank")]
    return global_rank(alone, order, name="new_pos", start=0).select("new_pos", F.col("pos").alias("old_pos"))


def reduce_bandwidth(entries: DataFrame, n: int, out_path: str) -> DataFrame:
    """Write the narrowing map to ``<out_path>/mapping`` and return it from there.

    The bandwidth of the matrix before and after goes to ``<out_path>/bandwidth``, a table of
    one row with ``n``, ``before`` and ``after``, null without entries.
    """
    spark = entries.sparkSession
    narrowing_map(entries, n).write.parquet(f"{out_path}/mapping")
    mapping = spark.read.parquet(f"{out_path}/mapping")
    report = [(n, bandwidth(entries), bandwidth(entries, mapping))]
    spark.createDataFrame(report, "n long, before long, after long").write.parquet(f"{out_path}/bandwidth")
    return mapping
