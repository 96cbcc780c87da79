"""Global row positions without moving a whole table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
# Target size of one range partition of a ranked table, and the most partitions used.
RANK_PARTITION_BYTES = 256 * 1024 * 1024
MAX_RANK_PARTITIONS = 100_000


def rank_partitions(df: DataFrame) -> int:
    """Range partitions for ranking ``df``: the session's shuffle partitions, or more when
    the optimizer's size estimate says a partition would exceed ``RANK_PARTITION_BYTES``.

    The estimate is capped by the total size of the plan's inputs, since the optimizer
    multiplies sizes across joins when it has no better statistics.
    """
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def as_int(size) -> int:
        return int(size if isinstance(size, int) else size.toString())

    try:
        plan = df._jdf.queryExecution().optimizedPlan()
        leaves = plan.collectLeaves()
        inputs = sum(as_int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
        est = min(as_int(plan.stats().sizeInBytes()), inputs)
    except Exception:  # an estimate is optional; the session setting stands without it
        return base
    return int(min(MAX_RANK_PARTITIONS, max(base, -(-est // RANK_PARTITION_BYTES))))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                num_partitions: int | None = None, start: int = 1) -> DataFrame:
    """Add ``name``: the position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key). The table is range
    partitioned on the order (into enough partitions for its estimated size), each partition numbers its rows locally, and the sizes
    of the partitions give each one its offset. The numbered table is checkpointed so
    that the offsets and the rows come from the same materialisation.
    """
    spark = df.sparkSession
    n = num_partitions or rank_partitions(df)
    checkpoint_dir(spark)
    numbered = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_rid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid") - F.shiftleft(part, _LOCAL_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    # One row per partition of this job: bounded by the partition count, not by the data.
    ranked = numbered.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("bigint")).drop(
        "_rid", "_part", "_offset")


def small_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank rows of a small, already aggregated table (a handful of rows) in one window."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, name: str = "row_no", start: int = 1) -> DataFrame:
    """Number rows in their current order (partition by partition) without a shuffle.

    Each row's number is its partition's offset (rows in earlier partitions) plus its
    place in the partition. One small aggregate (a row per partition) gives the
    offsets. ``df`` must produce the same partitions when computed again, as a file
    scan does.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, not by the data.
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    return joined.withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("bigint")).drop(
        "_mid", "_part", "_offset")
