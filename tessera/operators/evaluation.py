"""Classifier evaluation: error rates, confusion counts, per-class outcomes, agreement,
and class shares. Each is one aggregate over the prediction table; label grids come
from the few distinct labels, never from a join of data rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tessera.session import written


def error_rate(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
               by: tuple[str, ...] = (), by_values: list | None = None) -> DataFrame:
    """``n_test``, ``n_wrong`` (a null prediction is wrong) and ``error_rate`` per group.

    With ``by_values`` each of these groups has a row, also without any test row; its
    error rate is then null.
    """
    wrong = F.count_if(~F.col(predicted).eqNullSafe(F.col(actual)))
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_test"), wrong.alias("n_wrong"))
    if by_values:
        groups = _expand(df.sparkSession.range(1), by, by_values).drop("id")
        agg = groups.join(agg, list(by), "left").fillna(0, ["n_test", "n_wrong"])
    return agg.withColumn("error_rate", F.try_divide(F.col("n_wrong").cast("double"), F.col("n_test")))


def confusion_matrix(df: DataFrame, labels: DataFrame, actual: str = "actual",
                     predicted: str = "predicted", by: tuple[str, ...] = (),
                     by_values: list | None = None) -> DataFrame:
    """Counts per (actual, predicted) over every pair of ``labels``, zeros included.

    ``labels`` is a one-column table of the label set. The label set is gathered into
    one array (its size is the number of classes) and the grid is generated from it.
    With ``by``, the grid is repeated for each of ``by_values`` (for example the
    metrics of a comparison). Predictions outside the label set are not counted.
    """
    lab = labels.columns[0]
    grid = labels.agg(F.array_sort(F.collect_set(lab)).alias("_l"))
    grid = grid.select(F.explode("_l").alias(actual), "_l").select(actual, F.explode("_l").alias(predicted))
    if by:
        grid = _expand(grid, by, by_values)
    counts = df.groupBy(*by, actual, predicted).agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, [*by, actual, predicted], "left")
            .select(*by, actual, predicted, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _expand(grid: DataFrame, by: tuple[str, ...], values: list) -> DataFrame:
    """Repeat ``grid`` once per value of the ``by`` columns (a fixed, short list)."""
    structs = [F.struct(*[F.lit(v).alias(b) for b, v in zip(by, (val if isinstance(val, tuple) else (val,)))])
               for val in values]
    return grid.select(F.inline(F.array(*structs)), *grid.columns)


def class_outcomes(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                   by: tuple[str, ...] = (), name: str | None = None) -> DataFrame:
    """Right and wrong predictions per actual class (reported by ``name`` when given)."""
    right = F.col(predicted).eqNullSafe(F.col(actual))
    return df.groupBy(*by, name or actual).agg(F.count_if(right).alias("n_right"), F.count_if(~right).alias("n_wrong"))


def disagreement(df: DataFrame, a: str, b: str) -> DataFrame:
    """``n_test`` rows and ``n_differ`` rows where the two predictions differ (null-safe)."""
    return df.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(~F.col(a).eqNullSafe(F.col(b))).alias("n_differ"))


def class_distribution(df: DataFrame, label: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``n`` and ``share`` of each class within each group of ``by``.

    The share window runs over the aggregated table (groups x classes rows).
    """
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def average_precision(scored: DataFrame, by: str, score: str = "score", label: str = "is_match") -> DataFrame:
    """``(<by>, matches, average_precision)`` for each value of ``by``.

    The mean, over the matches, of the share of matches among all rows that score at least as
    high; null without matches. Rows are counted by distinct score; these are range partitioned
    and each partition's running counts are shifted by the partitions before it, so no task
    has to sort a whole ranking.
    """
    spark = scored.sparkSession
    counts = scored.groupBy(by, score).agg(F.count("*").alias("rows"), F.count_if(label).alias("hits"))
    n = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = written(counts.repartitionByRange(n, F.col(by), F.desc(score)).withColumn("part", F.spark_partition_id()), "score-counts")
    earlier = Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
    shifts = counts.groupBy(by, "part").agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits")).select(
        by, "part", before("rows"), before("hits"))  # a row for each partition
    so_far = Window.partitionBy(by, "part").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0)
    reached = lambda c: F.sum(c).over(so_far) + F.col(f"{c}_before")
    shares = counts.join(F.broadcast(shifts), [by, "part"]).select(by, "hits", (reached("hits") / reached("rows")).alias("precision"))
    return shares.groupBy(by).agg(F.sum("hits").alias("matches"), F.try_divide(
        F.sum(F.col("hits") * F.col("precision")), F.sum("hits")).alias("average_precision"))
