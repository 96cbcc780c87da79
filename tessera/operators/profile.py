"""Per-class summaries of numeric fields, computed in one pass over the table.

The table is turned into long form (one row per field value) inside the scan's
pipeline and aggregated by field, so each job is a single aggregate with partial
aggregation on every partition; its output has one row per field and class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType, NumericType

from tessera.operators.ranking import small_rank

STAT_NAMES = ("count", "mean", "stddev", "min", "max")


def numeric_fields(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Numeric, non-boolean columns of ``df`` in schema order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)
            and f.name not in exclude]


def melt(df: DataFrame, ids: list[str], fields: list[str], name: str = "field",
         value: str = "x") -> DataFrame:
    """Wide to long: one row per input row and field, values cast to double."""
    arr = F.array(*[F.struct(F.lit(f).alias(name), F.col(f).cast("double").alias(value))
                    for f in fields])
    return df.select(*ids, F.inline(arr))


def _stats(x: Column) -> list[Column]:
    return [F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x)]


def profile_by_class(df: DataFrame, label: str, fields: list[str] | None = None) -> DataFrame:
    """Non-null count, mean, sample stddev, min and max per class and field."""
    fields = fields or numeric_fields(df, exclude=(label,))
    long = melt(df, [label], fields)
    return long.groupBy(label, "field").agg(
        *[e.alias(s) for s, e in zip(STAT_NAMES, _stats(F.col("x")))])


def profile_side_by_side(df: DataFrame, label: str, fields: list[str] | None = None,
                         prefixes: tuple[str, str] = ("match", "miss")) -> DataFrame:
    """One row per field with the statistics of the true class and of the false class.

    A class without rows gets count 0 and null statistics, so every field has a row.
    """
    fields = fields or numeric_fields(df, exclude=(label,))
    long = melt(df, [label], fields)
    aggs = []
    for side, cond in ((prefixes[0], F.col(label)), (prefixes[1], ~F.col(label))):
        x = F.when(cond, F.col("x"))
        aggs += [e.alias(f"{side}_{s}") for s, e in zip(STAT_NAMES, _stats(x))]
    every = df.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    counts = [f"{side}_count" for side in prefixes]
    return every.join(F.broadcast(long.groupBy("field").agg(*aggs)), "field", "left").fillna(0, counts)  # a row for each field


def rank_fields(df: DataFrame, label: str, fields: list[str]) -> DataFrame:
    """Rank fields by how much higher their mean is for the true class.

    ``total`` counts non-null values over both classes and ``delta`` is the mean over
    true rows minus the mean over false rows. Rank orders by delta descending (null
    last), total descending, then field name. Both classes come from one pass.
    """
    long = melt(df, [label], fields)
    table = long.groupBy("field").agg(
        F.count("x").alias("total"),
        (F.avg(F.when(F.col(label), F.col("x"))) - F.avg(F.when(~F.col(label), F.col("x")))).alias("delta"))
    ranked = small_rank(table, [F.col("delta").desc_nulls_last(), F.col("total").desc(),
                                F.col("field").asc()])
    return ranked.select("field", "total", "delta", F.col("rank").cast("int"))
