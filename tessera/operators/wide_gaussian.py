"""Gaussian class models of wide vectors, with covariances in blocks of columns."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tessera.session import written

# Columns of a block, bytes of the vectors that a task multiplies, and partial blocks added at a time.
BLOCK_COLUMNS = 128
SLICE_BYTES = 64 * 1024 * 1024
ADDED_AT_ONCE = 64


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def fit_wide(rows: DataFrame, path: str, label: str = "label", vector: str = "features", ridge: float = 0.0) -> None:
    """Write a Gaussian for each class below ``path``.

    ``classes`` has ``label``, ``n``, ``prior`` (share of the rows) and ``mean``; ``covariance`` has the
    population covariance, ``ridge`` added to its diagonal, as blocks (``label``, ``low``, ``high``,
    ``values``) of the columns from ``low`` and ``high`` on, with ``low`` up to ``high``. Vectors must have
    one width and neither null nor NaN.

    Vectors are shuffled once, into slices of a class that fit a task. Each slice gives its
    products block by block, and these are added in a tree.
    """
    spark = rows.sparkSession
    rows = written(rows.select(F.col(label).cast("int").alias("label"), F.col(vector).alias("x"),
                               F.xxhash64(vector).alias("draw")).where("label IS NOT NULL"), "wide-rows")
    width = rows.agg(F.coalesce(F.max(F.size("x")), F.lit(1))).first()[0]
    per_slice = max(1, SLICE_BYTES // (8 * width))
    sizes = rows.groupBy("label").agg(F.count("*").alias("n")).withColumn("slices", F.ceil(F.col("n") / per_slice).cast("int"))
    dealt = rows.join(F.broadcast(sizes), "label").select("label", F.pmod("draw", "slices").cast("int").alias("slice"), "x")

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for name, some in batch.groupby("label"):
                sums[name] = sums.get(name, 0.0) + _matrix(some["x"]).sum(axis=0)
        yield pd.DataFrame(list(sums.items()), columns=["label", "total"])

    totals = rows.select("label", "x").mapInPandas(add_up, "label int, total array<double>").select("label", F.posexplode("total").alias("at", "x"))
    means = totals.groupBy("label", "at").agg(F.sum("x").alias("x")).groupBy("label").agg(
        F.array_sort(F.collect_list(F.struct("at", "x")))["x"].alias("total"))
    everyone = F.sum("n").over(Window.partitionBy())
    sizes.join(means, "label").select("label", "n", (F.col("n") / everyone).alias("prior"), F.transform(
        "total", lambda x: x / F.col("n")).alias("mean")).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    block = "label int, slice int, low int, high int, values array<double>"

    def multiply(key: tuple, some: pd.DataFrame, of: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some):
            away = _matrix(some["x"]) - of["mean"].iloc[0]
            starts = range(0, away.shape[1], BLOCK_COLUMNS)
            found = [(*key, low, high, (away[:, low:low + BLOCK_COLUMNS].T @ away[:, high:high + BLOCK_COLUMNS]).ravel() / of["n"].iloc[0])
                     for low in starts for high in starts if low <= high]
        return pd.DataFrame(found, columns=["label", "slice", "low", "high", "values"])

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], key[3], key[1], key[2], parts["values"].sum())], columns=["label", "slice", "low", "high", "values"])

    models = classes.join(F.broadcast(sizes.select("label", "slices")), "label").select(
        "label", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "n", "mean")
    parts = dealt.groupBy("label", "slice").cogroup(models.groupBy("label", "slice")).applyInPandas(multiply, block)
    slices = sizes.agg(F.coalesce(F.max("slices"), F.lit(1))).first()[0]
    while slices > 1:
        parts = parts.groupBy("label", "low", "high", F.floor(F.col("slice") / ADDED_AT_ONCE).cast("int").alias("slice")).applyInPandas(add, block)
        slices = -(-slices // ADDED_AT_ONCE)
    side = F.least(F.lit(BLOCK_COLUMNS), F.lit(width) - F.col("low"))
    ridged = F.transform("values", lambda x, i: x + F.when((F.col("low") == F.col("high")) & (i % (side + 1) == 0), ridge).otherwise(0.0))
    parts.select("label", "low", "high", ridged.alias("values")).write.parquet(f"{path}/covariance")


def classify_wide(rows: DataFrame, path: str, id_col: str = "id", vector: str = "features") -> DataFrame:
    """``(<id_col>, predicted)``: the class of highest score under the model saved by :func:`fit_wide`.

    A score is the log of the prior and the density. Classes whose covariance is not positive
    definite are no candidates; ties go to the lowest label, and without a candidate there is no
    row. Each class is a task's matter: its matrix is put together and factored once for each slice of rows.
    """
    spark = rows.sparkSession
    classes, blocks = spark.read.parquet(f"{path}/classes"), spark.read.parquet(f"{path}/covariance")
    asked = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("x"))
    n, width = asked.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(1))).first()
    slices = max(1, -(-n * 8 * width // SLICE_BYTES))

    def factor(key: tuple, of: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        mean = of["mean"].iloc[0]
        cov = np.zeros((len(mean), len(mean)))
        for low, high, values in zip(parts["low"], parts["high"], parts["values"]):
            part = values.reshape(min(BLOCK_COLUMNS, len(mean) - low), -1)
            cov[low:low + part.shape[0], high:high + part.shape[1]] = part
            cov[high:high + part.shape[1], low:low + part.shape[0]] = part.T
        try:
            root = np.linalg.cholesky(cov)
        except np.linalg.LinAlgError:
            return pd.DataFrame(columns=["label", "start", "mean", "turn"])
        start = math.log(of["prior"].iloc[0]) - np.log(np.diag(root)).sum()
        return pd.DataFrame([(key[0], start, mean, np.linalg.inv(root).ravel())], columns=["label", "start", "mean", "turn"])

    def score(key: tuple, some: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if some.empty or model.empty:
            return pd.DataFrame(columns=["id", "label", "score"])
        mean = model["mean"].iloc[0]
        z = (_matrix(some["x"]) - mean) @ model["turn"].iloc[0].reshape(len(mean), -1).T
        return pd.DataFrame({"id": some["id"], "label": key[0], "score": model["start"].iloc[0] - np.einsum("ij,ij->i", z, z) / 2})

    factors = written(classes.groupBy("label").cogroup(blocks.groupBy("label")).applyInPandas(
        factor, "label int, start double, mean array<double>, turn array<double>"), "wide-factors")
    labels = [row["label"] for row in factors.select("label").collect()]  # numbers only
    slice_of = F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")
    sent = asked.select("id", "x", slice_of.alias("slice"), F.explode(F.array(*map(F.lit, labels)).cast("array<int>")).alias("label"))
    models = factors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    scores = sent.groupBy("label", "slice").cogroup(models.groupBy("label", "slice")).applyInPandas(score, "id long, label int, score double")
    best = scores.groupBy("id").agg(F.max(F.struct("score", (-F.col("label")).alias("low"))).alias("best"))
    return best.select(F.col("id").alias(id_col), (-F.col("best.low")).alias("predicted"))
