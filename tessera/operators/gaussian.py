"""Gaussian class models fitted with one aggregate and applied as projections.

Fitting is a single grouped aggregate (Spark merges centred moments across partitions,
so variances and covariances are numerically stable). A model is a few numbers per
class and feature; it is gathered to the driver only after its row count is checked,
and prediction turns it into literal expressions - a narrow map over the data with no
join or shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window, functions as F
from pyspark.sql.types import IntegerType

from tessera.functions.gaussian import argmax_label, log_pdf_1d, log_pdf_2d

# Largest number of classes a model may have to be gathered to the driver.
MAX_CLASSES = 10_000


def collect_small(df: DataFrame, max_rows: int = MAX_CLASSES) -> list[Row]:
    """Rows of a model-sized table; raises when it holds more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"model table has more than {max_rows} rows")
    return rows


def _var(col: str, ddof: int) -> Column:
    return F.var_pop(col) if ddof == 0 else F.var_samp(col)


def _cov(a: str, b: str, ddof: int) -> Column:
    return F.covar_pop(a, b) if ddof == 0 else F.covar_samp(a, b)


def fit_1d(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Per class and feature: ``n``, ``prior`` (n / all rows), ``mean``, ``var`` (population).

    Long form ``(feature, feature_index, <label>, n, prior, mean, var)``.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.var_pop(f).alias(f"v{i}")]
    wide = df.groupBy(label).agg(*aggs)
    wide = wide.withColumn("prior", F.col("n") / F.sum("n").over(Window.partitionBy()))
    long = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("feature_index"),
                              F.col(f"m{i}").alias("mean"), F.col(f"v{i}").alias("var"))
                     for i, f in enumerate(features)])
    return wide.select(label, "n", "prior", F.inline(long)).select(
        "feature", "feature_index", label, "n", "prior", "mean", "var")


def fit_full(df: DataFrame, label: str, features: list[str], ddof: int = 0,
             with_prior: bool = True) -> DataFrame:
    """Per class: ``n``, ``prior``, ``mean`` array and covariance ``cov`` (list of rows).

    ``ddof`` 0 gives the population covariance (divisor n), 1 the sample covariance
    (divisor n - 1; null when n < 2). One aggregate computes every entry.
    """
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]
    for i in range(d):
        for j in range(i, d):
            e = _var(features[i], ddof) if i == j else _cov(features[i], features[j], ddof)
            aggs.append(e.alias(f"c{i}_{j}"))
    wide = df.groupBy(label).agg(*aggs)

    def cell(i, j):
        return F.col(f"c{min(i, j)}_{max(i, j)}")

    cov = F.array(*[F.array(*[cell(i, j) for j in range(d)]) for i in range(d)])
    if ddof:
        cov = F.when(F.col("n") >= ddof + 1, cov)
    cols = [label, "n"]
    if with_prior:
        cols.append((F.col("n") / F.sum("n").over(Window.partitionBy())).alias("prior"))
    return wide.select(*cols, F.array(*[F.col(f"m{i}") for i in range(d)]).alias("mean"), cov.alias("cov"))


@dataclass
class ClassModel:
    label: int
    n: int
    prior: float
    mean: list[float]
    cov: list[list[float]]


def gather(model: DataFrame, label: str) -> list[ClassModel]:
    """The fitted classes of a :func:`fit_full` table, ordered by label."""
    rows = collect_small(model.select(label, "n", "prior", "mean", "cov"))
    return sorted((ClassModel(int(r[label]), int(r["n"]), float(r["prior"]), list(r["mean"]),
                              [list(x) for x in r["cov"]]) for r in rows), key=lambda m: m.label)


def predict_1d(x: Column, classes: list[tuple[int, float, float, float]]) -> Column:
    """Predicted label from one feature; ``classes`` holds (label, prior, mean, var).

    Classes with a zero variance are not candidates.
    """
    scores = [(lab, F.lit(math.log(prior)) + log_pdf_1d(x, mean, var))
              for lab, prior, mean, var in classes if var is not None and var > 0]
    return argmax_label(scores)


def predict_2d(x: Column, y: Column, classes: list[ClassModel], i: int, j: int) -> Column:
    """Predicted label from features ``i`` and ``j`` of full models (their 2 x 2 block).

    A class whose 2 x 2 covariance has a non-positive determinant is not a candidate.
    """
    scores = []
    for m in classes:
        a, b, c = m.cov[i][i], m.cov[i][j], m.cov[j][j]
        if a * c - b * b > 0:
            scores.append((m.label, F.lit(math.log(m.prior)) + log_pdf_2d(x, y, m.mean[i], m.mean[j], a, b, c)))
    return argmax_label(scores)


def log_density_2d(x: Column, y: Column, m: ClassModel, i: int, j: int) -> Column | None:
    """Class log-density over features ``i`` and ``j``; None when the block is degenerate."""
    a, b, c = m.cov[i][i], m.cov[i][j], m.cov[j][j]
    if a * c - b * b <= 0:
        return None
    return log_pdf_2d(x, y, m.mean[i], m.mean[j], a, b, c)


def _qda_terms(classes: list[ClassModel], ridge: float = 0.0):
    """(labels, log priors, means, inverses, log-determinants) of the usable classes.

    A class is usable when its covariance (plus ``ridge`` on the diagonal) is positive
    definite; the log-determinant comes from its Cholesky factor.
    """
    labels, priors, means, invs, logdets = [], [], [], [], []
    for m in classes:
        s = np.array(m.cov, dtype=float) + ridge * np.eye(len(m.mean))
        try:
            chol = np.linalg.cholesky(s)
        except np.linalg.LinAlgError:
            continue
        inv = np.linalg.inv(s)
        labels.append(m.label)
        priors.append(math.log(m.prior))
        means.append(np.array(m.mean, dtype=float))
        invs.append((inv + inv.T) / 2.0)
        logdets.append(2.0 * float(np.sum(np.log(np.diag(chol)))))
    return labels, priors, means, invs, logdets


def predict_full_frame(df: DataFrame, features: list[str], classes: list[ClassModel],
                       keep: list[str], ridge: float = 0.0) -> DataFrame:
    """``keep`` columns plus ``predicted``: quadratic discriminant over all ``features``.

    Scores are computed on Arrow batches with NumPy; the model (classes x d x d numbers)
    travels with the task. Ties go to the lowest label; no usable class gives null.
    """
    labels, priors, means, invs, logdets = _qda_terms(classes, ridge)
    d = len(features)
    const = d * math.log(2.0 * math.pi)
    out_schema = df.select(*keep).schema.add("predicted", IntegerType())

    def score(batches):
        for pdf in batches:
            out = pdf[keep].copy()
            if not labels or pdf.empty:
                out["predicted"] = pd.array([None] * len(pdf), dtype="Int32")
                yield out
                continue
            x = pdf[features].to_numpy(dtype=np.float64)
            scores = np.empty((len(pdf), len(labels)))
            for k in range(len(labels)):
                z = x - means[k]
                quad = np.einsum("ij,jk,ik->i", z, invs[k], z)
                scores[:, k] = priors[k] - 0.5 * (const + logdets[k] + quad)
            out["predicted"] = np.asarray(labels, dtype=np.int32)[np.argmax(scores, axis=1)]
            yield out

    return df.select(*keep, *features).mapInPandas(score, out_schema)


def pair_errors(df: DataFrame, features: list[str], label: str, classes: list[ClassModel],
                pairs: list[tuple[int, int]]) -> DataFrame:
    """``(f1, f2, errors, n)``: wrong two-feature predictions for every pair, over ``df``.

    Each task scores its batches for all pairs with NumPy and emits one partial count
    per pair; a final aggregate adds them up. A class whose 2 x 2 block has a
    non-positive determinant is not a candidate; no candidate counts as wrong.
    """
    def score(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype=np.float64)
            actual = pdf[label].to_numpy()
            rows = []
            for i, j in pairs:
                best = np.full(len(pdf), -np.inf)
                pred = np.full(len(pdf), -1, dtype=np.int64)
                for m in classes:
                    a, b, c = m.cov[i][i], m.cov[i][j], m.cov[j][j]
                    det = a * c - b * b
                    if not det > 0:
                        continue
                    dx = x[:, i] - m.mean[i]
                    dy = x[:, j] - m.mean[j]
                    s = (math.log(m.prior) - math.log(2.0 * math.pi) - 0.5 * math.log(det)
                         - (c * dx * dx - 2.0 * b * dx * dy + a * dy * dy) / (2.0 * det))
                    better = s > best
                    best = np.where(better, s, best)
                    pred = np.where(better, m.label, pred)
                rows.append((i, j, int(np.sum(pred != actual)), len(pdf)))
            yield pd.DataFrame(rows, columns=["f1", "f2", "errors", "n"])

    partial = df.select(*features, label).mapInPandas(score, "f1 int, f2 int, errors long, n long")
    return partial.groupBy("f1", "f2").agg(F.sum("errors").alias("errors"), F.sum("n").alias("n"))
