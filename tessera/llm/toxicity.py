"""Scoring texts for toxicity with a sparse logistic regression over hashed word patterns."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Features are places in a table of this many bits; words are cached up to the given number.
FEATURE_BITS = 24
CACHED_WORDS = 500_000
_WORD = re.compile(r"\w+")
# Odd multipliers that spread bits: for the first and the second word of a pattern.
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word.encode())
        return value


def word_features(text: str | None, hashes: dict) -> np.ndarray:
    """Hashed words, pairs of neighbours and pairs with one word between them, with repeats."""
    found = _WORD.findall((text or "").lower())
    words = np.fromiter(map(hashes.__getitem__, found), dtype="uint64", count=len(found))
    parts = [words * _FIRST]
    for gap in (1, 2):
        parts.append((words[:-gap] * _FIRST + words[gap:] * _SECOND + np.uint64(gap)) * _FIRST)
    return (np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS)).astype("int32")


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class FtrlSettings:
    """Learning rate and its offset, penalties, examples seen in all, documents a feature needs."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 15.0
    l2: float = 1.0
    examples: int = 45_000
    min_docs: int = 4


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings) -> ToxicityModel:
    """Follow-the-regularised-leader: each weight has its own rate, and small ones are zero.

    ``examples`` hold each feature once. They are passed through in new pseudo-random orders
    until ``settings.examples`` were seen. Features in fewer than ``settings.min_docs``
    examples have no weight.
    """
    s = settings
    known, n = np.unique(np.concatenate([*examples, np.empty(0, "int32")]), return_counts=True)
    known = known[n >= s.min_docs]
    place = np.full(1 << FEATURE_BITS, -1, dtype="int32")
    place[known] = np.arange(len(known))
    places = [at[at >= 0] for at in (place[x] for x in examples)]
    z, n, z0, n0 = np.zeros(len(known)), np.zeros(len(known)), 0.0, 0.0

    def weights(z, n):
        return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))

    order = np.random.default_rng(0)
    for _ in range(-(-s.examples // max(1, len(examples))) if examples else 0):
        for i in order.permutation(len(examples)):
            at = places[i]
            w, b = weights(z[at], n[at]), -z0 * s.alpha / (s.beta + n0 ** 0.5)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + b, -30, 30))) - labels[i]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / s.alpha * w
            n[at] += g * g
            z0 += g - ((n0 + g * g) ** 0.5 - n0 ** 0.5) / s.alpha * b
            n0 += g * g
    w = weights(z, n)
    return ToxicityModel(known[w != 0], w[w != 0], -z0 * s.alpha / (s.beta + n0 ** 0.5))


def train_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", max_examples: int = 15_000,
                   settings: FtrlSettings = FtrlSettings()) -> ToxicityModel:
    """Fit the model on documents whose ``label`` (0 or 1) is known.

    At most ``max_examples`` labelled ids are used, the first by a hash of the id. Their
    texts are turned into features where they lie; one task fits the weights. Ids that are
    null, have no text row or a null label are left out; without examples every score is 0.5.
    """
    chosen = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
              .where("id is not null and label is not null")
              .groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), "id")  # its size is bounded by max_examples

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [np.unique(word_features(x.as_py(), hashes)) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(found, pa.list_(pa.int32()))],
                ["id", "label", "features"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = pd.concat([pd.DataFrame({"id": [], "label": [], "features": []}), *batches])
        examples = examples.assign(size=examples["features"].map(len)).sort_values(["id", "size"])
        model = fit_ftrl(list(examples["features"]), examples["label"].to_numpy(), settings)
        yield pd.DataFrame({"features": [model.features], "weights": [model.weights], "intercept": [model.intercept]})

    fitted = (rows.mapInArrow(features, "id long, label int, features array<int>")
              .repartition(1).mapInPandas(fit, "features array<int>, weights array<double>, intercept double")
              .first())
    return ToxicityModel(np.array(fitted["features"], "int32"), np.array(fitted["weights"], float), fitted["intercept"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``: the modelled probability that a text is toxic.

    The whole text counts, each feature once; a null text is an empty one, and empty texts
    score by the intercept. An existing column named ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _WordHashes()
        place = np.zeros(1 << FEATURE_BITS, dtype="int32")  # 1 + the place of a feature's weight
        place[model.features] = np.arange(1, len(model.features) + 1)
        weights = np.concatenate([[0.0], model.weights])
        for batch in texts:
            sums = [weights[np.unique(hit[hit > 0])].sum() for hit in (place[word_features(t, hashes)] for t in batch)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.intercept, -30, 30))))

    return docs.withColumn(score, probability(F.col(text)))
