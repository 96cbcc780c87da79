"""Telling well-written texts from junk with a logistic regression over hashed word n-grams."""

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
FEATURE_BITS = 22
CACHED_WORDS = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REPEATED = np.uint64(zlib.crc32(b"repeated"))
_LETTERS, _DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def word_shape(word: str) -> str:
    """What a word looks like: its punctuation, and one sign for each run of letters or digits.

    Letters have another sign in words of over three characters that are all in capitals.
    """
    return _DIGITS.sub("0", _LETTERS.sub("A" if word.isupper() and len(word) > 3 else "a", word))


class _Words(dict):
    """Hashes of a word and of its shape, found once for each word."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word.lower().encode("utf-8", "replace")), zlib.crc32(word_shape(word).encode("utf-8", "replace"))
        return value


def ngram_values(text: str | None, words: dict) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's n-grams and their values, scaled to length 1.

    N-grams are single words and runs of one to three word shapes, where a word that stood
    among the two before it has the shape "repeated". Values grow with the root of the count.
    """
    found = [words[w] for w in (text or "").split()]
    if not found:
        return np.empty(0, "int32"), np.empty(0, "float32")
    plain, shapes = np.array(found, dtype="uint64").T
    shapes = shapes.copy()
    again = np.zeros(len(plain), bool)
    again[1:] |= plain[1:] == plain[:-1]
    again[2:] |= plain[2:] == plain[:-2]
    shapes[again] = _REPEATED
    runs, parts = shapes + np.uint64(1), [plain * _MIX]
    for n in range(3):
        parts.append((runs + np.uint64(n)) * _MIX)
        runs = runs[:-1] * _MIX + shapes[n + 1:]
    places, counts = np.unique(np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS), return_counts=True)
    return places.astype("int32"), np.sqrt(counts / counts.sum()).astype("float32")


@dataclass(frozen=True)
class QualityModel:
    """Non-zero weights by feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class FtrlRates:
    """Learning rate and its offset, penalties, passes over the examples."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    passes: int = 4


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rates: FtrlRates) -> QualityModel:
    """Follow the regularised leader, one example after another.

    Each feature's weight minimises the sum of its past gradients, the penalties and the
    distance from its past values, so rare features keep a high rate and weak ones stay zero.
    """
    size = 1 << FEATURE_BITS
    sums, squares = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the intercept

    def leader(at: np.ndarray) -> np.ndarray:
        z, rate = sums[at], (rates.beta + np.sqrt(squares[at])) / rates.alpha + rates.l2
        return -np.sign(z) * np.maximum(np.abs(z) - np.where(at == size, 0, rates.l1), 0) / rate

    random = np.random.default_rng(1)
    for _ in range(rates.passes):
        for i in random.permutation(len(examples)):
            places, values = examples[i]
            at, x = np.append(places, size), np.append(values, 1.0)
            w = leader(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            grown = squares[at] + gradient ** 2
            sums[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rates.alpha * w
            squares[at] = grown
    weights = leader(np.arange(size + 1))
    kept = np.flatnonzero(weights[:size])
    return QualityModel(kept.astype("int32"), weights[kept], float(weights[size]))


def train_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", max_examples: int = 10_000, rates: FtrlRates = FtrlRates()) -> QualityModel:
    """Fit the model on documents whose ``label`` (1: good, 0: junk) is known.

    At most ``max_examples`` labelled ids are used, the first by a hash of the id. Their texts
    become features where they lie, and one task fits the weights. Null ids and labels are left
    out; an id with both labels counts as junk. Without examples every score is 0.5.
    """
    chosen = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
              .groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_examples))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            found = [ngram_values(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.string()), batch.column("label"), pa.array([p for p, _ in found], pa.list_(pa.int32())),
                 pa.array([v for _, v in found], pa.list_(pa.float32()))], ["id", "label", "places", "values"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "label": [], "places": [], "values": []}), *batches])
        rows = rows.assign(size=rows["places"].map(len)).sort_values(["id", "size"])  # the same order in each run
        model = fit_ftrl(list(zip(rows["places"], rows["values"])), rows["label"].to_numpy(float), rates)
        yield pd.DataFrame({"features": [model.features], "weights": [model.weights], "intercept": [model.intercept]})

    fitted = (rows.mapInArrow(measure, "id string, label int, places array<int>, values array<float>").repartition(1)
              .mapInPandas(fit, "features array<int>, weights array<double>, intercept double").first())
    return QualityModel(np.array(fitted["features"], "int32"), np.array(fitted["weights"], float), fitted["intercept"])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``: the modelled probability that a text is good.

    It is the logistic function of the sparse dot product of the whole text's n-gram values
    with the weights. A null text is an empty one, and empty texts score by the intercept. An
    existing column named ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, weights = _Words(), np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        for batch in texts:
            products = [weights[places] @ values for places, values in (ngram_values(t, words) for t in batch)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(products, float) + model.intercept, -30, 30))))

    return docs.withColumn(score, probability(F.col(text)))
