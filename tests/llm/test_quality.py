"""The quality classifier: its weights by a plain loop, and texts it has not seen. All rows are made up."""

import math
import random

import numpy as np
import pytest

from tessera.llm import quality


def _plain_ftrl(examples, labels, rates):
    """One feature after another, with the intercept as feature -1."""
    z, n = {}, {}

    def weight(f):
        pull = abs(z.get(f, 0)) - (0 if f < 0 else rates.l1)
        return 0.0 if pull <= 0 else -math.copysign(pull, z[f]) / ((rates.beta + math.sqrt(n[f])) / rates.alpha + rates.l2)

    order = np.random.default_rng(1)
    for _ in range(rates.passes):
        for i in order.permutation(len(examples)):
            x = dict(zip(examples[i][0].tolist(), examples[i][1].tolist())) | {-1: 1.0}
            w = {f: weight(f) for f in x}
            p = 1 / (1 + math.exp(-sum(w[f] * x[f] for f in x)))
            for f in x:
                g, old = (p - labels[i]) * x[f], n.get(f, 0.0)
                n[f] = old + g * g
                z[f] = z.get(f, 0.0) + g - (math.sqrt(n[f]) - math.sqrt(old)) / rates.alpha * w[f]
    return {f: weight(f) for f in z if weight(f)}


def _texts(n, seed):
    chance = random.Random(seed)
    word = lambda: "".join(chance.choices("abcdefghij", k=chance.randrange(2, 8)))
    good = [" ".join(word() for _ in range(40)) + "." for _ in range(n)]
    junk = [" ".join(word() + chance.choice(["###", "$$$"]) for _ in range(40)) for _ in range(n // 2)]
    junk += [" ".join([word()] * 40) for _ in range(n // 2)]
    return [(text, label) for texts, label in ((good, 1), (junk, 0)) for text in texts]


def test_weights_equal_a_plain_loop():
    rows = _texts(30, 1)
    words = quality._Words()
    examples = [quality.ngram_values(text, words) for text, _ in rows]
    rates = quality.FtrlRates(l1=0.1, passes=3)
    labels = np.array([label for _, label in rows], float)
    model = quality.fit_ftrl(examples, labels, rates)
    want = _plain_ftrl(examples, labels, rates)
    assert model.intercept == pytest.approx(want.pop(-1))
    assert dict(zip(model.features.tolist(), model.weights)) == pytest.approx(want)


def test_unseen_texts_and_odd_rows(spark):
    rows = [(i, *row) for i, row in enumerate(_texts(120, 2))]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows] + [(None, 1), (3, None), (10 ** 6, 0)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    new = _texts(60, 7)
    odd = [(None, -1), ("", -1), ("word " * 200_000, 0)]
    table = spark.createDataFrame([(text, label, "old") for text, label in new + odd], "text string, label int, score string")
    got = quality.score_quality(table, model).collect()
    assert len(got) == len(new) + 3 and all(0 <= r.score <= 1 for r in got)
    assert all((r.score >= 0.7) == (r.label == 1) for r in got if r.label >= 0)
    empty = [r.score for r in got if r.label == -1]
    assert empty[0] == empty[1]


def test_no_examples(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5]
    assert quality.score_quality(docs.limit(0), model).collect() == []
