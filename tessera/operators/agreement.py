"""Match probabilities of record pairs, learnt without labels from how their fields agree."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def fit_agreement(pairs: DataFrame, fields: dict[str, Column], rounds: int = 20, match_share: float = 0.01,
                  m: float = 0.9, u: float = 0.1) -> tuple[dict[str, tuple[float, float]], float]:
    """({field: (m, u)}, share of matches) by expectation maximisation.

    ``fields`` tells for each field whether a pair agrees (null: unknown, the field drops out
    for that pair). Fields agree independently, with probability m in matches and u in other
    pairs; the last three arguments are the starting values. Every estimate counts one
    agreeing and one disagreeing pair more than there are, so none becomes 0 or 1.

    Pairs only matter by their pattern of agreement. One aggregate counts the patterns, at
    most 3 to the number of fields, and the rounds run on these counts.
    """
    counted = pairs.groupBy(*[value.cast("double").alias(name) for name, value in fields.items()]).count().collect()
    table = np.array([tuple(row) for row in counted], dtype="float64").reshape(len(counted), len(fields) + 1)
    agree, n = table[:, :-1], table[:, -1]
    known, agree = ~np.isnan(agree), np.nan_to_num(agree)
    p, m, u = match_share, np.full(len(fields), m), np.full(len(fields), u)
    for _ in range(rounds):
        odds = math.log(p / (1 - p)) + (known * np.where(agree > 0, np.log(m / u), np.log((1 - m) / (1 - u)))).sum(axis=1)
        w = 1 / (1 + np.exp(-odds))
        p = ((w * n).sum() + 1) / (n.sum() + 2)
        m, u = (((share * n) @ agree + 1) / ((share * n) @ known + 2) for share in (w, 1 - w))
    return {name: (float(a), float(b)) for name, a, b in zip(fields, m, u)}, float(p)


def match_probability(fields: dict[str, Column], weights: dict[str, tuple[float, float]], match_share: float) -> Column:
    """Probability that a pair matches, under the values found by :func:`fit_agreement`."""
    odds = F.lit(math.log(match_share / (1 - match_share)))
    for name, agrees in fields.items():
        m, u = weights[name]
        odds = odds + F.when(agrees, math.log(m / u)).when(~agrees, math.log((1 - m) / (1 - u))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))
