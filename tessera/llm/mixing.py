"""Mixing sources to target shares of words by entropy balancing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.tables import word_count
from tessera.session import written

NEWTON_STEPS = 40
# Share of its words by which a language may miss its own share, for each unit of its multiplier.
SLACK = 0.001
# Share of all words from which a language has a constraint of its own.
SMALLEST_SHARE = 0.01
# Documents of one source, language and size among which one task picks those that get one copy more.
SLICE_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Words that each source should contribute.

    ``sizes`` has a row for each source (``source``, ``source_size``). Sources in code point
    order, null last, take the ``weights`` in turn and share the words of all sources by
    them. No target exceeds ``most`` times its source's size: what is above is shared again
    among the others. In the order of size by weight the sources that reach their limit come
    first, so sums over the sources before and after each one settle who does.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    limit = (most * F.col("source_size")).alias("limit")
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    levels = (sizes.select("source", "source_size", limit, turn.alias("weight"))
              .withColumn("level", left / F.sum("weight").over(onward)))
    # The first source below its limit has the level that holds for all such sources.
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                         F.struct(F.col("limit") / F.col("weight"), "level"))).over(everyone)["level"]
    return levels.withColumn("level", first).select(
        "source", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target"))


def _source_rates(words: np.ndarray, multipliers: np.ndarray, target: float, most: float) -> np.ndarray:
    """Rates ``min(most, exp(a + multiplier))`` of a source's languages, with the ``a`` that meets its target."""
    rates = np.where(words > 0, most, 0.0)
    free = words > 0
    while free.any():
        left = target - most * words[~free].sum()
        if left <= 0:
            return np.where(free, 0.0, rates)
        rates[free] = left * np.exp(multipliers[free]) / (words[free] @ np.exp(multipliers[free]))
        if not (above := free & (rates > most)).any():
            break
        rates[above] = most
        free &= ~above
    return rates


def balance(sources: DataFrame, wanted: np.ndarray, most: float) -> np.ndarray:
    """Multipliers of the languages for which the mix has about the ``wanted`` words of each.

    ``sources`` has a row for each source: ``words``, an array by language, and ``target``. Balancing
    seeks the rates closest to 1 in relative entropy under the constraints that each source
    makes its target and each language its share. A document's rate is then the exponential of
    its source's and its language's multiplier, up to ``most``. The dual is convex. Given the
    languages' multipliers, those of the sources follow one by one, so each Newton step sums the
    gradient and the curvature over all sources where they lie, and solves for the languages.

    Languages give way where both kinds of constraints cannot hold: SLACK times a multiplier is
    the share of its words by which a language may miss. Sources always make their targets.
    """
    n = len(wanted)

    def slopes(at: np.ndarray):
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((n + 1, n))  # the words taken, then the curvature
            for batch in batches:
                for words, target in zip(batch["words"], batch["target"]):
                    rates = _source_rates(words, at, target, most)
                    total[0] += words * rates
                    moving = np.where(rates < most, words * rates, 0.0)
                    if moving.sum():
                        total[1:] += np.diag(moving) - np.outer(moving, moving) / moving.sum()
            yield pd.DataFrame({"total": [total.ravel()]})
        return add

    at, best, least = np.zeros(n), np.zeros(n), np.inf
    for _ in range(NEWTON_STEPS if n > 1 else 0):
        parts = sources.select("words", "target").mapInPandas(slopes(at), "total array<double>")
        sums = parts.select(F.posexplode("total").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect()
        total = np.array([x for _, x in sorted(sums)]).reshape(n + 1, n)
        gradient = total[0] - wanted + SLACK * wanted * at
        if np.abs(gradient).sum() < least:
            best, least = at, np.abs(gradient).sum()
        if least <= 1e-6 * wanted.sum():
            break
        step = np.linalg.lstsq(total[1:] + SLACK * np.diag(wanted), gradient, rcond=None)[0]
        at = at - step / max(1.0, np.abs(step).max())  # a long step may overshoot where rates reach their limit
    return best


def _round_source(at: np.ndarray, most: float):
    """Whole copies of a source's documents by language and size, and how many of them get one more.

    From the largest size down, each group takes its share plus what the larger ones left
    over; a second pass lets small documents make up for the rest.
    """
    def copies(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["size", "kind"], ascending=False)
        sizes, n, kinds = groups["size"].to_numpy(float), groups["n"].to_numpy(), groups["kind"].to_numpy()
        rates = _source_rates(np.bincount(kinds, sizes * n, len(at)), at, groups["target"].iloc[0], most)[kinds]
        whole = np.floor(rates + 1e-9)  # a rate within rounding error of a whole number is that number
        part = np.where(rates - whole > 1e-9, rates - whole, 0.0)
        extra, owed = np.zeros(len(n), dtype="int64"), 0.0
        for i in np.flatnonzero((sizes > 0) & (part > 0)):
            extra[i] = min(n[i], max(0, round(part[i] * n[i] + owed / sizes[i])))
            owed += (part[i] * n[i] - extra[i]) * sizes[i]
        for i in np.flatnonzero((sizes > 0) & (part > 0)):
            more = min(n[i] - extra[i], max(-extra[i], int(owed / sizes[i])))
            extra[i] += more
            owed -= more * sizes[i]
        return groups.assign(whole=whole.astype("int64"), extra=extra)

    return copies


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", language: str = "lang",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add ``copies``: how often each document is in a mix that meets its sources' targets.

    The mix also keeps each language's share of all words, as far as the targets allow; see
    ``source_targets`` and ``balance``. Languages with less than SMALLEST_SHARE of the words, and a
    missing language, count as one. Further columns added: ``size`` (words), ``source_size``,
    ``target``; existing columns of these names are replaced. A document has the whole part of
    its rate as copies or one more, never over ``most``. A null source is one of its own, a null
    text has no words. Which documents get one copy more follows from a hash of id and text, so
    reruns agree and equal rows are treated alike.

    Rates are rounded on a table of distinct sizes for each source and language. The hash up to
    which its documents get a further copy is sought without their texts, in slices of bounded
    size, so texts only move to be joined with the result.
    """
    sized = docs.select(
        F.struct(*[c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]).alias("kept"),
        F.col(source).cast("string").alias("source"), F.coalesce(F.col(language).cast("string"), F.lit("")).alias("language"),
        word_count(F.col(text)).alias("size"), F.xxhash64(F.col(doc_id), F.col(text)).alias("draw"))
    keys = written(sized.drop("kept"), "mix-keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    spoken = (keys.where("language <> ''").groupBy("language").agg(F.sum("size").alias("words"))
              .where(F.col("words") >= max(1, SMALLEST_SHARE * total)).orderBy("language").collect())
    kind = F.array_position(F.array(F.lit(None).cast("string"), *[F.lit(row["language"]) for row in spoken]), F.col("language"))
    kind = F.greatest(F.lit(0), kind - 1).cast("int")  # 0: all other languages

    groups = written(keys.groupBy("source", kind.alias("kind"), "size").agg(F.count("*").alias("n")), "mix-sizes")
    words = lambda k: F.sum(F.when(F.col("kind") == k, F.col("size") * F.col("n")).otherwise(0)).cast("double")
    sources = written(groups.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.array(*map(words, range(len(spoken) + 1))).alias("words")), "mix-words")
    targets = written(source_targets(sources, weights, most), "mix-targets").withColumnRenamed("source", "of")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    mixed = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    wanted = np.array([0.0, *[row["words"] for row in spoken]])
    wanted[0] = total - wanted.sum()
    at = balance(sources.select("source", "words").join(targets, same_source), wanted * mixed / max(1, total), most)

    copies = written(groups.join(targets, same_source).drop("of").groupBy("source").applyInPandas(
        _round_source(at, most), "source string, kind int, size long, n long, source_size long, target double, whole long, extra long"), "mix-copies")
    copies = copies.select(*[F.col(c).alias(f"_{c}") for c in copies.columns])
    alike = F.col("source").eqNullSafe(F.col("_source")) & (kind == F.col("_kind")) & (F.col("size") == F.col("_size"))
    slice_of = F.pmod("draw", F.ceil(F.col("_n") / SLICE_ROWS)).cast("int")
    group = ["_source", "_kind", "_size"]
    within = Window.partitionBy(*group, "slice")
    last = (keys.join(copies.where("_extra > 0"), alike).withColumn("slice", slice_of)
            .withColumn("place", F.row_number().over(within.orderBy("draw")))
            .withColumn("share", F.round(F.col("_extra") * F.count("*").over(within) / F.col("_n")))
            .where("place = share").groupBy(*[F.col(c).alias(f"{c}_") for c in group]).agg(
                F.map_from_entries(F.collect_list(F.struct("slice", "draw"))).alias("last")))
    settled = written(copies.join(last, reduce(and_, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in group]), "left"), "mix-cuts")
    more = F.coalesce(F.col("draw") <= F.try_element_at("last", slice_of), F.lit(False)).cast("long")
    return sized.join(settled, alike).select("kept.*", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                                             (F.col("_whole") + more).alias("copies"))
