"""Confusion counts of a score against a label at a ladder of thresholds.

A threshold ladder is ``i / divisor`` for a range of integers ``i``. Every row is
placed once on the ladder (the highest step its score reaches), the steps are counted
in one aggregate, and cumulative sums over the few steps give the counts at every
threshold. The input is read once however many thresholds are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def ladder_step(score: Column, lo: int, hi: int, divisor: float = 10.0) -> Column:
    """Largest ``i`` in ``[lo, hi]`` with ``i / divisor <= score``; ``lo - 1`` when none.

    The first guess ``floor(score * divisor)`` can be one off from rounding, so it is
    corrected by comparing with the exact double thresholds.
    """
    d = F.lit(float(divisor))
    k0 = F.floor(score * d).cast("bigint")
    k = (F.when((k0 + 1) / d <= score, k0 + 1)
         .when(k0 / d > score, k0 - 1)
         .otherwise(k0))
    return F.greatest(F.least(k, F.lit(hi)), F.lit(lo - 1))


def threshold_counts(scored: DataFrame, label: str, lo: int, hi: int, score: str = "score",
                     kind: str | None = None, divisor: float = 10.0,
                     kinds: tuple[str, ...] = ()) -> DataFrame:
    """tp, fp, fn, tn at every threshold ``i / divisor`` for ``lo <= i <= hi``.

    ``kind``, when given, names a column that separates independent score tables
    (one ladder each) and ``kinds`` lists its values. Output columns: [kind,] i, threshold, tp, fp, fn, tn.
    """
    keys = [kind] if kind else []
    step = ladder_step(F.col(score), lo, hi, divisor).alias("_step")
    counts = (scored.select(*keys, step, F.col(label).alias("_m"))
              .groupBy(*keys, "_step")
              .agg(F.count_if(F.col("_m")).alias("_pos"), F.count_if(~F.col("_m")).alias("_neg")))
    # The ladder itself (hi - lo + 2 rows per kind) so that empty steps still appear;
    # it is generated from the kinds, without another look at the scores.
    steps = F.explode(F.sequence(F.lit(lo - 1).cast("bigint"), F.lit(hi).cast("bigint"))).alias("_step")
    if kind:
        ladder = scored.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, kinds))).alias(kind)).select(kind, steps)
    else:
        ladder = scored.sparkSession.range(1).select(steps)
    full = (ladder.join(counts, on=[*keys, "_step"], how="left")
            .fillna(0, subset=["_pos", "_neg"]))
    at_or_above = (Window.partitionBy(*keys).orderBy(F.col("_step").desc())
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    everything = Window.partitionBy(*keys)
    table = full.select(
        *keys, "_step",
        F.sum("_pos").over(at_or_above).alias("tp"),
        F.sum("_neg").over(at_or_above).alias("fp"),
        F.sum("_pos").over(everything).alias("_all_pos"),
        F.sum("_neg").over(everything).alias("_all_neg"),
    )
    return (table.where(F.col("_step") >= lo)
            .select(*keys, F.col("_step").alias("i"),
                    (F.col("_step") / F.lit(float(divisor))).alias("threshold"),
                    F.col("tp").cast("bigint").alias("tp"),
                    F.col("fp").cast("bigint").alias("fp"),
                    (F.col("_all_pos") - F.col("tp")).cast("bigint").alias("fn"),
                    (F.col("_all_neg") - F.col("fp")).cast("bigint").alias("tn")))


def crosstab(scored: DataFrame, label: str, threshold: float, score: str = "score") -> DataFrame:
    """Two rows, ``above`` true and false (score >= threshold), with matches and misses."""
    above = F.col(score) >= F.lit(float(threshold))
    m = F.col(label)
    wide = scored.agg(F.count_if(above & m).alias("a_m"), F.count_if(above & ~m).alias("a_x"),
                      F.count_if(~above & m).alias("b_m"), F.count_if(~above & ~m).alias("b_x"))
    rows = F.array(
        F.struct(F.lit(True).alias("above"), F.col("a_m").alias("matches"), F.col("a_x").alias("misses")),
        F.struct(F.lit(False).alias("above"), F.col("b_m").alias("matches"), F.col("b_x").alias("misses")),
    )
    return wide.select(F.inline(rows))


def best_threshold(scored: DataFrame, label: str, start: int, end: int, max_fn: int = 100,
                   score: str = "score", divisor: float = 10.0) -> DataFrame:
    """Greedy threshold search over ``i / divisor`` for ``start <= i < end``.

    Candidates are tried in increasing order. One is accepted when its false negatives
    are at most ``max_fn`` and its false positives are strictly below those of the
    previously accepted one; the first candidate not accepted ends the search. The
    result is the last accepted candidate (``found`` true) or 0.0 (``found`` false),
    with the crosstab at that threshold. This is a greedy rule, not a global optimum.
    """
    lo = min(start, 0)
    table = threshold_counts(scored, label, lo, end - 1, score=score, divisor=divisor)
    order = Window.orderBy("i")
    cand = table.where((F.col("i") >= start) & (F.col("i") < end))
    prev_fp = F.lag("fp").over(order)
    ok = (F.col("fn") <= max_fn) & (prev_fp.isNull() | (F.col("fp") < prev_fp))
    cand = cand.withColumn("_ok", ok.cast("int"))
    cand = cand.withColumn("_prefix_ok", F.min("_ok").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    chosen = cand.agg(F.max(F.when(F.col("_prefix_ok") == 1, F.col("i"))).alias("_chosen"))
    chosen = chosen.select(F.coalesce("_chosen", F.lit(0)).alias("_i"),
                           F.col("_chosen").isNotNull().alias("found"))
    return (table.join(chosen, table["i"] == chosen["_i"])
            .select(F.col("threshold"), "found", "tp", "fp", "fn", "tn"))
