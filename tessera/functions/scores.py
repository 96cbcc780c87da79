"""Record-linkage pair scores built from field-comparison columns.

Terms are added as doubles from left to right, a missing comparison counting as zero,
so that a score can land exactly on a threshold the same way every time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

# The comparison fields summed by the additive score, in the order they are added.
ADDITIVE_FIELDS = ("cmp_lname_c1", "cmp_plz", "cmp_by", "cmp_bd", "cmp_bm")


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def additive_score(fields: tuple[str, ...] | list[str] = ADDITIVE_FIELDS) -> Column:
    """Sum of the comparison fields, null as 0, added left to right."""
    terms = [_zero_if_null(f) for f in fields]
    return reduce(lambda acc, term: acc + term, terms)


def score_with_penalty(base: Column, on: str = "cmp_sex", penalty: float = 1.0) -> Column:
    """``base`` minus ``penalty`` when ``on`` is 0; a null or 1 takes nothing off."""
    return base + F.when(F.col(on) == 0, F.lit(-float(penalty))).otherwise(F.lit(0.0))


def score_with_bonus(base: Column, gate: str = "cmp_lname_c1", cutoff: float = 0.8,
                     bonus: str = "cmp_fname_c1") -> Column:
    """``base`` plus ``bonus`` (null as 0) when ``gate`` is strictly above ``cutoff``."""
    return base + F.when(F.col(gate) > F.lit(float(cutoff)), _zero_if_null(bonus)).otherwise(F.lit(0.0))


def score_expr(kind: str) -> Column:
    """The named scoring rule: ``additive``, ``sex_penalty`` or ``name_bonus``."""
    base = additive_score()
    if kind == "additive":
        return base
    if kind == "sex_penalty":
        return score_with_penalty(base)
    if kind == "name_bonus":
        return score_with_bonus(base)
    raise ValueError(f"unknown score kind {kind!r}")


SCORE_KINDS = ("additive", "sex_penalty", "name_bonus")
