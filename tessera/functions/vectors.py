"""Vector checks and distances over ``ARRAY<DOUBLE>`` columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_vector(col: Column | str, width: int) -> Column:
    """True when the array is non-null, has ``width`` entries and none is null or NaN."""
    v = _c(col)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x))
    return v.isNotNull() & (F.size(v) == width) & ~bad


def squared_l2(a: Column | str, b: Column | str) -> Column:
    """Sum of squared position-wise differences of two equal-length arrays."""
    diffs = F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def l1(a: Column | str, b: Column | str) -> Column:
    """Sum of absolute position-wise differences of two equal-length arrays."""
    diffs = F.zip_with(_c(a), _c(b), lambda x, y: F.abs(x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def select_positions(col: Column | str, indices: list[int]) -> Column:
    """Project the zero-based ``indices`` of an array column, in the given order."""
    v = _c(col)
    return F.array(*[v[i] for i in indices])
