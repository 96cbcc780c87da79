"""Text-to-value parsing that never raises: a bad value becomes null."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c.cast("string"))


def parse_int32(col: Column | str) -> Column:
    """Parse text as a 32-bit signed integer: an optional sign and decimal digits.

    Surrounding white space is ignored. Forms such as ``'123.0'``, ``'x12'``, ``''``,
    ``'1e3'`` and ``'99999999999'`` (out of range) give null.
    """
    return _text(col).try_cast("int")


def parse_int64(col: Column | str) -> Column:
    """As :func:`parse_int32`, for 64-bit integers."""
    return _text(col).try_cast("bigint")
