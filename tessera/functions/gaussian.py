"""Gaussian log-density expressions and an arg-max over per-class scores.

Model parameters enter as literals: a fitted model is a handful of numbers per class,
so scoring a row is a projection that stays inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

LN_2PI = math.log(2.0 * math.pi)


def log_pdf_1d(x: Column, mean: float, var: float) -> Column:
    """``-ln(2 pi var)/2 - (x - mean)^2 / (2 var)``."""
    d = x - F.lit(float(mean))
    return F.lit(-0.5 * math.log(2.0 * math.pi * var)) - d * d / F.lit(2.0 * var)


def log_pdf_2d(x: Column, y: Column, mx: float, my: float, a: float, b: float, c: float) -> Column:
    """Bivariate normal log-density for covariance ``[[a, b], [b, c]]`` (``ac - b^2 > 0``)."""
    det = a * c - b * b
    dx = x - F.lit(float(mx))
    dy = y - F.lit(float(my))
    quad = (F.lit(c) * dx * dx - F.lit(2.0 * b) * dx * dy + F.lit(a) * dy * dy) / F.lit(2.0 * det)
    return F.lit(-LN_2PI - 0.5 * math.log(det)) - quad


def argmax_label(scores: list[tuple[int, Column]]) -> Column:
    """Label with the highest score; ties go to the lowest label; null scores are skipped.

    Null when there is no candidate or every score is null.
    """
    if not scores:
        return F.lit(None).cast("int")
    structs = [F.when(s.isNotNull(), F.struct(s.alias("s"), F.lit(-int(lab)).alias("neg")))
               for lab, s in scores]
    best = structs[0] if len(structs) == 1 else F.greatest(*structs)
    return (-best.getField("neg")).cast("int")
