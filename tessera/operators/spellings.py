"""Names that are spellings of the same name: equal, or one slip of the pen apart."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from tessera.session import written

# Shorter names only match when they are equal.
MIN_CHARS = 8


@F.pandas_udf(StringType())
def compared_name(names: pd.Series) -> pd.Series:
    """A name in Unicode NFC and lower case, with single spaces and none at its ends."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()), na_action="ignore")


def _gaps(name: Column) -> Column:
    """``name`` as it is, at place 0, and without each of its characters: ``text``, ``place`` and ``letter`` left out.

    Two names one slip apart have a common text. A replaced character has the same place in both;
    of two swapped ones, a letter has neighbouring places; a missing one leaves the shorter name as it is.
    """
    without = lambda i: F.struct(F.overlay(name, F.lit(""), i, 1).alias("text"), i.alias("place"), F.substring(name, i, F.lit(1)).alias("letter"))
    whole = F.struct(name.alias("text"), F.lit(0).alias("place"), F.lit("").alias("letter"))
    return F.concat(F.array(whole), F.transform(F.sequence(F.lit(1), F.length(name)), without))


def best_spellings(named: DataFrame) -> DataFrame:
    """``(bad_id, bad_name, good_id)``: artists with a more played artist of almost the same name.

    ``named`` has ``artist_id`` (each once), ``name`` and ``plays``. Two names are alike when
    they are equal once :func:`compared_name` is applied, or when both have at least
    MIN_CHARS characters and differ by one inserted, missing or replaced character or by one
    swap of neighbours. Equally played artists are ordered by id, the lower one first. Null
    and blank names match nothing.

    Artists meet under their names with a character left out, and only the best one there is passed
    on, so no pairs are listed however many artists share a name.
    """
    rows = written(named.select("artist_id", "name", compared_name("name").alias("key"), F.struct(
        "plays", (-F.col("artist_id").cast("long")).alias("order")).alias("own")), "compared-names").where("key <> ''")
    names = rows.groupBy("key").agg(F.max("own").alias("best"))
    met = names.where(F.length("key") >= MIN_CHARS).select("best", F.inline(_gaps(F.col("key"))))
    text, is_whole = Window.partitionBy("text"), F.col("place") == 0
    swapped = F.max("best").over(Window.partitionBy("text", "letter").orderBy("place").rangeBetween(-1, 1))
    replaced = F.max("best").over(Window.partitionBy("text", "place"))
    shorter = F.max(F.when(is_whole, F.col("best"))).over(text)
    longer = F.when(is_whole, F.max("best").over(text))
    near = met.select("*", F.greatest(swapped, replaced, shorter, longer).alias("other")).where("other > best").select(
        F.overlay("text", "letter", "place", 0).alias("key"), F.col("other").alias("best"))
    best = names.union(near).groupBy("key").agg(F.max("best").alias("best"))
    return rows.join(best, "key").where(F.col("best") > F.col("own")).select(
        F.col("artist_id").alias("bad_id"), F.col("name").alias("bad_name"), (-F.col("best.order")).cast("int").alias("good_id"))
