"""Typed records, label codes and position-aligned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def conform(df: DataFrame, schema: list[tuple[str, str]], required: tuple[str, ...] = ()) -> DataFrame:
    """View ``df`` as a typed record: the listed columns, cast, in order.

    A null in a ``required`` column fails the job with an error naming the column; the
    other columns are optional and may be null.
    """
    cols = []
    for name, dtype in schema:
        c = F.col(name).cast(dtype)
        if name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"required field {name} is null"))).otherwise(c)
        cols.append(c.cast(dtype).alias(name))
    return df.select(*cols)


def encode_labels(df: DataFrame, col: str, names: list[str], code: str = "label") -> DataFrame:
    """Add ``code``: the zero-based position of ``col`` in ``names``; an unknown name fails."""
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), F.col(col)) - 1
    checked = F.when(pos < 0, F.raise_error(F.concat(F.lit("unknown label: "), F.col(col).cast("string"))))
    return df.withColumn(code, checked.otherwise(pos).cast("int"))


def decode_labels(df: DataFrame, code: str, names: list[str], name: str = "label_name") -> DataFrame:
    """Add ``name``: the entry of ``names`` at position ``code``."""
    return df.withColumn(name, F.get(F.array(*[F.lit(n) for n in names]), F.col(code)))


def zip_by_position(left: DataFrame, right: DataFrame, pos: str = "pos") -> DataFrame:
    """Align two tables stored apart (features, labels, predictions) on an explicit position.

    A full outer equi-join on ``pos``; a position present on one side only fails the job.
    """
    l_cols = [c for c in left.columns if c != pos]
    r_cols = [c for c in right.columns if c != pos]
    lk = left.withColumn("_l", F.lit(True))
    rk = right.withColumn("_r", F.lit(True))
    joined = lk.join(rk, pos, "full")
    unmatched = F.col("_l").isNull() | F.col("_r").isNull()
    guard = F.when(unmatched, F.raise_error(F.concat(F.lit("unmatched position "), F.col(pos).cast("string"))))
    return joined.select(F.coalesce(guard, F.col(pos)).alias(pos), *l_cols, *r_cols)


def cast_and_clean(df: DataFrame, types: dict[str, str], required: tuple[str, ...] = (),
                   renames: dict[str, str] | None = None) -> DataFrame:
    """Cast columns with ``try_cast`` (a bad value becomes null), rename them, and drop
    rows whose ``required`` columns (new names) are null. Integer text must be an
    optional sign and digits; ``'1.5'`` is not an integer."""
    renames = renames or {}
    cols = []
    for c in df.columns:
        col = F.col(c)
        if c in types:
            t = types[c]
            col = F.trim(col.cast("string")).try_cast(t) if t in ("int", "bigint", "smallint", "tinyint") else col.try_cast(t)
        cols.append(col.alias(renames.get(c, c)))
    out = df.select(*cols)
    return out.dropna(subset=list(required)) if required else out


def filter_class(df: DataFrame, label: str, value) -> DataFrame:
    """Rows of one class; a null label belongs to no class."""
    return df.where(F.col(label) == F.lit(value))
