"""Index mappings (permutations) as tables, and re-indexing of vectors and sparse matrices.

A mapping is a table of rows ``(new_pos, old_pos)`` meaning ``p(new_pos) = old_pos``:
the entry at new position ``i`` comes from old position ``p(i)``. Every operation is a
join on a position column, so nothing is held in one task whatever the size of the
mapping; a skewed row (many matrix entries in one row) is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


class InvalidMappingError(ValueError):
    """Raised when a mapping is not one-to-one on 0..n-1 or a position has no mapping."""


def validate_mappings(perms: DataFrame, key: str = "perm_id", new: str = "new_pos",
                      old: str = "old_pos") -> DataFrame:
    """One row per mapping: ``n`` rows and ``valid``.

    A mapping is valid when its new positions and its old positions are each exactly
    0..n-1, every value once. Out-of-range values make it invalid, not an error.
    The distinct counts are two-level aggregations, so one huge mapping is spread
    over many tasks.
    """
    stats = perms.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(new).alias("_dn"), F.min(new).alias("_mn"), F.max(new).alias("_xn"),
        F.count_distinct(old).alias("_do"), F.min(old).alias("_mo"), F.max(old).alias("_xo"),
    )
    n = F.col("n")
    valid = ((F.col("_dn") == n) & (F.col("_mn") == 0) & (F.col("_xn") == n - 1)
             & (F.col("_do") == n) & (F.col("_mo") == 0) & (F.col("_xo") == n - 1))
    return stats.select(F.col(key), n, valid.alias("valid"))


def split_valid(perms: DataFrame, key: str = "perm_id") -> tuple[DataFrame, DataFrame]:
    """(rows of valid mappings, validation rows of invalid mappings)."""
    checks = validate_mappings(perms, key)
    good = perms.join(checks.where("valid").select(key), key, "left_semi")
    return good, checks.where(~F.col("valid"))


def identity_mapping(spark, n: int) -> DataFrame:
    """The identity mapping on 0..n-1."""
    return spark.range(n).select(F.col("id").alias("new_pos"), F.col("id").alias("old_pos"))


def invert(perms: DataFrame, key: str = "perm_id") -> tuple[DataFrame, DataFrame]:
    """Inverse of every valid mapping, and the invalid mappings that were not inverted."""
    good, bad = split_valid(perms, key)
    inv = good.select(key, F.col("old_pos").alias("new_pos"), F.col("new_pos").alias("old_pos"))
    return inv, bad


def require_valid(perms: DataFrame, perm_id: int, key: str = "perm_id") -> DataFrame:
    """The rows ``(new_pos, old_pos)`` of one mapping; raises when it is invalid or absent.

    The check is one aggregate over that mapping only.
    """
    one = perms.where(F.col(key) == perm_id).select("new_pos", "old_pos")
    row = validate_mappings(one.withColumn(key, F.lit(perm_id)), key).first()
    if row is None or not row["valid"]:
        raise InvalidMappingError(f"mapping {perm_id} is not one-to-one on 0..n-1")
    return one


def _mapped(col: str, what: str):
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(f"no mapping for {what}"))).otherwise(F.col(col))


def remap_ids(df: DataFrame, column: str, mapping: DataFrame | None, inverse: bool = False) -> DataFrame:
    """Replace ``column`` by ``p(column)`` (or ``p^-1(column)`` with ``inverse``).

    No mapping means the identity. The job fails when a value has no mapping: the error
    is raised while the rows are produced, so a writer of the result writes nothing.
    """
    if mapping is None:
        return df
    src, dst = ("old_pos", "new_pos") if inverse else ("new_pos", "old_pos")
    m = mapping.select(F.col(src).alias("_from"), F.col(dst).alias("_to"))
    joined = df.join(m, F.col(column) == F.col("_from"), "left")
    out = [(_mapped("_to", column).alias(column) if c == column else F.col(c)) for c in df.columns]
    return joined.select(*out)


def reorder_rows(df: DataFrame, pos: str, mapping: DataFrame) -> DataFrame:
    """New row ``i`` is old row ``p(i)``: each row at ``pos = p(i)`` moves to ``i``."""
    return remap_ids(df, pos, mapping, inverse=True)


def reorder_matrix(entries: DataFrame, mapping: DataFrame, row: str = "row_id",
                   col: str = "col_id") -> DataFrame:
    """``B[i, j] = A[p(i), p(j)]`` for a square sparse matrix given as (row, col, value)."""
    return reorder_rows(reorder_rows(entries, row, mapping), col, mapping)


def reorder_vector(values: DataFrame, mapping: DataFrame, pos: str = "pos",
                   value: str = "value") -> DataFrame:
    """``w[i] = v[p(i)]`` over the positions of the mapping; a missing entry of v is 0.0."""
    v = values.select(F.col(pos).alias("_p"), F.col(value).alias("_v"))
    joined = mapping.join(v, mapping["old_pos"] == F.col("_p"), "left")
    return joined.select(F.col("new_pos").alias(pos), F.coalesce("_v", F.lit(0.0)).alias(value))


def combine_entries(entries: DataFrame, row: str = "row_id", col: str = "col_id",
                    value: str = "value") -> DataFrame:
    """One entry per cell: values of repeated cells summed, with their number of entries."""
    return entries.groupBy(row, col).agg(F.sum(value).alias(value),
                                         F.count(F.lit(1)).alias("n_entries"))
