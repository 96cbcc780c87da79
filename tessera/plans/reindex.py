"""Re-indexing jobs over the ``permutations`` and ``sparse_entries`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.bandwidth import reduce_bandwidth
from tessera.operators.reindex import (combine_entries, invert, remap_ids, reorder_matrix,
                                       reorder_rows, reorder_vector, require_valid,
                                       validate_mappings)
from tessera.session import read_table, scratch_path

# Mapping applied to row positions, and mapping applied to column ids.
ROW_MAPPING = 1
COLUMN_MAPPING = 2


def permutation_validate(spark: SparkSession, base: str) -> DataFrame:
    """Whether each mapping is one-to-one on 0..n-1."""
    return validate_mappings(read_table(spark, base, "permutations"))


def permutation_inverse(spark: SparkSession, base: str) -> DataFrame:
    """Inverse of every valid mapping (invalid mappings are left out)."""
    inv, _bad = invert(read_table(spark, base, "permutations"))
    return inv


def permutation_invalid(spark: SparkSession, base: str) -> DataFrame:
    """The mappings that cannot be inverted, with their size."""
    _inv, bad = invert(read_table(spark, base, "permutations"))
    return bad.select("perm_id", "n")


def sparse_matrix_build(spark: SparkSession, base: str) -> DataFrame:
    """One entry per matrix cell, repeated cells summed."""
    return combine_entries(read_table(spark, base, "sparse_entries"))


def permutation_remap_ids(spark: SparkSession, base: str) -> DataFrame:
    """Column ids of the matrix entries mapped through mapping 2."""
    mapping = require_valid(read_table(spark, base, "permutations"), COLUMN_MAPPING)
    entries = read_table(spark, base, "sparse_entries").select("row_id", "col_id", "value")
    return remap_ids(entries, "col_id", mapping)


def permutation_reorder_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the matrix reordered so that new row i is old row p(i)."""
    mapping = require_valid(read_table(spark, base, "permutations"), ROW_MAPPING)
    entries = read_table(spark, base, "sparse_entries").select("row_id", "col_id", "value")
    return reorder_rows(entries, "row_id", mapping)


def permutation_reorder_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Symmetric permutation B[i, j] = A[p(i), p(j)] of the combined matrix."""
    mapping = require_valid(read_table(spark, base, "permutations"), ROW_MAPPING)
    a = combine_entries(read_table(spark, base, "sparse_entries")).drop("n_entries")
    return reorder_matrix(a, mapping)


def permutation_reorder_vector(spark: SparkSession, base: str) -> DataFrame:
    """Row sums of the matrix as a dense vector over mapping 1's positions, reordered."""
    mapping = require_valid(read_table(spark, base, "permutations"), ROW_MAPPING)
    sums = (read_table(spark, base, "sparse_entries").groupBy(F.col("row_id").alias("pos"))
            .agg(F.sum("value").alias("value")))
    return reorder_vector(sums, mapping)


def _narrowed(spark: SparkSession, base: str) -> str:
    """Folder of the mapping that narrows the matrix over mapping 1's positions, and of its report."""
    path = scratch_path(spark, "narrowed")
    n = read_table(spark, base, "permutations").where(F.col("perm_id") == ROW_MAPPING).count()
    reduce_bandwidth(read_table(spark, base, "sparse_entries").select("row_id", "col_id", "value"), n, path)
    return path


def permutation_reduce_bandwidth(spark: SparkSession, base: str) -> DataFrame:
    """Mapping that narrows the band of the matrix around its diagonal."""
    return spark.read.parquet(f"{_narrowed(spark, base)}/mapping")


def permutation_bandwidth_report(spark: SparkSession, base: str) -> DataFrame:
    """Largest distance of an entry from the diagonal before and after narrowing."""
    return spark.read.parquet(f"{_narrowed(spark, base)}/bandwidth")


# Expected-result SQL (DuckDB dialect) for the tests.
VALIDATE_SQL = """
SELECT perm_id, count(*)::BIGINT AS n,
  count(DISTINCT new_pos) = count(*) AND min(new_pos) = 0 AND max(new_pos) = count(*) - 1
  AND count(DISTINCT old_pos) = count(*) AND min(old_pos) = 0 AND max(old_pos) = count(*) - 1 AS valid
FROM permutations GROUP BY perm_id
"""

INVERSE_SQL = f"""
SELECT perm_id, old_pos AS new_pos, new_pos AS old_pos FROM permutations
WHERE perm_id IN (SELECT perm_id FROM ({VALIDATE_SQL}) WHERE valid)
"""

SPARSE_BUILD_SQL = """
SELECT row_id, col_id, sum(value) AS value, count(*)::BIGINT AS n_entries
FROM sparse_entries GROUP BY row_id, col_id
"""

REMAP_IDS_SQL = """
SELECT s.row_id, p.old_pos AS col_id, s.value
FROM sparse_entries s JOIN permutations p ON p.perm_id = 2 AND p.new_pos = s.col_id
"""

REORDER_ROWS_SQL = """
SELECT p.new_pos AS row_id, s.col_id, s.value
FROM sparse_entries s JOIN permutations p ON p.perm_id = 1 AND p.old_pos = s.row_id
"""

REORDER_MATRIX_SQL = f"""
SELECT pr.new_pos AS row_id, pc.new_pos AS col_id, a.value
FROM ({SPARSE_BUILD_SQL}) a
JOIN permutations pr ON pr.perm_id = 1 AND pr.old_pos = a.row_id
JOIN permutations pc ON pc.perm_id = 1 AND pc.old_pos = a.col_id
"""

REORDER_VECTOR_SQL = """
SELECT p.new_pos AS pos, coalesce(v.value, 0.0) AS value
FROM permutations p
LEFT JOIN (SELECT row_id, sum(value) AS value FROM sparse_entries GROUP BY row_id) v
  ON v.row_id = p.old_pos
WHERE p.perm_id = 1
"""
INVALID_SQL = f"SELECT perm_id, n FROM ({VALIDATE_SQL}) WHERE NOT valid"
