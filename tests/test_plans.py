"""Plan and property checks: built-in expressions only, and answers that do not depend
on how the input is partitioned."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tessera.operators.ranking import global_rank
from tessera.operators.splits import shuffled_split
from tessera.operators.thresholds import threshold_counts
from tessera.plans import linkage, messages, recommend, reindex, wine


@pytest.mark.parametrize("fn", [
    linkage.linkage_threshold_sweep, linkage.linkage_profile_pivot, recommend.plays_resolve_aliases,
    recommend.artist_listeners_approx, reindex.permutation_reorder_matrix, messages.listens_parse,
    messages.messages_schema_profile, wine.wine_feature_sweep,
])
def test_no_row_at_a_time_python(spark, sf01, fn):
    plan = fn(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=60), st.integers(1, 7))
def test_global_rank_ignores_partitioning(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    a = {r["id"]: r["rank"] for r in global_rank(df, [F.col("v"), F.col("id")]).collect()}
    b = {r["id"]: r["rank"] for r in global_rank(df.repartition(parts), [F.col("v"), F.col("id")],
                                                  num_partitions=parts).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(values) + 1))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.booleans()), min_size=1, max_size=40), st.integers(1, 5))
def test_threshold_counts_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(s / 10.0, m) for s, m in rows], "score double, is_match boolean")
    a = sorted(map(tuple, threshold_counts(df, "is_match", 0, 50).collect()))
    b = sorted(map(tuple, threshold_counts(df.repartition(parts), "is_match", 0, 50).collect()))
    assert a == b
    assert all(r[2] + r[3] + r[4] + r[5] == len(rows) for r in a)


def test_given_order_reproduces_split(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "sample_id long")
    order = spark.createDataFrame([(i, 9 - i) for i in range(10)], "sample_id long, rank long")
    got = {r["sample_id"]: r["split"] for r in shuffled_split(df, "sample_id", (1, 2), order=order).collect()}
    assert {k for k, v in got.items() if v == "train"} == {5, 6, 7, 8, 9}


def test_number_rows_in_file_order(spark, tmp_path):
    from tessera.operators.ranking import number_rows
    path = str(tmp_path / "t")
    spark.range(0, 5000, numPartitions=7).write.parquet(path)
    df = spark.read.parquet(path)
    got = [(r["id"], r["row_no"]) for r in number_rows(df).collect()]
    assert sorted(n for _, n in got) == list(range(1, 5001))
    again = dict((r["id"], r["row_no"]) for r in number_rows(df).collect())
    assert dict(got) == again


def test_rank_partitions_grow_with_size(spark, sf01):
    from tessera.operators.ranking import RANK_PARTITION_BYTES, rank_partitions
    small = spark.range(10)
    assert rank_partitions(small) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    big = spark.range(0, 10**12)  # planned, never run: the estimate alone decides
    assert rank_partitions(big) >= 8 * 10**12 // RANK_PARTITION_BYTES // 2
