"""Values that only look right, and groups without rows. All rows are made up."""

import math

from pyspark.sql import functions as F

from tessera.operators.evaluation import error_rate
from tessera.operators.neighbors import nearest_neighbors
from tessera.operators.splits import hash_key, shuffled_split
from tessera.plans.linkage import pairs, score_histogram, threshold_sweep
from tessera.sources.files import parse_delimited_lines


def test_only_decimal_numbers_parse(spark):
    lines = spark.createDataFrame([(x,) for x in ("1.5", "-2e3", " .5 ", "1.5d", "1.5f", "0x1p3", "x")], "value string")
    parsed = parse_delimited_lines(lines, [("n", "double")])
    assert sorted(r["n"] for r in parsed.rows.collect()) == [-2000.0, 0.5, 1.5]
    assert parsed.rejected.count() == 4


def test_infinite_values_have_neighbours(spark):
    vectors = "id long, v array<double>"
    queries = spark.createDataFrame([(1, [math.inf, 0.0]), (2, [0.0, 1.0])], vectors)
    near = spark.createDataFrame([(10, [0.0, 0.0]), (11, [math.inf, 0.0]), (12, [0.0, 2.0])], vectors)
    for metric in ("l2", "l1"):
        got = nearest_neighbors(queries, near, metric, id_col="id", vec_col="v").collect()
        assert {r[0]: r["nn_id"] for r in got}[2] == 10 and len(got) == 2


def test_error_of_no_rows(spark):
    none = spark.createDataFrame([], "metric string, actual int, predicted int")
    got = error_rate(none, by=("metric",), by_values=["l1", "l2"]).collect()
    assert sorted(map(tuple, got)) == [("l1", 0, 0, None), ("l2", 0, 0, None)]


def test_split_cuts_where_a_sort_would(spark):
    rows = spark.range(25_000).withColumnRenamed("id", "n")
    ranked = [r["n"] for r in rows.orderBy(hash_key("n"), "n").collect()]
    train = {r["n"] for r in shuffled_split(rows, "n").where("split = 'train'").collect()}
    assert train == set(ranked[:math.floor(25_000 * 130 / 178 + 0.5)])
    assert shuffled_split(rows.limit(0), "n").count() == 0


def test_scores_fall_into_the_bin_of_their_threshold(spark, sf01):
    table = pairs(spark, sf01)
    null = [F.lit(None).cast(t).alias(c) for c, t in table.dtypes if c not in ("cmp_lname_c1", "is_match")]
    made = spark.createDataFrame([(0.3, True), (0.6, False), (0.7, True)], "cmp_lname_c1 double, is_match boolean").select("*", *null)
    bins = score_histogram(made).where("score_kind = 'additive'").collect()
    assert sorted((r["bin"], r["bin_lo"]) for r in bins) == [(3, 0.3), (6, 0.6), (7, 0.7)]
    empty = threshold_sweep(made.limit(0)).collect()
    assert len(empty) == 213 and {(r["tp"], r["fp"], r["fn"], r["tn"]) for r in empty} == {(0, 0, 0, 0)}
