"""Orthopaedic diagnosis by nearest neighbour over six unscaled measurements.

Rows keep the order of the source file (exam id order); the test set is two fixed
ranges of that order, rescaled to the length of the table. Neighbour search is the
exact search in cells of :mod:`tessera.operators.cells`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.cells import nearest_by_cells
from tessera.operators.evaluation import class_distribution, class_outcomes, confusion_matrix, disagreement, error_rate
from tessera.operators.neighbors import METRICS
from tessera.operators.splits import concat_slices, range_split, row_positions
from tessera.session import read_table, written

MEASUREMENTS = ["m1", "m2", "m3", "m4", "m5", "m6"]
# Class names in code order: NO = 0, DH = 1, SL = 2.
CLASS_NAMES = ["NO", "DH", "SL"]
# Test ranges on the 310-row scale of the original file, half-open.
FILE_ROWS = 310
TEST_RANGES = [(20, 40), (188, 230)]


def load_labels(exams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(coded rows, set-aside rows).

    Coded rows: ``exam_id, pos, features, label, label_name``; ``pos`` is the row's
    zero-based place in exam id order among all rows. A diagnosis is trimmed and
    upper-cased; a null or unknown one is set aside with the row.
    """
    positioned = row_positions(exams, "exam_id")
    name = F.upper(F.btrim("diagnosis", F.lit(" \t\n\x0b\x0c\r")))
    code = (F.array_position(F.array(*[F.lit(n) for n in CLASS_NAMES]), name) - 1).cast("int")
    staged = positioned.select("exam_id", "pos", F.array(*MEASUREMENTS).alias("features"),
                               F.when(code >= 0, code).alias("label"), name.alias("label_name"), "diagnosis")
    rows = staged.where(F.col("label").isNotNull()).drop("diagnosis")
    rejected = staged.where(F.col("label").isNull()).select("exam_id", "pos", "diagnosis")
    return rows, rejected


def split_exams(exams: DataFrame) -> DataFrame:
    """Coded rows with ``q`` (position on the file scale) and ``split``."""
    n = exams.count()
    rows, _rejected = load_labels(exams)
    return range_split(rows, "pos", n, TEST_RANGES, FILE_ROWS)


def _split(spark: SparkSession, base: str) -> DataFrame:
    return split_exams(read_table(spark, base, "spine_exams"))


def spine_load_labels(spark: SparkSession, base: str) -> DataFrame:
    """Exams with file position, measurement vector and class code (unknown codes set aside)."""
    rows, _ = load_labels(read_table(spark, base, "spine_exams"))
    return rows


def spine_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Exams left out of classification, with their diagnosis as given and why."""
    _, rejected = load_labels(read_table(spark, base, "spine_exams"))
    return rejected.select("exam_id", "diagnosis", F.when(F.col("diagnosis").isNull(), "null").otherwise("unknown").alias("reason"))


def spine_split_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Training or test set of every exam by fixed ranges of the file order."""
    return _split(spark, base).select("exam_id", "pos", "split")


def spine_concat_slices(spark: SparkSession, base: str) -> DataFrame:
    """The two test slices stacked in order and numbered afresh."""
    test = _split(spark, base).where(F.col("split") == "test")
    return concat_slices(test, "pos", TEST_RANGES).select("exam_id", F.col("slice").cast("int"), "new_pos")


def spine_split_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Exams and share per diagnosis in the training and test sets."""
    return class_distribution(_split(spark, base), "label_name", by=("split",)).select(
        "split", "label_name", "n", "share")


def nearest(split: DataFrame, metric: str) -> DataFrame:
    """Exact nearest training exam of every test exam under ``metric``."""
    split = written(split, "spine-split")
    test = split.where(F.col("split") == "test")
    train = split.where(F.col("split") == "train")
    return nearest_by_cells(test, train, (metric,), id_col="exam_id").select("exam_id", "nn_id", "distance")


def spine_nearest_l2(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest training exam of every test exam, Euclidean distance."""
    return nearest(_split(spark, base), "l2")


def spine_nearest_l1(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest training exam of every test exam, city-block distance."""
    return nearest(_split(spark, base), "l1")


def predictions(split: DataFrame) -> DataFrame:
    """Long form ``(metric, exam_id, actual, predicted)`` for both metrics."""
    split = written(split, "spine-split")
    test, train = (split.where(F.col("split") == name) for name in ("test", "train"))
    found = nearest_by_cells(test, train, METRICS, id_col="exam_id", label="label")
    asked = test.select(F.explode(F.array(*map(F.lit, METRICS))).alias("metric"), "exam_id",
                        F.col("label").alias("actual"), "label_name")
    return asked.join(found, ["metric", "exam_id"], "left").select(
        "metric", "exam_id", "actual", "label_name", F.col("nn_label").alias("predicted"))


def written_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Per-row predictions of both metrics, written to a table and read back."""
    return written(predictions(_split(spark, base)), "spine-predictions")


def spine_nn_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Whole spine job: predictions written, then confusion counts per metric for all codes."""
    pred = written_predictions(spark, base)
    codes = spark.range(len(CLASS_NAMES)).select(F.col("id").cast("int").alias("label"))
    return confusion_matrix(pred, codes, by=("metric",), by_values=list(METRICS))


def spine_nn_error(spark: SparkSession, base: str) -> DataFrame:
    """Error rate of the nearest-neighbour classifier per metric."""
    pred = predictions(_split(spark, base))
    return error_rate(pred, by=("metric",), by_values=list(METRICS)).select("metric", "n_test", "n_wrong", "error_rate")


def spine_class_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Right and wrong predictions per diagnosis and metric."""
    pred = predictions(_split(spark, base))
    return class_outcomes(pred, by=("metric",), name="label_name")


def spine_l1_l2_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Test exams on which the two metrics predict different diagnoses."""
    pred = predictions(_split(spark, base))
    wide = (pred.groupBy("exam_id").agg(F.max(F.when(F.col("metric") == "l2", F.col("predicted"))).alias("p2"),
                                        F.max(F.when(F.col("metric") == "l1", F.col("predicted"))).alias("p1")))
    return disagreement(wide, "p2", "p1")


# Expected-result SQL (DuckDB dialect) for the tests.
_LOAD_SQL = f"""
SELECT exam_id, (row_number() OVER (ORDER BY exam_id) - 1)::BIGINT AS pos, [m1, m2, m3, m4, m5, m6] AS features,
  upper(trim(diagnosis)) AS label_name, count(*) OVER () AS n
FROM spine_exams
"""
SPLIT_SQL = f"""
WITH l AS ({_LOAD_SQL}), q AS (SELECT *, floor(pos * {FILE_ROWS} / n)::BIGINT AS q FROM l)
SELECT exam_id, pos, CASE WHEN (q >= 20 AND q < 40) OR (q >= 188 AND q < 230) THEN 'test' ELSE 'train' END AS split,
  features, label_name, q,
  CASE label_name WHEN 'NO' THEN 0 WHEN 'DH' THEN 1 WHEN 'SL' THEN 2 END AS label
FROM q WHERE label_name IN ('NO', 'DH', 'SL')
"""
SPLIT_RANGES_SQL = f"SELECT exam_id, pos, split FROM ({SPLIT_SQL})"
CONCAT_SQL = f"""
SELECT exam_id, CASE WHEN q < 40 THEN 1 ELSE 2 END AS slice,
  (row_number() OVER (ORDER BY CASE WHEN q < 40 THEN 1 ELSE 2 END, pos) - 1)::BIGINT AS new_pos
FROM ({SPLIT_SQL}) WHERE split = 'test'
"""
NEAREST_L2_SQL = f"""
WITH s AS ({SPLIT_SQL})
SELECT q.exam_id, t.exam_id AS nn_id, list_distance(q.features, t.features) AS distance
FROM s q JOIN s t ON q.split = 'test' AND t.split = 'train'
QUALIFY row_number() OVER (PARTITION BY q.exam_id ORDER BY list_distance(q.features, t.features), t.exam_id) = 1
"""
NEAREST_L1_SQL = f"""
WITH s AS ({SPLIT_SQL}),
d AS (SELECT q.exam_id, t.exam_id AS nn_id,
        list_sum(list_transform(list_zip(q.features, t.features), lambda z: abs(z[1] - z[2]))) AS distance
      FROM s q JOIN s t ON q.split = 'test' AND t.split = 'train')
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY distance, nn_id) = 1
"""
LOAD_LABELS_SQL = f"SELECT exam_id, pos, features, label, label_name FROM ({SPLIT_SQL})"
SPLIT_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT split, label_name, count(*)::BIGINT AS n FROM ({SPLIT_SQL}) GROUP BY split, label_name)
SELECT split, label_name, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""
_PRED_SQL = f"""
WITH s AS ({SPLIT_SQL}),
n2 AS ({NEAREST_L2_SQL}), n1 AS ({NEAREST_L1_SQL})
SELECT 'l2' AS metric, q.exam_id, q.label AS actual, q.label_name, t.label AS predicted
FROM s q LEFT JOIN n2 ON n2.exam_id = q.exam_id LEFT JOIN s t ON t.exam_id = n2.nn_id WHERE q.split = 'test'
UNION ALL
SELECT 'l1', q.exam_id, q.label, q.label_name, t.label
FROM s q LEFT JOIN n1 ON n1.exam_id = q.exam_id LEFT JOIN s t ON t.exam_id = n1.nn_id WHERE q.split = 'test'
"""
NN_CONFUSION_SQL = f"""
WITH p AS ({_PRED_SQL}), g AS (SELECT m.metric, a.a AS actual, b.b AS predicted
  FROM (VALUES ('l2'), ('l1')) m(metric), range(3) a(a), range(3) b(b))
SELECT g.metric, g.actual::INTEGER AS actual, g.predicted::INTEGER AS predicted,
  count(p.exam_id)::BIGINT AS n
FROM g LEFT JOIN p ON p.metric = g.metric AND p.actual = g.actual AND p.predicted = g.predicted
GROUP BY ALL
"""
NN_ERROR_SQL = f"""
SELECT metric, count(*)::BIGINT AS n_test, count(*) FILTER (WHERE predicted IS DISTINCT FROM actual)::BIGINT AS n_wrong,
  count(*) FILTER (WHERE predicted IS DISTINCT FROM actual) / count(*) AS error_rate
FROM ({_PRED_SQL}) GROUP BY metric
"""
CLASS_OUTCOMES_SQL = f"""
SELECT metric, label_name, count(*) FILTER (WHERE predicted = actual)::BIGINT AS n_right,
  count(*) FILTER (WHERE predicted IS DISTINCT FROM actual)::BIGINT AS n_wrong
FROM ({_PRED_SQL}) GROUP BY metric, label_name
"""
DISAGREEMENT_SQL = f"""
WITH p AS ({_PRED_SQL})
SELECT count(*)::BIGINT AS n_test, count(*) FILTER (WHERE a.predicted IS DISTINCT FROM b.predicted)::BIGINT AS n_differ
FROM p a JOIN p b ON a.exam_id = b.exam_id AND a.metric = 'l2' AND b.metric = 'l1'
"""
