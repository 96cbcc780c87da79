"""Handwritten-digit classification by exact nearest neighbour over 784 grey values.

Images and labels arrive apart and are joined after validation; images with bad
vectors, missing or conflicting labels, and labels without an image are set aside with
the reason. Neighbour search is the exact blocked search, and centroid distances are a
map over the images with the (classes x 784) centroid matrix shipped to the tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.vectors import is_valid_vector
from tessera.operators.cells import save_cells, search_cells
from tessera.operators.evaluation import class_distribution, class_outcomes, confusion_matrix, disagreement, error_rate
from tessera.operators.gaussian import collect_small
from tessera.operators.neighbors import METRICS, nearest_by_metrics, nearest_neighbors
from tessera.operators.wide_gaussian import classify_wide, fit_wide
from tessera.session import read_table, scratch_path, written

WIDTH = 784


def labels_per_image(labels: DataFrame) -> DataFrame:
    """Number of distinct non-null labels (``_nl``) and the lowest one (``_label``) per image."""
    return labels.where(F.col("label").isNotNull()).groupBy("image_id").agg(
        F.count_distinct("label").alias("_nl"), F.min("label").alias("_label"))


def zip_labels(images: DataFrame, labels: DataFrame, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """(valid labelled images, set-aside rows with ``reason``).

    An image is kept when its vector is valid (non-null, ``width`` values, no null or
    NaN) and it has exactly one distinct non-null label. Set aside: ``bad_vector``,
    ``no_label``, ``conflicting_labels`` (images) and ``orphan_label`` (labels).
    """
    lab = labels.where(F.col("label").isNotNull()).select("image_id", "label").distinct()
    # Vectors are checked in the scan, so they are only shuffled by who asks for them.
    checked = images.withColumn("_valid", is_valid_vector("pixels", width))
    joined = checked.join(labels_per_image(labels), "image_id", "left")
    rows = joined.where(F.col("_valid") & (F.col("_nl") == 1)).select(
        "image_id", "split", F.col("_label").alias("label"), "pixels")
    reason = (F.when(~F.col("_valid"), F.lit("bad_vector"))
              .when(F.col("_nl").isNull(), F.lit("no_label"))
              .when(F.col("_nl") > 1, F.lit("conflicting_labels")))
    bad_images = joined.select("image_id", "split", F.lit(None).cast("int").alias("label"), reason.alias("reason")).where(
        F.col("reason").isNotNull())
    orphans = lab.join(images.select("image_id"), "image_id", "left_anti").select(
        "image_id", F.lit(None).cast("string").alias("split"), "label", F.lit("orphan_label").alias("reason"))
    return rows, bad_images.unionByName(orphans)


def _zip(spark: SparkSession, base: str) -> DataFrame:
    rows, _ = zip_labels(read_table(spark, base, "digit_images"), read_table(spark, base, "digit_labels"))
    return rows


def digits_zip_labels(spark: SparkSession, base: str) -> DataFrame:
    """Valid digit images with their one distinct label (others set aside)."""
    return _zip(spark, base)


def digits_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Images and labels set aside by the label join, with the reason."""
    _, bad = zip_labels(read_table(spark, base, "digit_images"), read_table(spark, base, "digit_labels"))
    return bad


def dataset_shape(images: DataFrame, labels: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per split: images, labelled images, valid rows, and smallest and largest width."""
    seen = images.select("image_id", "split", is_valid_vector("pixels", width).alias("_valid"),
                         F.when(F.col("pixels").isNotNull(), F.size("pixels")).alias("_width"))
    return seen.join(labels_per_image(labels), "image_id", "left").groupBy("split").agg(
        F.count("*").alias("n_images"), F.count("_nl").alias("n_labelled"),
        F.count_if(F.col("_valid") & (F.col("_nl") == 1)).alias("n_valid"),
        F.min("_width").cast("int").alias("min_width"), F.max("_width").cast("int").alias("max_width"))


def digits_dataset_shape(spark: SparkSession, base: str) -> DataFrame:
    """Images, labelled images, valid rows and vector widths per split, checked before training."""
    return dataset_shape(read_table(spark, base, "digit_images"), read_table(spark, base, "digit_labels"))


def digits_class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Images and share per digit in each split."""
    return class_distribution(_zip(spark, base), "label", by=("split",)).select("split", "label", "n", "share")


def centroids(rows: DataFrame) -> dict[int, np.ndarray]:
    """Position-wise mean training vector per label (a classes x width model).

    Each task adds up its vectors, so only a sum per task and label is shuffled.
    """
    def sums(batches):
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for pdf in batches:
            for label, some in pdf.groupby("label"):
                n, total = totals.get(label, (0, 0.0))
                totals[label] = n + len(some), total + np.stack(some["pixels"].to_numpy()).sum(axis=0)
        yield pd.DataFrame([(label, n, total) for label, (n, total) in totals.items()], columns=["label", "n", "total"])

    train = rows.where(F.col("split") == "train").select("label", "pixels")
    means = (train.mapInPandas(sums, "label int, n long, total array<double>")
             .select("label", "n", F.posexplode("total").alias("p", "x"))
             .groupBy("label", "p").agg((F.sum("x") / F.sum("n")).alias("m")))
    model = means.groupBy("label").agg(F.array_sort(F.collect_list(F.struct("p", "m")))["m"].alias("mean"))
    return {r["label"]: np.array(r["mean"]) for r in collect_small(model)}


def centroid_distances(rows: DataFrame, cents: dict[int, np.ndarray]) -> DataFrame:
    """Squared Euclidean, Euclidean and city-block distance of every row to every centroid."""
    def score(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["pixels"].to_numpy()).astype(np.float64)
            for label, centre in cents.items():
                diff = x - centre
                sq = np.einsum("ij,ij->i", diff, diff)
                yield pd.DataFrame({"image_id": pdf["image_id"], "centroid_label": label, "sq_l2": sq,
                                    "l2": np.sqrt(sq), "l1": np.abs(diff).sum(axis=1)})

    schema = "image_id bigint, centroid_label int, sq_l2 double, l2 double, l1 double"
    return rows.select("image_id", "pixels").mapInPandas(score, schema)


def digits_centroid_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distances of every valid image to each digit's mean training image."""
    rows = _zip(spark, base)
    return centroid_distances(rows, centroids(rows))


def centroid_classifier_error(rows: DataFrame) -> DataFrame:
    """Error of the nearest-centroid classifier on the test images, per metric.

    Each test image takes the label of its closest training centroid (ties to the lower
    label) under Euclidean (``l2``) and city-block (``l1``) distance.
    """
    test = rows.where(F.col("split") == "test")
    dist = centroid_distances(test, centroids(rows))
    best = dist.groupBy("image_id").agg(F.min(F.struct("sq_l2", "centroid_label")).alias("b2"),
                                        F.min(F.struct("l1", "centroid_label")).alias("b1"))
    pred = best.join(test.select("image_id", F.col("label").alias("actual")), "image_id")
    long = pred.select("image_id", "actual", F.inline(F.array(
        F.struct(F.lit("l2").alias("metric"), F.col("b2.centroid_label").alias("predicted")),
        F.struct(F.lit("l1").alias("metric"), F.col("b1.centroid_label").alias("predicted")))))
    return error_rate(long, by=("metric",), by_values=list(METRICS)).select("metric", "n_test", "n_wrong", "error_rate")


def digits_centroid_error(spark: SparkSession, base: str) -> DataFrame:
    """Error rate of the nearest-centroid classifier per metric."""
    return centroid_classifier_error(_zip(spark, base))


def nearest(rows: DataFrame, metric: str) -> DataFrame:
    """Exact nearest training image of every test image under ``metric``."""
    rows = written(rows, "digits-valid")
    test = rows.where(F.col("split") == "test")
    train = rows.where(F.col("split") == "train")
    return nearest_neighbors(test, train, metric, id_col="image_id", vec_col="pixels")


def digits_nearest_l2(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest training image of every test image, Euclidean distance."""
    return nearest(_zip(spark, base), "l2")


def digits_nearest_l1(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest training image of every test image, city-block distance."""
    return nearest(_zip(spark, base), "l1")


def classify(rows: DataFrame) -> DataFrame:
    """``(image_id, actual, predicted_l2, predicted_l1)`` for every test image with a neighbour."""
    rows = written(rows, "digits-valid")
    test, train = (rows.where(F.col("split") == split) for split in ("test", "train"))
    nearest_labels = nearest_by_metrics(test, train, METRICS, id_col="image_id", vec_col="pixels", label="label")
    predicted = nearest_labels.groupBy("image_id").agg(*[
        F.max(F.when(F.col("metric") == m, F.col("nn_label"))).alias(f"predicted_{m}") for m in METRICS])
    return predicted.join(test.select("image_id", F.col("label").alias("actual")), "image_id").select(
        "image_id", "actual", *[f"predicted_{m}" for m in METRICS])


def digits_nn_classify(spark: SparkSession, base: str) -> DataFrame:
    """Test images labelled by their nearest training image under both metrics."""
    return classify(_zip(spark, base))


def _long(pred: DataFrame) -> DataFrame:
    return pred.select("image_id", "actual", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"predicted_{m}").alias("predicted")) for m in METRICS])))


# Neighbours that are asked about an image's label, and how many must agree on another one.
ASKED, AGREED = 5, 3


def suspect_labels(rows: DataFrame, out_path: str) -> DataFrame:
    """Images whose nearest neighbours agree on a label that is not theirs.

    The images are saved as a search index under ``<out_path>/index``, which later searches can
    use as well, and answered from there. ``<out_path>/report`` has the pairs of images in all, how many
    were compared, and the share that was not.
    """
    spark = rows.sparkSession
    save_cells(rows, f"{out_path}/index", "image_id", "pixels", "label", shape="balls")
    found = search_cells(rows, f"{out_path}/index", ASKED, id_col="image_id", vec_col="pixels", skip_own=True)
    skipped = 1 - found.compared / found.pairs if found.pairs else None
    spark.createDataFrame([(found.pairs, found.compared, skipped)], "pairs long, compared long, skipped double").write.parquet(f"{out_path}/report")
    near = written(found.neighbours, "digit-neighbours")
    votes = near.groupBy("image_id", F.col("nn_label").alias("suggested")).agg(F.count("*").cast("int").alias("votes")).where(F.col("votes") >= AGREED)
    first = near.where("place = 1").select("image_id", F.col("nn_id").alias("nearest_id"), "distance")
    return (rows.select("image_id", "split", "label").join(votes, "image_id").where("label <> suggested").join(first, "image_id")
            .select("image_id", "split", "label", "suggested", "votes", "nearest_id", "distance"))


def digits_suspect_labels(spark: SparkSession, base: str) -> DataFrame:
    """Digit images whose label contradicts the images most like them."""
    return suspect_labels(written(_zip(spark, base), "digits-valid"), scratch_path(spark, "digits-index"))


# Added to the variance of every pixel, so that those that never vary do no harm.
PIXEL_RIDGE = 1000.0


def classify_gaussian(rows: DataFrame, out_path: str) -> DataFrame:
    """Test images classified by a full-covariance Gaussian of each digit's training images.

    The model goes to ``<out_path>/classes`` and ``<out_path>/covariance``, the share of wrong
    predictions to ``<out_path>/error``. ``predicted`` is null without training images.
    """
    train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
    fit_wide(train, out_path, "label", "pixels", PIXEL_RIDGE)
    predicted = written(test.select("image_id", F.col("label").alias("actual")).join(
        classify_wide(test, out_path, "image_id", "pixels"), "image_id", "left"), "digit-classes")
    wrong = ~F.col("predicted").eqNullSafe(F.col("actual"))
    predicted.agg(F.count("*").alias("n_test"), F.count_if(wrong).alias("n_wrong"), F.avg(wrong.cast("double")).alias("error_rate")).write.parquet(
        f"{out_path}/error")
    return predicted


def digits_classify_gaussian(spark: SparkSession, base: str) -> DataFrame:
    """Digit of every test image by a Gaussian over all its pixels."""
    return classify_gaussian(written(_zip(spark, base), "digits-valid"), scratch_path(spark, "digits-gaussian"))


def written_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Whole job up to the predictions table: validate, set aside, classify, write."""
    images, labels = read_table(spark, base, "digit_images"), read_table(spark, base, "digit_labels")
    rows, bad = zip_labels(images, labels)
    root = scratch_path(spark, "digits")
    bad.write.parquet(f"{root}/quarantine")
    classify(rows).write.parquet(f"{root}/predictions")
    return spark.read.parquet(f"{root}/predictions")


def digits_nn_error(spark: SparkSession, base: str) -> DataFrame:
    """Whole digit job: validate, set aside, classify, write predictions, report error rates."""
    pred = _long(written_predictions(spark, base))
    return error_rate(pred, by=("metric",), by_values=list(METRICS)).select("metric", "n_test", "n_wrong", "error_rate")


def digits_nn_confusion(spark: SparkSession, base: str) -> DataFrame:
    """True digit by predicted digit counts per metric, zeros included."""
    rows = _zip(spark, base)
    pred = _long(classify(rows))
    return confusion_matrix(pred, rows.select("label").distinct(), by=("metric",), by_values=list(METRICS))


def digits_class_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Right and wrong predictions per true digit and metric."""
    pred = _long(classify(_zip(spark, base)))
    return class_outcomes(pred, by=("metric",), name="actual").select(
        "metric", F.col("actual").alias("label"), "n_right", "n_wrong")


def digits_l1_l2_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Test images on which the two metrics predict different digits."""
    return disagreement(classify(_zip(spark, base)), "predicted_l2", "predicted_l1")


# Expected-result SQL (DuckDB dialect) for the tests.
ZIP_SQL = f"""
WITH l AS (SELECT DISTINCT image_id, label FROM digit_labels WHERE label IS NOT NULL),
pl AS (SELECT image_id, count(*) AS nl, min(label) AS label FROM l GROUP BY image_id)
SELECT i.image_id, i.split, pl.label, i.pixels FROM digit_images i JOIN pl USING (image_id)
WHERE pl.nl = 1 AND i.pixels IS NOT NULL AND len(i.pixels) = {WIDTH}
  AND list_bool_and(list_transform(i.pixels, lambda x: x IS NOT NULL AND NOT isnan(x)))
"""
DATASET_SHAPE_SQL = f"""
WITH z AS ({ZIP_SQL}),
l AS (SELECT DISTINCT image_id FROM digit_labels WHERE label IS NOT NULL)
SELECT i.split, count(*)::BIGINT AS n_images, count(l.image_id)::BIGINT AS n_labelled,
  count(z.image_id)::BIGINT AS n_valid, min(len(i.pixels))::INTEGER AS min_width, max(len(i.pixels))::INTEGER AS max_width
FROM digit_images i LEFT JOIN l USING (image_id) LEFT JOIN z USING (image_id) GROUP BY i.split
"""
CLASS_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT split, label, count(*)::BIGINT AS n FROM ({ZIP_SQL}) GROUP BY split, label)
SELECT split, label, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""
NEAREST_L2_SQL = f"""
WITH z AS ({ZIP_SQL})
SELECT q.image_id, t.image_id AS nn_id, list_distance(q.pixels, t.pixels) AS distance
FROM z q JOIN z t ON q.split = 'test' AND t.split = 'train'
QUALIFY row_number() OVER (PARTITION BY q.image_id ORDER BY list_distance(q.pixels, t.pixels), t.image_id) = 1
"""
NEAREST_L1_SQL = f"""
WITH z AS ({ZIP_SQL}),
d AS (SELECT q.image_id, t.image_id AS nn_id,
        list_sum(list_transform(list_zip(q.pixels, t.pixels), lambda p: abs(p[1] - p[2]))) AS distance
      FROM z q JOIN z t ON q.split = 'test' AND t.split = 'train')
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY distance, nn_id) = 1
"""
CENTROID_DISTANCES_SQL = f"""
WITH z AS ({ZIP_SQL}),
p AS (SELECT label, u.pos, avg(u.x) AS m FROM z, LATERAL (SELECT unnest(pixels) AS x, generate_subscripts(pixels, 1) AS pos) u
      WHERE split = 'train' GROUP BY label, u.pos),
c AS (SELECT label, list(m ORDER BY pos) AS cv FROM p GROUP BY label)
SELECT z.image_id, c.label AS centroid_label,
  list_sum(list_transform(list_zip(z.pixels, c.cv), lambda q: (q[1] - q[2]) ^ 2)) AS sq_l2,
  sqrt(list_sum(list_transform(list_zip(z.pixels, c.cv), lambda q: (q[1] - q[2]) ^ 2))) AS l2,
  list_sum(list_transform(list_zip(z.pixels, c.cv), lambda q: abs(q[1] - q[2]))) AS l1
FROM z, c
"""
CLASSIFY_SQL = f"""
WITH z AS ({ZIP_SQL}), n2 AS ({NEAREST_L2_SQL}), n1 AS ({NEAREST_L1_SQL})
SELECT n2.image_id, q.label AS actual, t2.label AS predicted_l2, t1.label AS predicted_l1
FROM n2 JOIN z q ON q.image_id = n2.image_id JOIN z t2 ON t2.image_id = n2.nn_id
LEFT JOIN n1 ON n1.image_id = n2.image_id LEFT JOIN z t1 ON t1.image_id = n1.nn_id
"""
_LONG_SQL = f"""
SELECT 'l2' AS metric, image_id, actual, predicted_l2 AS predicted FROM ({CLASSIFY_SQL})
UNION ALL SELECT 'l1', image_id, actual, predicted_l1 FROM ({CLASSIFY_SQL})
"""
NN_ERROR_SQL = f"""
SELECT m.metric, count(p.image_id)::BIGINT AS n_test,
  count(p.image_id) FILTER (WHERE p.predicted IS DISTINCT FROM p.actual)::BIGINT AS n_wrong,
  count(p.image_id) FILTER (WHERE p.predicted IS DISTINCT FROM p.actual) / nullif(count(p.image_id), 0) AS error_rate
FROM (VALUES ('l2'), ('l1')) m(metric) LEFT JOIN ({_LONG_SQL}) p ON p.metric = m.metric GROUP BY m.metric
"""
NN_CONFUSION_SQL = f"""
WITH p AS ({_LONG_SQL}), l AS (SELECT DISTINCT label FROM ({ZIP_SQL})),
g AS (SELECT m.metric, a.label AS actual, b.label AS predicted FROM (VALUES ('l2'), ('l1')) m(metric), l a, l b)
SELECT g.metric, g.actual, g.predicted, count(p.image_id)::BIGINT AS n
FROM g LEFT JOIN p ON p.metric = g.metric AND p.actual = g.actual AND p.predicted = g.predicted GROUP BY ALL
"""
CLASS_OUTCOMES_SQL = f"""
SELECT metric, actual AS label, count(*) FILTER (WHERE predicted = actual)::BIGINT AS n_right,
  count(*) FILTER (WHERE predicted IS DISTINCT FROM actual)::BIGINT AS n_wrong
FROM ({_LONG_SQL}) GROUP BY metric, actual
"""
DISAGREEMENT_SQL = f"""
SELECT count(*)::BIGINT AS n_test, count(*) FILTER (WHERE predicted_l2 IS DISTINCT FROM predicted_l1)::BIGINT AS n_differ
FROM ({CLASSIFY_SQL})
"""
CENTROID_ERROR_SQL = f"""
WITH d AS ({CENTROID_DISTANCES_SQL}), z AS ({ZIP_SQL}),
p AS (SELECT d.image_id, arg_min(d.centroid_label, [d.sq_l2, d.centroid_label]) AS p2,
        arg_min(d.centroid_label, [d.l1, d.centroid_label]) AS p1 FROM d GROUP BY d.image_id),
l AS (SELECT 'l2' AS metric, z.label AS actual, p.p2 AS predicted FROM p JOIN z USING (image_id) WHERE z.split = 'test'
      UNION ALL SELECT 'l1', z.label, p.p1 FROM p JOIN z USING (image_id) WHERE z.split = 'test')
SELECT metric, count(*)::BIGINT AS n_test, count(*) FILTER (WHERE predicted <> actual)::BIGINT AS n_wrong,
  count(*) FILTER (WHERE predicted <> actual) / count(*) AS error_rate
FROM l GROUP BY metric
"""
QUARANTINE_SQL = f"""
WITH l AS (SELECT DISTINCT image_id, label FROM digit_labels WHERE label IS NOT NULL),
pl AS (SELECT image_id, count(*) AS nl FROM l GROUP BY image_id),
i AS (SELECT i.image_id, i.split,
        CASE WHEN i.pixels IS NULL OR len(i.pixels) <> {WIDTH}
               OR NOT list_bool_and(list_transform(i.pixels, lambda x: x IS NOT NULL AND NOT isnan(x))) THEN 'bad_vector'
             WHEN pl.nl IS NULL THEN 'no_label' WHEN pl.nl > 1 THEN 'conflicting_labels' END AS reason
      FROM digit_images i LEFT JOIN pl USING (image_id))
SELECT image_id, split, NULL::INTEGER AS label, reason FROM i WHERE reason IS NOT NULL
UNION ALL
SELECT l.image_id, NULL, l.label, 'orphan_label' FROM l WHERE l.image_id NOT IN (SELECT image_id FROM digit_images)
"""
