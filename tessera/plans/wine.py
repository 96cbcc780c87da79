"""Wine cultivar classification with Gaussian class models.

Every job starts from the valid samples (complete measurements, one row per sample id)
and the repeatable shuffled split. Fitting is one aggregate per job; prediction is a
projection with the model's numbers as literals, so scoring any number of samples,
features or feature pairs is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.gaussian import LN_2PI
from tessera.operators.evaluation import class_distribution, confusion_matrix
from tessera.operators.gaussian import (MAX_CLASSES, collect_small, fit_1d, fit_full, gather, log_density_2d,
                                        pair_errors, predict_1d, predict_2d, predict_full_frame)
from tessera.operators.leave_one_out import errors_by_features, left_out_errors
from tessera.operators.neighbors import nearest_by_metrics
from tessera.operators.splits import shuffled_split
from tessera.session import read_table, scratch_path, written
from tessera.sources.files import Parsed, parse_delimited_lines, read_labeled_vectors

# The 13 measurements, in table (and file) order.
FEATURES = ["alcohol", "malic_acid", "ash", "alcalinity_of_ash", "magnesium", "total_phenols",
            "flavanoids", "nonflavanoid_phenols", "proanthocyanins", "color_intensity", "hue",
            "od280_od315", "proline"]
LABEL = "cultivar"
# Feature indices of the two-measurement plots: alcohol (x) and flavanoids (y).
PLOT_PAIR = (0, 6)
GRID_SIZE = 200
CURVE_POINTS = 1000
HIST_BINS = 10
RANGE_PAD = 0.2
ELLIPSE_CONFIDENCE = 0.95


def valid_samples(df: DataFrame) -> DataFrame:
    """Rows with all measurements present, one per sample id (repeats are copies)."""
    complete = df.where(F.greatest(*[F.col(f).isNull() for f in FEATURES]) == F.lit(False))
    return complete.dropDuplicates(["sample_id"])


def split_samples(df: DataFrame) -> DataFrame:
    """Valid samples with ``split``: 130 of every 178 to 'train' in MD5 order of the id."""
    return shuffled_split(valid_samples(df), "sample_id")


def _split(spark: SparkSession, base: str) -> DataFrame:
    return split_samples(read_table(spark, base, "wine_samples"))


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def wine_split_shuffled(spark: SparkSession, base: str) -> DataFrame:
    """sample_id and its split."""
    return _split(spark, base).select("sample_id", "split")


def wine_class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Samples and share per cultivar in each split."""
    return class_distribution(_split(spark, base), LABEL, by=("split",)).select("split", LABEL, "n", "share")


def _long(df: DataFrame, keys: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("feature_index"),
                             F.col(f).alias("x")) for i, f in enumerate(FEATURES)])
    return df.select(*keys, F.inline(arr))


def feature_spread(train: DataFrame, ddof: int = 0) -> DataFrame:
    """Standard deviation per feature and cultivar, plus cultivar 0 for all together.

    ``ddof`` 0 is the population value (divisor n), 1 the sample value (divisor n - 1).
    """
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    long = _long(train, [LABEL])
    per = long.groupBy("feature", "feature_index", LABEL).agg(
        F.count(F.lit(1)).alias("n"), sd("x").alias("stddev"))
    overall = long.groupBy("feature", "feature_index").agg(
        F.lit(0).alias(LABEL), F.count(F.lit(1)).alias("n"), sd("x").alias("stddev"))
    return per.unionByName(overall).select("feature", LABEL, "n", "stddev")


def wine_feature_spread(spark: SparkSession, base: str) -> DataFrame:
    """Population standard deviation of every measurement per cultivar and overall (training set)."""
    return feature_spread(_train(_split(spark, base)))


def histograms(train: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histograms per feature and cultivar, empty bins included.

    Bin k covers ``[lo + (k-1) w, lo + k w)`` with ``w = (hi - lo) / bins``; the maximum
    falls in the last bin. The first guess ``floor((x - lo) / w) + 1`` is corrected
    against the exact bin edges. The ranges (one per feature and class) are written, so that
    the join with them is planned by their true size.
    """
    long = _long(train, [LABEL])
    stats_df = written(long.groupBy("feature", LABEL).agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("n_class")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))), "wine-ranges")
    lo, w, x = F.col("lo"), F.col("w"), F.col("x")
    k0 = F.when(w > 0, F.floor((x - lo) / F.when(w > 0, w)).cast("int") + 1)
    k = (F.when(x < lo + (k0 - 1) * w, k0 - 1).when(x >= lo + k0 * w, k0 + 1).otherwise(k0))
    k = F.when(w > 0, F.least(F.greatest(k, F.lit(1)), F.lit(bins))).otherwise(F.lit(1))
    counts = long.join(stats_df, ["feature", LABEL]).groupBy("feature", LABEL, k.alias("bin")).agg(F.count("*").alias("n"))
    n_bins = F.when(F.col("w") > 0, F.lit(bins)).otherwise(F.lit(1))
    grid = stats_df.select("feature", LABEL, "lo", "hi", "w", "n_class",
                           F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))
    out = grid.join(counts, ["feature", LABEL, "bin"], "left").fillna(0, subset=["n"])
    bin_lo = F.when(F.col("w") > 0, F.col("lo") + (F.col("bin") - 1) * F.col("w")).otherwise(F.col("lo"))
    bin_hi = F.when(F.col("w") > 0, F.col("lo") + F.col("bin") * F.col("w")).otherwise(F.col("hi"))
    density = F.when(F.col("w") > 0, F.col("n") / (F.col("n_class") * F.col("w")))
    return out.select("feature", LABEL, F.col("bin").cast("int"), bin_lo.alias("bin_lo"), bin_hi.alias("bin_hi"),
                      F.col("n").cast("bigint"), density.alias("density"))


def wine_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Ten-bin histograms with densities of every measurement per cultivar (training set)."""
    return histograms(_train(_split(spark, base)))


def wine_fit_gaussian_1d(spark: SparkSession, base: str) -> DataFrame:
    """One-dimensional Gaussian per cultivar and measurement, with priors."""
    return fit_1d(_train(_split(spark, base)), LABEL, FEATURES)


def _models_1d(model: DataFrame) -> dict[str, list[tuple[int, float, float, float]]]:
    per: dict[str, list] = {f: [] for f in FEATURES}
    for r in collect_small(model, MAX_CLASSES * len(FEATURES)):
        per[r["feature"]].append((int(r[LABEL]), float(r["prior"]), float(r["mean"]),
                                  None if r["var"] is None else float(r["var"])))
    return per


def classify_1d(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Long form ``(sample_id, split, feature, feature_index, actual, predicted)``."""
    per = _models_1d(model)
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("feature_index"),
                             predict_1d(F.col(f), per[f]).alias("predicted"))
                    for i, f in enumerate(FEATURES)])
    return samples.select("sample_id", "split", F.col(LABEL).alias("actual"), F.inline(arr))


def wine_classify_1d(spark: SparkSession, base: str) -> DataFrame:
    """Cultivar predicted from each single measurement for every test sample."""
    split = _split(spark, base)
    pred = classify_1d(split.where(F.col("split") == "test"), fit_1d(_train(split), LABEL, FEATURES))
    return pred.select("sample_id", "feature", "actual", "predicted")


def feature_sweep(split: DataFrame) -> DataFrame:
    """Train and test errors of every one-feature classifier, in one aggregate."""
    per = _models_1d(fit_1d(_train(split), LABEL, FEATURES))
    aggs = [F.count_if(F.col("split") == "train").alias("_ntrain"),
            F.count_if(F.col("split") == "test").alias("_ntest")]
    for i, f in enumerate(FEATURES):
        wrong = ~predict_1d(F.col(f), per[f]).eqNullSafe(F.col(LABEL))
        aggs += [F.count_if(wrong & (F.col("split") == "train")).alias(f"tr{i}"),
                 F.count_if(wrong & (F.col("split") == "test")).alias(f"te{i}")]
    wide = split.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("feature_index"),
                             F.col(f"tr{i}").alias("train_errors"), F.col(f"te{i}").alias("test_errors"))
                    for i, f in enumerate(FEATURES)])
    long = wide.select("_ntrain", "_ntest", F.inline(arr))
    return long.select(
        "feature", "feature_index", "train_errors",
        F.try_divide(F.col("train_errors").cast("double"), F.col("_ntrain")).alias("train_error_rate"),
        "test_errors",
        F.try_divide(F.col("test_errors").cast("double"), F.col("_ntest")).alias("test_error_rate"))


def wine_feature_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Training and test errors of every one-measurement classifier."""
    return feature_sweep(_split(spark, base)).drop("feature_index")


def top_features(sweep: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` features with the fewest errors on each split, ties to the lower index."""
    long = sweep.select("feature", "feature_index", F.inline(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train_errors").alias("errors")),
        F.struct(F.lit("test").alias("split"), F.col("test_errors").alias("errors")))))
    w = Window.partitionBy("split").orderBy("errors", "feature_index")
    ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("split", F.col("rank").cast("int"), "feature", "errors")


def read_numbered_text(spark: SparkSession, path: str) -> Parsed:
    """Headerless comma-separated analyses: sample_id, cultivar and the 13 measurements.

    Lines with an empty or unparsable field, or another number of fields, are set aside.
    """
    columns = [("sample_id", "bigint"), (LABEL, "int"), *((f, "double") for f in FEATURES)]
    return parse_delimited_lines(spark.read.text(path), columns, null_value="", required=tuple(name for name, _ in columns))


def split_text(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Samples of a text with their split; lines set aside are written to ``<out_path>/rejected``."""
    parsed = read_numbered_text(spark, text_path)
    parsed.rejected.write.parquet(f"{out_path}/rejected")
    return written(split_samples(parsed.rows), "wine-samples")


def top_features_job(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Whole univariate job: read the text, split, fit, write the sweep to ``<out_path>/errors``, rank features."""
    feature_sweep(split_text(spark, text_path, out_path)).write.parquet(f"{out_path}/errors")
    return top_features(spark.read.parquet(f"{out_path}/errors"))


def density_curves(model: DataFrame, points: int = CURVE_POINTS) -> DataFrame:
    """Class-conditional density of every feature at ``points`` evenly spaced values."""
    ok = model.where(F.col("var") > 0)
    sd = F.sqrt("var")
    lo, hi = F.col("mean") - 3 * sd, F.col("mean") + 3 * sd
    pts = ok.select("feature", LABEL, "mean", "var", lo.alias("lo"), hi.alias("hi"),
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    d = x - F.col("mean")
    density = F.exp(-d * d / (2 * F.col("var"))) / F.sqrt(F.lit(2 * math.pi) * F.col("var"))
    return pts.select("feature", LABEL, F.col("i").cast("int"), x.alias("x"), density.alias("density"))


def wine_density_curves(spark: SparkSession, base: str) -> DataFrame:
    """Fitted class densities of every measurement at 1,000 points."""
    return density_curves(fit_1d(_train(_split(spark, base)), LABEL, FEATURES))


def wine_mean_covariance(spark: SparkSession, base: str) -> DataFrame:
    """Mean vector and sample covariance matrix per cultivar over all valid samples."""
    samples = valid_samples(read_table(spark, base, "wine_samples"))
    return fit_full(samples, LABEL, FEATURES, ddof=1, with_prior=False).select(LABEL, "n", "mean", "cov")


def padded_range(train: DataFrame, pad: float = RANGE_PAD, cols: list[str] | None = None,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Minimum and maximum of every feature, each moved out by ``pad`` times the span."""
    cols = cols or FEATURES
    aggs = []
    for i, f in enumerate(cols):
        aggs += [F.min(f).alias(f"lo{i}"), F.max(f).alias(f"hi{i}")]
    wide = train.groupBy(*by).agg(*aggs)
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"lo{i}").alias("min_value"),
                             F.col(f"hi{i}").alias("max_value")) for i, f in enumerate(cols)])
    long = wide.select(*by, F.inline(arr))
    span = F.col("max_value") - F.col("min_value")
    return long.select(*by, "feature", "min_value", "max_value", (F.col("min_value") - pad * span).alias("lo"),
                       (F.col("max_value") + pad * span).alias("hi"))


def wine_padded_range(spark: SparkSession, base: str) -> DataFrame:
    """Training range of every measurement widened by a fifth of its span."""
    return padded_range(_train(_split(spark, base)))


def wine_fit_gaussian(spark: SparkSession, base: str) -> DataFrame:
    """Full-covariance Gaussian per cultivar over all 13 measurements (population)."""
    return fit_full(_train(_split(spark, base)), LABEL, FEATURES, ddof=0)


def classify_full(split: DataFrame) -> DataFrame:
    """Test samples with the 13-measurement quadratic discriminant prediction."""
    classes = gather(fit_full(_train(split), LABEL, FEATURES, ddof=0), LABEL)
    test = split.where(F.col("split") == "test").withColumn("actual", F.col(LABEL))
    return predict_full_frame(test, FEATURES, classes, ["sample_id", "actual"])


def wine_classify_gaussian(spark: SparkSession, base: str) -> DataFrame:
    """Cultivar predicted by the 13-measurement quadratic classifier for every test sample."""
    return classify_full(_split(spark, base))


def wine_gaussian_confusion(spark: SparkSession, base: str) -> DataFrame:
    """True by predicted cultivar counts of the quadratic classifier, zeros included."""
    split = _split(spark, base)
    labels = split.select(LABEL).distinct()
    return confusion_matrix(classify_full(split), labels)


def pair_sweep(split: DataFrame) -> DataFrame:
    """Test errors of the two-feature classifier for every pair ``f1 < f2``.

    One fit (the full covariance holds every 2 x 2 block) and one pass over the test
    samples, scored for all pairs at once.
    """
    classes = gather(fit_full(_train(split), LABEL, FEATURES, ddof=0), LABEL)
    test = split.where(F.col("split") == "test")
    pairs = list(combinations(range(len(FEATURES)), 2))
    errs = pair_errors(test, FEATURES, LABEL, classes, pairs)
    names = F.array(*[F.lit(f) for f in FEATURES])
    spark = split.sparkSession
    all_pairs = spark.createDataFrame(pairs, "f1 int, f2 int")
    n_test = F.coalesce(F.max("n").over(Window.partitionBy()), F.lit(0))
    out = all_pairs.join(errs, ["f1", "f2"], "left").select(
        "f1", "f2", F.get(names, F.col("f1")).alias("name1"), F.get(names, F.col("f2")).alias("name2"),
        F.coalesce("errors", F.lit(0)).cast("bigint").alias("test_errors"), n_test.alias("_n"))
    return out.select("f1", "f2", "name1", "name2", "test_errors",
                      F.try_divide(F.col("test_errors").cast("double"), F.col("_n")).alias("test_error_rate"))


def wine_pair_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Test errors of the two-measurement classifier for every pair of measurements."""
    return pair_sweep(_split(spark, base))


def best_pair(sweep: DataFrame) -> DataFrame:
    """The pair with the fewest test errors, ties to the lowest f1 then f2."""
    return sweep.orderBy("test_errors", "f1", "f2").limit(1).select("f1", "f2", "name1", "name2", "test_errors")


def best_pair_job(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Whole bivariate job: read the text, split, fit, write the sweep to ``<out_path>/errors``, pick the best."""
    pair_sweep(split_text(spark, text_path, out_path)).write.parquet(f"{out_path}/errors")
    return best_pair(spark.read.parquet(f"{out_path}/errors"))


def compare_classifiers(samples: DataFrame) -> DataFrame:
    """Leave-one-out accuracy of quadratic, linear and nearest-neighbour classification.

    The nearest other sample is sought over measurements scaled to mean 0 and population
    standard deviation 1; those without spread are left out, and ties go to the lower id.
    """
    spark, samples = samples.sparkSession, written(samples, "wine-samples")
    n, quadratic, linear = left_out_errors(samples, LABEL, FEATURES)
    moments = samples.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in FEATURES for f in (F.avg, F.stddev_pop)]).first()
    scaled = F.array(*[(F.col(name) - moments[f"avg_{name}"]) / moments[f"stddev_pop_{name}"]
                       for name in FEATURES if moments[f"stddev_pop_{name}"]] or [F.lit(0.0)])
    vectors = written(samples.select("sample_id", LABEL, scaled.alias("features")), "wine-scaled")
    # Over 13 measurements few cells could be ruled out, so all samples are compared.
    near = nearest_by_metrics(vectors, vectors, ("l2",), id_col="sample_id", label=LABEL, skip_own=True)
    right = near.join(samples.select("sample_id", LABEL), "sample_id").where(F.col("nn_label") == F.col(LABEL)).count()
    found = [("qda", n, quadratic), ("lda", n, linear), ("1nn", n, n - right)]
    return spark.createDataFrame([(*row, 1 - row[2] / n if n else None) for row in found],
                                 "method string, n bigint, errors bigint, accuracy double")


def wine_compare_classifiers(spark: SparkSession, base: str) -> DataFrame:
    """Three classifiers compared by predicting each wine from all the others."""
    return compare_classifiers(valid_samples(read_table(spark, base, "wine_samples")))


def choose_measurements(split: DataFrame, out_path: str) -> DataFrame:
    """Add one measurement at a time to the quadratic classifier, always the most helpful one.

    That is the one with the fewest training errors, each sample being predicted from the others,
    and of equal ones the first in table order. The class models over the measurements up to the
    best step are written to ``out_path``.
    """
    spark, split = split.sparkSession, written(split, "wine-split")
    classes = gather(fit_full(_train(split), LABEL, FEATURES), LABEL)
    chosen, steps = [], []
    while len(chosen) < len(FEATURES):
        rest = [i for i in range(len(FEATURES)) if i not in chosen]
        errors = errors_by_features(split, LABEL, FEATURES, classes, [[*chosen, i] for i in rest])
        (train, _, added), test = min(((e[0], i, i), e[1]) for i, e in zip(rest, errors))
        chosen.append(added)
        steps.append((len(chosen), FEATURES[added], train, test))
    best = min(steps, key=lambda step: (step[2], step[0]))
    kept = chosen[:best[0]]
    spark.createDataFrame(
        [(m.label, m.n, m.prior, [FEATURES[i] for i in kept], [m.mean[i] for i in kept], [[m.cov[i][j] for j in kept] for i in kept]) for m in classes],
        f"{LABEL} int, n long, prior double, features array<string>, mean array<double>, cov array<array<double>>").write.parquet(out_path)
    return spark.createDataFrame([(*step, step is best) for step in steps],
                                 "step int, feature string, train_errors long, test_errors long, best boolean")


def wine_choose_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Errors of the wine classifier as measurements are added, the most helpful first."""
    return choose_measurements(_split(spark, base), scratch_path(spark, "wine-measurements"))


def _grid(spark: SparkSession, split: DataFrame, i: int, j: int, res: int) -> DataFrame:
    """Grid points ``(i, j, x, y)`` over the padded training range of features i and j."""
    rng = {r["feature"]: r for r in padded_range(_train(split)).collect()}
    lo1, hi1 = rng[FEATURES[i]]["lo"], rng[FEATURES[i]]["hi"]
    lo2, hi2 = rng[FEATURES[j]]["lo"], rng[FEATURES[j]]["hi"]
    pts = spark.range(res * res)
    gi = (F.col("id") / res).cast("int")
    gj = (F.col("id") % res).cast("int")
    return pts.select(gi.alias("i"), gj.alias("j")).select(
        "i", "j", (F.lit(lo1) + F.col("i") * (F.lit(hi1) - F.lit(lo1)) / F.lit(float(res - 1))).alias("x"),
        (F.lit(lo2) + F.col("j") * (F.lit(hi2) - F.lit(lo2)) / F.lit(float(res - 1))).alias("y"))


def density_grid(split: DataFrame, pair: tuple[int, int] = PLOT_PAIR, res: int = GRID_SIZE) -> DataFrame:
    """Log-density of each class's 2-d Gaussian on a grid, with contour bands below its peak."""
    i, j = pair
    classes = gather(fit_full(_train(split), LABEL, FEATURES, ddof=0), LABEL)
    grid = _grid(split.sparkSession, split, i, j, res)
    per = []
    for m in classes:
        ld = log_density_2d(F.col("x"), F.col("y"), m, i, j)
        if ld is None:
            continue
        a, b, c = m.cov[i][i], m.cov[i][j], m.cov[j][j]
        peak = -LN_2PI - 0.5 * math.log(a * c - b * b)
        per.append(F.struct(F.lit(m.label).alias(LABEL), ld.alias("log_density"), F.lit(peak).alias("peak")))
    if not per:
        return grid.select(F.lit(None).cast("int").alias(LABEL), "i", "j", "x", "y",
                           F.lit(None).cast("double").alias("log_density"),
                           F.lit(None).cast("int").alias("band")).limit(0)
    long = grid.select("i", "j", "x", "y", F.inline(F.array(*per)))
    ld, peak = F.col("log_density"), F.col("peak")
    band = (F.when(ld >= peak - 1, 1).when(ld >= peak - 2, 2).when(ld >= peak - 3, 3).otherwise(4))
    return long.select(LABEL, "i", "j", "x", "y", "log_density", band.cast("int").alias("band"))


def wine_density_grid(spark: SparkSession, base: str) -> DataFrame:
    """Class log-densities of alcohol and flavanoids on a 200 x 200 grid, with contour bands."""
    return density_grid(_split(spark, base))


def decision_grid(split: DataFrame, pair: tuple[int, int] = PLOT_PAIR, res: int = GRID_SIZE) -> DataFrame:
    """Predicted class at every grid point of the padded training range."""
    i, j = pair
    classes = gather(fit_full(_train(split), LABEL, FEATURES, ddof=0), LABEL)
    grid = _grid(split.sparkSession, split, i, j, res)
    return grid.select("i", "j", "x", "y", predict_2d(F.col("x"), F.col("y"), classes, i, j).alias("predicted"))


def wine_decision_grid(spark: SparkSession, base: str) -> DataFrame:
    """Predicted cultivar on a 200 x 200 grid of alcohol and flavanoids."""
    return decision_grid(_split(spark, base))


def confidence_ellipses(df: DataFrame, x: str, y: str, by: str = LABEL,
                        confidence: float = ELLIPSE_CONFIDENCE) -> DataFrame:
    """Centre, semi-axes and major-axis angle of the confidence ellipse per group.

    Uses the sample covariance; groups with fewer than two rows are left out.
    """
    q = -2.0 * math.log(1.0 - confidence)
    stats = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("cx"), F.avg(y).alias("cy"),
                               F.var_samp(x).alias("a"), F.covar_samp(x, y).alias("b"), F.var_samp(y).alias("c"))
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    mid = (a + c) / 2
    rad = F.hypot((a - c) / 2, b)
    l1 = mid + rad
    l2 = mid - rad
    return stats.where(F.col("n") >= 2).select(
        by, "n", "cx", "cy", F.sqrt(F.lit(q) * l1).alias("major"),
        F.sqrt(F.greatest(F.lit(q) * l2, F.lit(0.0))).alias("minor"),
        (F.atan2(2 * b, a - c) / 2).alias("angle"))


def wine_confidence_ellipses(spark: SparkSession, base: str) -> DataFrame:
    """95% confidence ellipse of alcohol and flavanoids per cultivar."""
    samples = valid_samples(read_table(spark, base, "wine_samples"))
    return confidence_ellipses(samples, FEATURES[PLOT_PAIR[0]], FEATURES[PLOT_PAIR[1]])


def wine_ellipse_outline(spark: SparkSession, base: str, points: int = 100) -> DataFrame:
    """Points on the outline of each cultivar's confidence ellipse, ready to draw."""
    t = 2 * math.pi * F.col("k") / points
    along, across = F.col("major") * F.cos(t), F.col("minor") * F.sin(t)
    turn = F.col("angle")
    return wine_confidence_ellipses(spark, base).withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).select(
        LABEL, "k", (F.col("cx") + along * F.cos(turn) - across * F.sin(turn)).alias("x"),
        (F.col("cy") + along * F.sin(turn) + across * F.cos(turn)).alias("y"))


def wine_text_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Lines that :func:`read_wine_text` sets aside: ``pos``, ``line`` and ``reason``.

    The reason is ``field_count`` or, for an empty or unparsable field, ``bad_value``.
    """
    counted = F.col("reason") == "field_count"
    return read_wine_text(spark, path).rejected.select(
        "pos", "line", F.when(counted, "field_count").otherwise("bad_value").alias("reason"))


def read_wine_text(spark: SparkSession, path: str) -> Parsed:
    """Headerless comma-separated analyses, label first, into ``(pos, label, features)``.

    ``pos`` is the zero-based line number over the files in name order. A line with an
    empty or unparsable field, or another number of fields, is set aside with its text.
    """
    return read_labeled_vectors(spark, path, ",", len(FEATURES), label_at="first")


# Expected-result SQL (DuckDB dialect) for the tests.
_FEATS = ", ".join(FEATURES)
_VALID_SQL = f"""
SELECT DISTINCT ON (sample_id) * FROM wine_samples
WHERE {' AND '.join(f'{f} IS NOT NULL' for f in FEATURES)}
"""
SPLIT_SQL = f"""
WITH v AS ({_VALID_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY md5('0:' || sample_id::VARCHAR), sample_id) AS rk,
             count(*) OVER () AS n FROM v)
SELECT sample_id, CASE WHEN rk <= floor(n * 130 / 178 + 0.5) THEN 'train' ELSE 'test' END AS split FROM r
"""
CLASS_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT v.cultivar, sp.split FROM ({_VALID_SQL}) v JOIN ({SPLIT_SQL}) sp USING (sample_id)),
c AS (SELECT split, cultivar, count(*)::BIGINT AS n FROM s GROUP BY split, cultivar)
SELECT split, cultivar, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""
_TRAIN_SQL = f"SELECT v.* FROM ({_VALID_SQL}) v JOIN ({SPLIT_SQL}) sp USING (sample_id) WHERE sp.split = 'train'"
_TRAIN_LONG_SQL = f"""
SELECT t.cultivar, u.feature, u.feature_index, u.x FROM ({_TRAIN_SQL}) t,
LATERAL (VALUES {', '.join(f"('{f}', {i}, t.{f})" for i, f in enumerate(FEATURES))}) u(feature, feature_index, x)
"""
FEATURE_SPREAD_SQL = f"""
SELECT feature, cultivar, count(*)::BIGINT AS n, stddev_pop(x) AS stddev FROM ({_TRAIN_LONG_SQL}) GROUP BY feature, cultivar
UNION ALL
SELECT feature, 0, count(*)::BIGINT, stddev_pop(x) FROM ({_TRAIN_LONG_SQL}) GROUP BY feature
"""
FIT_1D_SQL = f"""
WITH l AS ({_TRAIN_LONG_SQL}), c AS (SELECT cultivar, count(*) AS n FROM ({_TRAIN_SQL}) GROUP BY cultivar)
SELECT l.feature, l.feature_index, l.cultivar, c.n::BIGINT AS n, c.n / sum(c.n) OVER (PARTITION BY l.feature) AS prior,
  avg(l.x) AS mean, var_pop(l.x) AS var
FROM l JOIN c USING (cultivar) GROUP BY l.feature, l.feature_index, l.cultivar, c.n
"""
PADDED_RANGE_SQL = f"""
SELECT feature, min(x) AS min_value, max(x) AS max_value, min(x) - 0.2 * (max(x) - min(x)) AS lo,
  max(x) + 0.2 * (max(x) - min(x)) AS hi FROM ({_TRAIN_LONG_SQL}) GROUP BY feature
"""
ELLIPSES_SQL = f"""
WITH s AS (SELECT cultivar, count(*) AS n, avg(alcohol) AS cx, avg(flavanoids) AS cy, var_samp(alcohol) AS a,
  covar_samp(alcohol, flavanoids) AS b, var_samp(flavanoids) AS c FROM ({_VALID_SQL}) GROUP BY cultivar)
SELECT cultivar, n::BIGINT, cx, cy,
  sqrt(-2 * ln(1 - 0.95) * ((a + c) / 2 + sqrt(((a - c) / 2) ^ 2 + b * b))) AS major,
  sqrt(-2 * ln(1 - 0.95) * ((a + c) / 2 - sqrt(((a - c) / 2) ^ 2 + b * b))) AS minor,
  atan2(2 * b, a - c) / 2 AS angle
FROM s WHERE n >= 2
"""
_SCORE_1D = """ln(m.prior) - ln(2 * pi() * m.var) / 2 - (s.x - m.mean) ^ 2 / (2 * m.var)"""
FEATURE_SWEEP_SQL = f"""
WITH sp AS ({SPLIT_SQL}),
v AS (SELECT v.*, sp.split FROM ({_VALID_SQL}) v JOIN sp USING (sample_id)),
l AS (SELECT v.sample_id, v.split, v.cultivar, u.feature, u.x FROM v,
      LATERAL (VALUES {', '.join(f"('{f}', v.{f})" for f in FEATURES)}) u(feature, x)),
m AS ({FIT_1D_SQL}),
sc AS (SELECT s.sample_id, s.split, s.cultivar, s.feature, m.cultivar AS cand, {_SCORE_1D} AS score
       FROM l s JOIN m ON m.feature = s.feature AND m.var > 0),
p AS (SELECT sample_id, split, feature, arg_max(cand, [score, -cand]) AS predicted FROM sc GROUP BY ALL),
e AS (SELECT l.split, l.feature, count(*) FILTER (WHERE p.predicted IS DISTINCT FROM l.cultivar) AS errors, count(*) AS n
      FROM l LEFT JOIN p USING (sample_id, split, feature) GROUP BY ALL)
SELECT f.feature,
  coalesce(tr.errors, 0)::BIGINT AS train_errors, tr.errors / tr.n AS train_error_rate,
  coalesce(te.errors, 0)::BIGINT AS test_errors, te.errors / te.n AS test_error_rate
FROM (SELECT DISTINCT feature FROM l) f
LEFT JOIN e tr ON tr.feature = f.feature AND tr.split = 'train'
LEFT JOIN e te ON te.feature = f.feature AND te.split = 'test'
"""
HISTOGRAMS_SQL = f"""
WITH l AS ({_TRAIN_LONG_SQL}),
s AS (SELECT feature, cultivar, min(x) AS lo, max(x) AS hi, count(*) AS nc, (max(x) - min(x)) / 10e0 AS w
      FROM l GROUP BY feature, cultivar),
k AS (SELECT l.feature, l.cultivar, s.lo, s.w, l.x, (floor((l.x - s.lo) / s.w) + 1)::INTEGER AS k0
      FROM l JOIN s USING (feature, cultivar) WHERE s.w > 0),
b AS (SELECT feature, cultivar, least(greatest(CASE WHEN x < lo + (k0 - 1) * w THEN k0 - 1
        WHEN x >= lo + k0 * w THEN k0 + 1 ELSE k0 END, 1), 10) AS bin FROM k),
c AS (SELECT feature, cultivar, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT s.*, r.bin FROM s, range(1, 11) r(bin) WHERE s.w > 0)
SELECT g.feature, g.cultivar, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
  coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / (g.nc * g.w) AS density
FROM g LEFT JOIN c USING (feature, cultivar, bin)
UNION ALL
SELECT feature, cultivar, 1, lo, hi, nc::BIGINT, NULL FROM s WHERE w = 0 OR w IS NULL
"""
CLASSIFY_1D_SQL = f"""
WITH sp AS ({SPLIT_SQL}),
v AS (SELECT v.*, sp.split FROM ({_VALID_SQL}) v JOIN sp USING (sample_id) WHERE sp.split = 'test'),
l AS (SELECT v.sample_id, v.cultivar, u.feature, u.x FROM v,
      LATERAL (VALUES {', '.join(f"('{f}', v.{f})" for f in FEATURES)}) u(feature, x)),
m AS ({FIT_1D_SQL}),
sc AS (SELECT s.sample_id, s.feature, m.cultivar AS cand, {_SCORE_1D} AS score
       FROM l s JOIN m ON m.feature = s.feature AND m.var > 0),
p AS (SELECT sample_id, feature, arg_max(cand, [score, -cand]) AS predicted FROM sc GROUP BY ALL)
SELECT l.sample_id, l.feature, l.cultivar AS actual, p.predicted FROM l LEFT JOIN p USING (sample_id, feature)
"""
TOP_FEATURES_SQL = f"""
WITH s AS ({FEATURE_SWEEP_SQL}),
i AS (SELECT * FROM (VALUES {', '.join(f"('{f}', {i})" for i, f in enumerate(FEATURES))}) t(feature, idx)),
l AS (SELECT 'train' AS split, s.feature, i.idx, s.train_errors AS errors FROM s JOIN i USING (feature)
      UNION ALL SELECT 'test', s.feature, i.idx, s.test_errors FROM s JOIN i USING (feature)),
r AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY errors, idx) AS rank FROM l)
SELECT split, rank::INTEGER AS rank, feature, errors FROM r WHERE rank <= 3
"""


def _cov_sql(source: str, fn: str) -> str:
    cov = ", ".join("[" + ", ".join(f"{fn}({a}, {b})" for b in FEATURES) + "]" for a in FEATURES)
    return (f"SELECT cultivar, count(*)::BIGINT AS n, [{', '.join(f'avg({f})' for f in FEATURES)}] AS mean, "
            f"[{cov}] AS cov FROM ({source}) GROUP BY cultivar")


MEAN_COVARIANCE_SQL = _cov_sql(_VALID_SQL, "covar_samp")
FIT_GAUSSIAN_SQL = f"""
WITH f AS ({_cov_sql(_TRAIN_SQL, "covar_pop")})
SELECT cultivar, n, n / sum(n) OVER () AS prior, mean, cov FROM f
"""
DENSITY_CURVES_SQL = f"""
WITH m AS ({FIT_1D_SQL}),
g AS (SELECT feature, cultivar, mean, var, mean - 3 * sqrt(var) AS lo, mean + 3 * sqrt(var) AS hi FROM m WHERE var > 0)
SELECT feature, cultivar, r.i::INTEGER AS i, lo + r.i * (hi - lo) / 999e0 AS x,
  exp(-(((lo + r.i * (hi - lo) / 999e0) - mean) ^ 2) / (2 * var)) / sqrt(2 * pi() * var) AS density
FROM g, range(1000) r(i)
"""
_PAIR_FIT_SQL = f"""
WITH t AS ({_TRAIN_SQL}),
l AS (SELECT t.sample_id, t.cultivar, u.idx, u.x FROM t,
      LATERAL (VALUES {', '.join(f"({i}, t.{f})" for i, f in enumerate(FEATURES))}) u(idx, x)),
n AS (SELECT cultivar, count(*) AS n, count(*) / sum(count(*)) OVER () AS prior FROM t GROUP BY cultivar)
SELECT a.cultivar, a.idx AS f1, b.idx AS f2, n.prior, avg(a.x) AS mx, avg(b.x) AS my,
  var_pop(a.x) AS va, covar_pop(a.x, b.x) AS vb, var_pop(b.x) AS vc
FROM l a JOIN l b ON a.sample_id = b.sample_id AND a.idx < b.idx JOIN n ON n.cultivar = a.cultivar
GROUP BY a.cultivar, a.idx, b.idx, n.prior
"""
PAIR_SWEEP_SQL = f"""
WITH f AS ({_PAIR_FIT_SQL}),
sp AS ({SPLIT_SQL}),
te AS (SELECT v.* FROM ({_VALID_SQL}) v JOIN sp USING (sample_id) WHERE sp.split = 'test'),
l AS (SELECT te.sample_id, te.cultivar, u.idx, u.x FROM te,
      LATERAL (VALUES {', '.join(f"({i}, te.{f})" for i, f in enumerate(FEATURES))}) u(idx, x)),
p AS (SELECT a.sample_id, a.cultivar, a.idx AS f1, b.idx AS f2, a.x AS x, b.x AS y
      FROM l a JOIN l b ON a.sample_id = b.sample_id AND a.idx < b.idx),
s AS (SELECT p.sample_id, p.cultivar, p.f1, p.f2, f.cultivar AS cand,
        ln(f.prior) - ln(2 * pi()) - ln(f.va * f.vc - f.vb * f.vb) / 2
        - (f.vc * (p.x - f.mx) ^ 2 - 2 * f.vb * (p.x - f.mx) * (p.y - f.my) + f.va * (p.y - f.my) ^ 2)
          / (2 * (f.va * f.vc - f.vb * f.vb)) AS score
      FROM p JOIN f ON f.f1 = p.f1 AND f.f2 = p.f2 AND f.va * f.vc - f.vb * f.vb > 0),
w AS (SELECT sample_id, f1, f2, arg_max(cand, [score, -cand]) AS pred FROM s GROUP BY ALL),
e AS (SELECT p.f1, p.f2, count(*) FILTER (WHERE w.pred IS DISTINCT FROM p.cultivar) AS errors, count(*) AS n
      FROM p LEFT JOIN w USING (sample_id, f1, f2) GROUP BY p.f1, p.f2),
nm AS (SELECT * FROM (VALUES {', '.join(f"({i}, '{f}')" for i, f in enumerate(FEATURES))}) t(idx, name))
SELECT e.f1::INTEGER AS f1, e.f2::INTEGER AS f2, a.name AS name1, b.name AS name2, e.errors::BIGINT AS test_errors,
  e.errors / e.n AS test_error_rate
FROM e JOIN nm a ON a.idx = e.f1 JOIN nm b ON b.idx = e.f2
"""
BEST_PAIR_SQL = f"""
SELECT f1, f2, name1, name2, test_errors FROM ({PAIR_SWEEP_SQL}) ORDER BY test_errors, f1, f2 LIMIT 1
"""
_GRID_SQL = f"""
WITH r AS ({PADDED_RANGE_SQL}),
a AS (SELECT lo, hi FROM r WHERE feature = 'alcohol'), b AS (SELECT lo, hi FROM r WHERE feature = 'flavanoids')
SELECT i.i::INTEGER AS i, j.j::INTEGER AS j, a.lo + i.i * (a.hi - a.lo) / 199e0 AS x,
  b.lo + j.j * (b.hi - b.lo) / 199e0 AS y
FROM a, b, range(200) i(i), range(200) j(j)
"""
_PLOT_FIT_SQL = f"SELECT * FROM ({_PAIR_FIT_SQL}) WHERE f1 = 0 AND f2 = 6"
_LOG_DENSITY_2D = ("- ln(2 * pi()) - ln(f.va * f.vc - f.vb * f.vb) / 2 - (f.vc * (g.x - f.mx) ^ 2 "
                   "- 2 * f.vb * (g.x - f.mx) * (g.y - f.my) + f.va * (g.y - f.my) ^ 2) / (2 * (f.va * f.vc - f.vb * f.vb))")
DENSITY_GRID_SQL = f"""
WITH g AS ({_GRID_SQL}), f AS ({_PLOT_FIT_SQL}),
d AS (SELECT f.cultivar, g.i, g.j, g.x, g.y, {_LOG_DENSITY_2D} AS log_density,
        - ln(2 * pi()) - ln(f.va * f.vc - f.vb * f.vb) / 2 AS peak
      FROM g, f WHERE f.va * f.vc - f.vb * f.vb > 0)
SELECT cultivar, i, j, x, y, log_density,
  CASE WHEN log_density >= peak - 1 THEN 1 WHEN log_density >= peak - 2 THEN 2
       WHEN log_density >= peak - 3 THEN 3 ELSE 4 END AS band
FROM d
"""
DECISION_GRID_SQL = f"""
WITH g AS ({_GRID_SQL}), f AS ({_PLOT_FIT_SQL}),
s AS (SELECT g.i, g.j, g.x, g.y, f.cultivar, ln(f.prior) {_LOG_DENSITY_2D} AS score
      FROM g, f WHERE f.va * f.vc - f.vb * f.vb > 0)
SELECT i, j, x, y, arg_max(cultivar, [score, -cultivar]) AS predicted FROM s GROUP BY i, j, x, y
"""
