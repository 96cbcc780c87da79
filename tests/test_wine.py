import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.gaussian import fit_full, gather
from tessera.plans import wine
from tessera.session import read_table
from tests.compare import check

T = ["wine_samples"]


@pytest.mark.parametrize("name,sql", [
    ("wine_split_shuffled", wine.SPLIT_SQL),
    ("wine_class_distribution", wine.CLASS_DISTRIBUTION_SQL),
    ("wine_feature_spread", wine.FEATURE_SPREAD_SQL),
    ("wine_fit_gaussian_1d", wine.FIT_1D_SQL),
    ("wine_feature_sweep", wine.FEATURE_SWEEP_SQL),
    ("wine_padded_range", wine.PADDED_RANGE_SQL),
    ("wine_confidence_ellipses", wine.ELLIPSES_SQL),
    ("wine_histograms", wine.HISTOGRAMS_SQL),
    ("wine_classify_1d", wine.CLASSIFY_1D_SQL),
    ("wine_mean_covariance", wine.MEAN_COVARIANCE_SQL),
    ("wine_fit_gaussian", wine.FIT_GAUSSIAN_SQL),
    ("wine_density_curves", wine.DENSITY_CURVES_SQL),
    ("wine_pair_sweep", wine.PAIR_SWEEP_SQL),
    ("wine_decision_grid", wine.DECISION_GRID_SQL),
])
def test_matches_sql(spark, sf01, name, sql):
    check(getattr(wine, name)(spark, sf01), sql, sf01, T)


def test_split_ignores_partitioning(spark, sf01):
    df = read_table(spark, sf01, "wine_samples")
    a = {tuple(r) for r in wine.split_samples(df).select("sample_id", "split").collect()}
    b = {tuple(r) for r in wine.split_samples(df.repartition(13, "ash")).select("sample_id", "split").collect()}
    assert a == b


def _numpy_data(spark, sf01):
    rows = wine.split_samples(read_table(spark, sf01, "wine_samples")).collect()
    x = np.array([[r[f] for f in wine.FEATURES] for r in rows])
    y = np.array([r["cultivar"] for r in rows])
    split = np.array([r["split"] for r in rows])
    ids = np.array([r["sample_id"] for r in rows])
    return x, y, split, ids


def test_full_gaussian_and_pairs_match_numpy(spark, sf01):
    x, y, split, ids = _numpy_data(spark, sf01)
    tr, te = split == "train", split == "test"
    labels = sorted(set(y[tr]))
    model = {}
    for c in labels:
        xc = x[tr & (y == c)]
        model[c] = (len(xc) / tr.sum(), xc.mean(axis=0), np.cov(xc, rowvar=False, ddof=0))
    fitted = {m.label: m for m in gather(fit_full(wine.split_samples(read_table(spark, sf01, "wine_samples"))
                                                  .where("split = 'train'"), "cultivar", wine.FEATURES), "cultivar")}
    for c in labels:
        assert np.allclose(np.array(fitted[c].cov), model[c][2], rtol=1e-8, atol=1e-9)
    # Quadratic discriminant over all 13 features.
    def qda(rows, feats):
        scores = []
        for c in labels:
            prior, mu, cov = model[c]
            s = cov[np.ix_(feats, feats)]
            z = rows[:, feats] - mu[feats]
            _, logdet = np.linalg.slogdet(s)
            q = np.einsum("ij,jk,ik->i", z, np.linalg.inv(s), z)
            scores.append(math.log(prior) - 0.5 * (len(feats) * math.log(2 * math.pi) + logdet + q))
        return np.array(labels)[np.argmax(np.array(scores), axis=0)]
    want = dict(zip(ids[te], qda(x[te], list(range(13)))))
    got = {r["sample_id"]: r["predicted"] for r in wine.wine_classify_gaussian(spark, sf01).collect()}
    assert got == want
    sweep = {(r["f1"], r["f2"]): r["test_errors"] for r in wine.wine_pair_sweep(spark, sf01).collect()}
    assert len(sweep) == 78
    for i, j in combinations(range(13), 2):
        assert sweep[(i, j)] == int(np.sum(qda(x[te], [i, j]) != y[te]))


def test_histogram_example(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (0, 5, 10)] + [(2, 3.0), (2, 3.0)], "cultivar int, x double")
    wide = df.select("cultivar", *[F.col("x").alias(f) for f in wine.FEATURES])
    rows = wine.histograms(wide, bins=2).where("feature = 'alcohol'").collect()
    c1 = sorted((r["bin"], r["n"]) for r in rows if r["cultivar"] == 1)
    assert c1 == [(1, 1), (2, 2)]
    c2 = [r for r in rows if r["cultivar"] == 2]
    assert len(c2) == 1 and c2[0]["n"] == 2 and c2[0]["density"] is None


def test_ellipse_example(spark):
    # Four points whose sample covariance is [[4, 0], [0, 1]].
    a, b = math.sqrt(6.0), math.sqrt(1.5)
    pts = [(1, a, 0.0), (1, -a, 0.0), (1, 0.0, b), (1, 0.0, -b), (2, 1.0, 1.0)]
    df = spark.createDataFrame(pts, "cultivar int, x double, y double")
    rows = wine.confidence_ellipses(df, "x", "y").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["major"], r["minor"], r["angle"]) == (pytest.approx(4.8955, abs=1e-4), pytest.approx(2.4477, abs=1e-4),
                                                    pytest.approx(0.0))


def test_whole_jobs_read_text(spark, sf01, tmp_path):
    # The table as text, with repeated and (made-up) damaged lines.
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("sample_id", "cultivar", *wine.FEATURES)]
    lines = read_table(spark, sf01, "wine_samples").select(F.concat_ws(",", *fields).alias("value"))
    first = lines.first()["value"]
    bad = [first + ",1", "x" + first, first.rsplit(",", 1)[0], "", first.rsplit(",", 1)[0] + ",1.5d"]
    lines.union(lines.limit(20)).union(spark.createDataFrame([(b,) for b in bad], "value string")).write.text(f"{tmp_path}/text")
    check(wine.top_features_job(spark, f"{tmp_path}/text", f"{tmp_path}/one"), wine.TOP_FEATURES_SQL, sf01, T)
    check(wine.best_pair_job(spark, f"{tmp_path}/text", f"{tmp_path}/two"), wine.BEST_PAIR_SQL, sf01, T)
    rejected = {r["line"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/one/rejected").collect()}
    assert set(bad) <= set(rejected) and rejected[first + ",1"] == "field_count"
    check(spark.read.parquet(f"{tmp_path}/one/errors").drop("feature_index"), wine.FEATURE_SWEEP_SQL, sf01, T)


def _refitted(x, y, predict):
    """Errors when the classifier is fitted again without each sample."""
    return sum(predict(np.delete(x, i, 0), np.delete(y, i), x[i]) != y[i] for i in range(len(x)))


def _gaussian(x, y, one, common):
    scores = {}
    away = np.concatenate([x[y == c] - x[y == c].mean(axis=0) for c in np.unique(y)])
    for c in np.unique(y):
        own = x[y == c] - x[y == c].mean(axis=0)
        s = away.T @ away / len(x) if common else own.T @ own / len(own)
        if np.linalg.matrix_rank(s) == len(s):
            z = one - x[y == c].mean(axis=0)
            scores[c] = np.log(np.mean(y == c)) - (np.linalg.slogdet(s)[1] + z @ np.linalg.inv(s) @ z) / 2
    return max(sorted(scores), key=scores.get, default=None)


def test_leave_one_out_equals_refitting(spark):
    # Made-up samples: cultivar 3 has one sample more than it needs, cultivar 4 a single one.
    rng = np.random.default_rng(5)
    sizes = {1: 40, 2: 45, 3: 14, 4: 1}
    y = np.repeat(list(sizes), list(sizes.values()))
    x = np.concatenate([rng.normal(c / 3, 1, (n, 13)) * np.arange(1, 14) for c, n in sizes.items()])
    rows = [(i, int(c), *v) for i, (c, v) in enumerate(zip(y, x.tolist()))]
    table = spark.createDataFrame(rows, ", ".join(["sample_id long", "cultivar int", *(f"{f} double" for f in wine.FEATURES)]))
    got = {r["method"]: r for r in wine.compare_classifiers(table).collect()}
    scaled = (x - x.mean(axis=0)) / x.std(axis=0)
    near = [min((j for j in range(len(x)) if j != i), key=lambda j: ((scaled[i] - scaled[j]) ** 2).sum()) for i in range(len(x))]
    assert {m: r["errors"] for m, r in got.items()} == {
        "qda": _refitted(x, y, lambda *a: _gaussian(*a, False)), "lda": _refitted(x, y, lambda *a: _gaussian(*a, True)),
        "1nn": int((y[near] != y).sum())}
    assert all(r["n"] == 100 and r["accuracy"] == pytest.approx(1 - r["errors"] / 100) for r in got.values())
    assert [tuple(r)[1:] for r in wine.compare_classifiers(table.limit(0)).collect()] == [(0, 0, None)] * 3


def test_measurements_are_added_by_their_errors(spark, sf01, tmp_path):
    x, y, split, _ = _numpy_data(spark, sf01)
    train, test = split == "train", split == "test"
    chosen, want = [], []
    for step in range(1, 4):  # refitting is slow, so only the first steps are compared
        found = []
        for i in (i for i in range(13) if i not in chosen):
            at = [*chosen, i]
            found.append((_refitted(x[train][:, at], y[train], lambda *a: _gaussian(*a, False)), i))
        errors, added = min(found)
        chosen.append(added)
        wrong = sum(_gaussian(x[train][:, chosen], y[train], one, False) != c for one, c in zip(x[test][:, chosen], y[test]))
        want.append((step, wine.FEATURES[added], errors, wrong))
    got = wine.choose_measurements(wine.split_samples(read_table(spark, sf01, "wine_samples")).limit(10**6), f"{tmp_path}/model").orderBy("step").collect()
    assert [tuple(r)[:4] for r in got[:3]] == want
    assert {r["feature"] for r in got} == set(wine.FEATURES) and len(got) == 13
    best = [r for r in got if r["best"]]
    assert best == [min(got, key=lambda r: (r["train_errors"], r["step"]))]
    assert len(spark.read.parquet(f"{tmp_path}/model").first()["features"]) == best[0]["step"]


def test_grids(spark, sf01):
    check(wine.wine_density_grid(spark, sf01), wine.DENSITY_GRID_SQL, sf01, T)
    dec = wine.wine_decision_grid(spark, sf01)
    assert dec.count() == 200 * 200
    assert dec.select("i", "j").distinct().count() == 200 * 200


def test_read_text_rejects_bad_lines(spark, tmp_path):
    # Made-up analyses: one good line, one with an empty field, one too short.
    good = "1," + ",".join([".28"] * 13)
    (tmp_path / "w").mkdir()
    (tmp_path / "w" / "part-0.txt").write_text(good + "\n1," + ",".join([""] + ["1"] * 12) + "\n2,3\n" + good + "\n")
    parsed = wine.read_wine_text(spark, str(tmp_path / "w"))
    rows = parsed.rows.orderBy("pos").collect()
    assert [r["pos"] for r in rows] == [0, 3]
    assert rows[0]["features"] == [0.28] * 13
    assert parsed.rejected.count() == 2


def test_gaussian_confusion_equals_numpy(spark, sf01):
    import numpy as np
    columns = ["cultivar", *wine.FEATURES]
    split = wine.split_samples(spark.read.parquet(f"{sf01}/wine_samples.parquet"))
    train, test = (np.array([tuple(r) for r in split.where(f"split = '{name}'").select(*columns).collect()], dtype=float)
                   for name in ("train", "test"))
    labels, scores = np.unique(train[:, 0]), []
    for label in labels:
        x = train[train[:, 0] == label, 1:]
        cov, z = np.cov(x, rowvar=False, ddof=0), test[:, 1:] - x.mean(axis=0)
        scores.append(np.log(len(x) / len(train)) - (np.linalg.slogdet(cov)[1] + (z @ np.linalg.inv(cov) * z).sum(axis=1)) / 2)
    predicted = labels[np.argmax(scores, axis=0)]
    got = {(r["actual"], r["predicted"]): r["n"] for r in wine.wine_gaussian_confusion(spark, sf01).collect()}
    assert got == {(a, b): ((test[:, 0] == a) & (predicted == b)).sum() for a in labels for b in labels}
