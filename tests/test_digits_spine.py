import io

import numpy as np
import pytest

from tessera.operators.wide_gaussian import BLOCK_COLUMNS, fit_wide
from tessera.plans import digits, spine
from tessera.sources.npy import read_npy
from tests.compare import check

DT = ["digit_images", "digit_labels"]


@pytest.mark.parametrize("name,sql", [
    ("digits_zip_labels", digits.ZIP_SQL),
    ("digits_dataset_shape", digits.DATASET_SHAPE_SQL),
    ("digits_class_distribution", digits.CLASS_DISTRIBUTION_SQL),
    ("digits_centroid_distances", digits.CENTROID_DISTANCES_SQL),
    ("digits_nn_classify", digits.CLASSIFY_SQL),
    ("digits_nn_error", digits.NN_ERROR_SQL),
    ("digits_nn_confusion", digits.NN_CONFUSION_SQL),
    ("digits_class_outcomes", digits.CLASS_OUTCOMES_SQL),
    ("digits_l1_l2_disagreement", digits.DISAGREEMENT_SQL),
    ("digits_centroid_error", digits.CENTROID_ERROR_SQL),
    ("digits_quarantine", digits.QUARANTINE_SQL),
])
def test_digits_match_sql(spark, sf01, name, sql):
    check(getattr(digits, name)(spark, sf01), sql, sf01, DT)


@pytest.mark.parametrize("name,sql", [
    ("spine_split_ranges", spine.SPLIT_RANGES_SQL),
    ("spine_concat_slices", spine.CONCAT_SQL),
    ("spine_load_labels", spine.LOAD_LABELS_SQL),
    ("spine_split_distribution", spine.SPLIT_DISTRIBUTION_SQL),
    ("spine_nn_confusion", spine.NN_CONFUSION_SQL),
    ("spine_nn_error", spine.NN_ERROR_SQL),
    ("spine_class_outcomes", spine.CLASS_OUTCOMES_SQL),
    ("spine_l1_l2_disagreement", spine.DISAGREEMENT_SQL),
])
def test_spine_match_sql(spark, sf01, name, sql):
    check(getattr(spine, name)(spark, sf01), sql, sf01, ["spine_exams"])


def test_zip_labels_reasons(spark):
    # Made-up images: valid, short, NaN, null, conflicting labels, no label, plus an orphan label.
    v = [1.0] * 4
    images = spark.createDataFrame([(1, "train", v), (2, "train", v[:3]), (3, "test", [1.0, float("nan"), 1.0, 1.0]),
                                    (4, "test", None), (5, "test", v), (6, "test", v)],
                                   "image_id long, split string, pixels array<double>")
    labels = spark.createDataFrame([(1, 3), (1, 3), (2, 1), (3, 1), (4, 1), (5, 1), (5, 2), (6, None), (9, 4)],
                                   "image_id long, label int")
    rows, bad = digits.zip_labels(images, labels, width=4)
    assert [r["image_id"] for r in rows.collect()] == [1]
    reasons = {r["image_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "bad_vector", 3: "bad_vector", 4: "bad_vector", 5: "conflicting_labels",
                       6: "no_label", 9: "orphan_label"}


def test_confusion_cells_sum_to_tests(spark, sf01):
    cells = spine.spine_nn_confusion(spark, sf01).collect()
    err = {r["metric"]: r for r in spine.spine_nn_error(spark, sf01).collect()}
    for m in ("l2", "l1"):
        assert len([c for c in cells if c["metric"] == m]) == 9
        assert sum(c["n"] for c in cells if c["metric"] == m) == err[m]["n_test"]
        wrong = sum(c["n"] for c in cells if c["metric"] == m and c["actual"] != c["predicted"])
        assert wrong == err[m]["n_wrong"]


def test_digit_classify_agrees_with_nearest(spark, sf01):
    pred = {r["image_id"]: r for r in digits.digits_nn_classify(spark, sf01).collect()}
    nn = {r["image_id"]: r["nn_id"] for r in digits.digits_nearest_l2(spark, sf01).collect()}
    lab = {r["image_id"]: r["label"] for r in digits.digits_zip_labels(spark, sf01).collect()}
    assert pred.keys() == nn.keys()
    for k, r in pred.items():
        assert r["predicted_l2"] == lab[nn[k]] and r["actual"] == lab[k]
    dis = digits.digits_l1_l2_disagreement(spark, sf01).first()
    assert dis["n_differ"] == sum(1 for r in pred.values() if r["predicted_l1"] != r["predicted_l2"])


def test_npy_reader(spark, tmp_path):
    a = np.arange(12, dtype=np.float64).reshape(3, 4)
    np.save(tmp_path / "a.npy", a)
    rows = read_npy(spark, str(tmp_path), width=4).orderBy("pos").collect()
    assert [(r["file"], r["pos"], r["features"]) for r in rows] == [("a.npy", i, a[i].tolist()) for i in range(3)]


@pytest.mark.parametrize("arr", [np.array([{"a": 1}], dtype=object), np.zeros((2, 5)), np.zeros(4)])
def test_npy_reader_rejects(spark, tmp_path, arr):
    buf = io.BytesIO()
    np.save(buf, arr, allow_pickle=True)
    (tmp_path / "bad.npy").write_bytes(buf.getvalue())
    with pytest.raises(Exception, match="bad.npy"):
        read_npy(spark, str(tmp_path), width=4).collect()


def test_wide_moments_match_numpy(spark, sf01, tmp_path, monkeypatch):
    # Few images to a slice, so that products of several slices are added up.
    monkeypatch.setattr("tessera.operators.wide_gaussian.SLICE_BYTES", 8 * 784 * 4)
    monkeypatch.setattr("tessera.operators.wide_gaussian.ADDED_AT_ONCE", 2)
    rows = digits.digits_zip_labels(spark, sf01)
    fit_wide(rows, f"{tmp_path}/fit", "label", "pixels")
    local = {}
    for r in rows.collect():
        local.setdefault(r["label"], []).append(r["pixels"])
    classes = {r["label"]: r for r in spark.read.parquet(f"{tmp_path}/fit/classes").collect()}
    cov = {label: np.full((784, 784), np.nan) for label in local}
    for r in spark.read.parquet(f"{tmp_path}/fit/covariance").collect():
        part = np.array(r["values"]).reshape(min(BLOCK_COLUMNS, 784 - r["low"]), -1)
        cov[r["label"]][r["low"]:r["low"] + part.shape[0], r["high"]:r["high"] + part.shape[1]] = part
        cov[r["label"]][r["high"]:r["high"] + part.shape[1], r["low"]:r["low"] + part.shape[0]] = part.T
    assert classes.keys() == local.keys()
    for label, vectors in local.items():
        x = np.array(vectors)
        assert classes[label]["n"] == len(x) and classes[label]["prior"] == pytest.approx(len(x) / sum(map(len, local.values())))
        assert np.allclose(classes[label]["mean"], x.mean(axis=0))
        assert np.allclose(cov[label], np.cov(x, rowvar=False, ddof=0) if len(x) > 1 else 0, rtol=1e-8, atol=1e-6)


def _images(rng, n, width=150):
    # Made-up images of three digits; the last column never varies.
    labels = rng.integers(0, 3, n)
    pixels = rng.normal(0, 20, (n, width)) @ np.diag(np.linspace(0.2, 1.5, width)) + 30 * labels[:, None] * (np.arange(width) % 3 == labels[:, None])
    pixels[:, -1] = 7.0
    return labels, pixels.round()


def test_wide_gaussian_equals_numpy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tessera.operators.wide_gaussian.BLOCK_COLUMNS", 64)
    monkeypatch.setattr("tessera.operators.wide_gaussian.SLICE_BYTES", 8 * 150 * 40)
    monkeypatch.setattr("tessera.operators.wide_gaussian.ADDED_AT_ONCE", 2)
    labels, pixels = _images(np.random.default_rng(2), 600)
    labels[0] = 9  # a digit with a single training image
    split = np.where(np.arange(600) % 4, "train", "test")
    split[0] = "train"
    rows = [(i, split[i], int(labels[i]), pixels[i].tolist()) for i in range(600)]
    table = spark.createDataFrame(rows, "image_id long, split string, label int, pixels array<double>")
    got = {r["image_id"]: r["predicted"] for r in digits.classify_gaussian(table, f"{tmp_path}/model").collect()}
    train, test = np.flatnonzero(split == "train"), np.flatnonzero(split == "test")
    scores = {}
    for digit in sorted(set(labels[train])):
        x = pixels[train][labels[train] == digit]
        cov, z = np.cov(x, rowvar=False, ddof=0) if len(x) > 1 else np.zeros((150, 150)), pixels[test] - x.mean(axis=0)
        cov = cov + digits.PIXEL_RIDGE * np.eye(150)
        scores[digit] = np.log(len(x) / len(train)) - (np.linalg.slogdet(cov)[1] + np.einsum("ij,ij->i", z @ np.linalg.inv(cov), z)) / 2
    want = np.array(list(scores))[np.argmax(list(scores.values()), axis=0)]
    assert got == dict(zip(test.tolist(), want.tolist()))
    error = spark.read.parquet(f"{tmp_path}/model/error").first()
    assert (error["n_test"], error["n_wrong"]) == (len(test), int((want != labels[test]).sum()))
    untrained = digits.classify_gaussian(table.where("split = 'test'"), f"{tmp_path}/none")
    assert {r["predicted"] for r in untrained.collect()} == {None}


def test_suspect_labels_equal_brute_force(spark, tmp_path):
    labels, pixels = _images(np.random.default_rng(3), 300, 30)
    labels[::25] = (labels[::25] + 1) % 3  # made-up wrong labels
    rows = [(i, "train", int(labels[i]), pixels[i].tolist()) for i in range(300)]
    table = spark.createDataFrame(rows, "image_id long, split string, label int, pixels array<double>")
    got = {r["image_id"]: tuple(r)[2:] for r in digits.suspect_labels(table, f"{tmp_path}/out").collect()}
    want = {}
    for i in range(300):
        apart = np.sqrt(((pixels - pixels[i]) ** 2).sum(axis=1))
        near = [j for j in np.lexsort((np.arange(300), apart)) if j != i][:5]
        votes = np.bincount(labels[near], minlength=3)
        if votes.max() >= 3 and votes.argmax() != labels[i]:
            want[i] = (int(labels[i]), int(votes.argmax()), int(votes.max()), int(near[0]), pytest.approx(apart[near[0]]))
    assert got == want and want
    assert spark.read.parquet(f"{tmp_path}/out/report").first()["pairs"] == 300 * 300
