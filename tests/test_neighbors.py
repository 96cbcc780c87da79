import numpy as np
import pandas as pd
import pytest

from tessera.operators import neighbors
from tessera.operators.cells import nearest_by_cells, save_cells, search_cells
from tessera.operators.neighbors import block_rows, nearest_by_metrics, nearest_neighbors, nearest_rows, pair_distances
from tessera.plans import digits, spine
from tests.compare import check


def _brute(q, t, metric):
    out = {}
    for qi, qv in q:
        best = None
        for ti, tv in sorted(t):
            d = np.sum((np.array(qv) - np.array(tv)) ** 2) if metric == "l2" else np.sum(np.abs(np.array(qv) - np.array(tv)))
            if best is None or d < best[1]:
                best = (ti, d)
        out[qi] = (best[0], float(np.sqrt(best[1]) if metric == "l2" else best[1]))
    return out


@pytest.mark.parametrize("metric", ["l2", "l1"])
@pytest.mark.parametrize("blocks", [(1_000, 1_000), (3, 4)])
def test_blocked_search_equals_brute_force(spark, metric, blocks):
    rng = np.random.default_rng(7)
    # Small integer vectors make exact ties common; ties must go to the lowest id.
    q = [(int(i), rng.integers(0, 3, 4).astype(float).tolist()) for i in range(25)]
    t = [(int(i), rng.integers(0, 3, 4).astype(float).tolist()) for i in range(100, 160)]
    qd = spark.createDataFrame(q, "id long, features array<double>")
    td = spark.createDataFrame(t, "id long, features array<double>")
    got = {r["id"]: (r["nn_id"], r["distance"]) for r in
           nearest_neighbors(qd, td, metric, query_block_rows=blocks[0], candidate_block_rows=blocks[1]).collect()}
    want = _brute(q, t, metric)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1])


def test_metric_example(spark):
    q = spark.createDataFrame([(9, [0.0, 0.0])], "id long, features array<double>")
    t = spark.createDataFrame([(0, [3.0, 0.0]), (1, [2.0, 2.0])], "id long, features array<double>")
    assert nearest_neighbors(q, t, "l1").first()["nn_id"] == 0
    assert nearest_neighbors(q, t, "l2").first()["nn_id"] == 1


def test_empty_candidates(spark):
    q = spark.createDataFrame([(9, [0.0])], "id long, features array<double>")
    t = spark.createDataFrame([], "id long, features array<double>")
    assert nearest_neighbors(q, t, "l2").count() == 0


def test_pair_distances(spark):
    v = spark.createDataFrame([(1, [0.0, 0.0]), (2, [3.0, 4.0])], "id long, features array<double>")
    pairs = spark.createDataFrame([(1, 2)], "id_1 long, id_2 long")
    r = pair_distances(pairs, v).first()
    assert (r["sq_l2"], r["l2"], r["l1"]) == (25.0, 5.0, 7.0)


def test_spine_nearest_match_sql(spark, sf01):
    check(spine.spine_nearest_l2(spark, sf01), spine.NEAREST_L2_SQL, sf01, ["spine_exams"])
    check(spine.spine_nearest_l1(spark, sf01), spine.NEAREST_L1_SQL, sf01, ["spine_exams"])


def test_digit_nearest_match_sql(spark, sf01):
    tables = ["digit_images", "digit_labels"]
    check(digits.digits_nearest_l2(spark, sf01), digits.NEAREST_L2_SQL, sf01, tables)
    check(digits.digits_nearest_l1(spark, sf01), digits.NEAREST_L1_SQL, sf01, tables)


def _brute_k(queries, rows, metric, k, skip_own):
    """Ids and distances of the k nearest rows to each query."""
    found = {}
    for q, x in queries:
        diff = [(np.array(y) - np.array(x), i) for i, y in rows if not (skip_own and i == q)]
        all_of_them = sorted((float((d ** 2).sum() if metric == "l2" else np.abs(d).sum()), i) for d, i in diff)
        found[q] = [(i, d ** 0.5 if metric == "l2" else d) for d, i in all_of_them[:k]]
    return found


@pytest.mark.parametrize("shape", ["boxes", "balls"])
@pytest.mark.parametrize("k,skip_own", [(1, False), (4, True)])
def test_saved_cells_equal_brute_force(spark, tmp_path, monkeypatch, shape, k, skip_own):
    # Made-up vectors on a small grid, so ties are common; a third of them are one point.
    monkeypatch.setattr("tessera.operators.cells.BLOCK_VECTORS", 60)
    rng = np.random.default_rng(11)
    rows = [(i, [2.0, 2.0, 2.0] if i % 3 == 0 else rng.integers(0, 12, 3).astype(float).tolist()) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, features array<double>")
    save_cells(table, f"{tmp_path}/cells", label="id", shape=shape, cell_bytes=400)
    queries = rows[:60] + [(1000, [50.0, -9.0, 3.0])]
    found = search_cells(spark.createDataFrame(queries, table.schema), f"{tmp_path}/cells", k, ("l2", "l1"), skip_own=skip_own)
    got = found.neighbours.orderBy("place").collect()
    assert all(r["nn_label"] == r["nn_id"] for r in got)
    for metric in ("l2", "l1"):
        want = _brute_k(queries, rows, metric, k, skip_own)
        for q, near in want.items():
            mine = [(r["nn_id"], r["distance"]) for r in got if r["metric"] == metric and r["id"] == q]
            assert [i for i, _ in mine] == [i for i, _ in near] and [d for _, d in mine] == pytest.approx([d for _, d in near])
    assert found.pairs == 61 * 400 and found.compared < found.pairs


def test_cells_with_few_or_no_rows(spark):
    two = spark.createDataFrame([(1, [0.0]), (2, [5.0])], "id long, features array<double>")
    got = nearest_by_cells(two, two, ("l2",), k=3, skip_own=True).collect()
    assert {(r["id"], r["place"], r["nn_id"], r["distance"]) for r in got} == {(1, 1, 2, 5.0), (2, 1, 1, 5.0)}
    assert nearest_by_cells(two, two.limit(0)).collect() == [] and nearest_by_cells(two.limit(0), two).collect() == []


def test_comparisons_grow_slower_than_pairs(spark, tmp_path):
    # Made-up vectors: ten times the rows on both sides are a hundred times the pairs.
    rng, compared = np.random.default_rng(4), []
    for n in (2_000, 20_000):
        table = spark.createDataFrame(list(enumerate(rng.random((n, 3)).tolist())), "id long, features array<double>")
        save_cells(table, f"{tmp_path}/{n}", cell_bytes=200 * 24)
        compared.append(search_cells(table, f"{tmp_path}/{n}", skip_own=True).compared)
    assert compared[1] < 20 * compared[0]


def test_label_counts_shuffle_no_pixels(spark, sf01):
    for job in (digits.digits_class_distribution, digits.digits_dataset_shape):
        plan = job(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
        above_scan = plan[:plan.index("Join")]
        assert "pixels" not in above_scan


def test_balls_grow_with_the_table(spark, tmp_path, monkeypatch):
    # Wide made-up vectors go to nearly all balls, so four times the table may have twice the balls.
    monkeypatch.setattr("tessera.operators.cells.BALL_BYTES", 100_000, raising=False)
    rng, balls = np.random.default_rng(5), []
    for n in (1_500, 6_000):
        table = spark.createDataFrame(pd.DataFrame({"id": range(n), "features": list(rng.random((n, 60)))}))
        save_cells(table, f"{tmp_path}/{n}", shape="balls")
        balls.append(spark.read.parquet(f"{tmp_path}/{n}/cells").count())
    assert 1 < balls[0] and balls[1] <= 2 * balls[0] + 1


@pytest.mark.parametrize("metric", ["l2", "l1"])
@pytest.mark.parametrize("kind", ["float32", "float64"])
def test_nearest_rows_equal_brute_force(metric, kind):
    # Made-up grey values; the second half repeats the first, so every distance is tied.
    rng = np.random.default_rng(6)
    rows = np.tile(rng.integers(0, 256, (40, 784)), (2, 1)).astype(kind)
    own = np.arange(80)
    query, at, d = nearest_rows(rows, rows, 5, metric, own)
    away = np.abs(rows[:, None].astype(float) - rows)
    all_of_them = (away ** 2 if metric == "l2" else away).sum(axis=2)
    all_of_them[own, own] = np.inf
    want = np.argsort(all_of_them, axis=1, kind="stable")[:, :5]
    assert (query == np.repeat(own, 5)).all() and (at == want.ravel()).all()
    assert (d == all_of_them[query, at]).all()


def test_few_grey_images_are_measured(monkeypatch):
    # Made-up images of a hundred shapes under noise: mostly dark, with a few bright spots.
    rng = np.random.default_rng(7)
    shapes = rng.exponential(15, (100, 784)) * (rng.random((100, 784)) < 0.35)
    images = shapes[rng.integers(0, 100, 1_200)] + rng.exponential(7.5, (1_200, 784)) * (rng.random((1_200, 784)) < 0.3)
    images = np.where(rng.random(images.shape) < 0.01, 255, np.clip(images, 0, 255).astype("uint8")).astype("float32")
    measured = []
    monkeypatch.setattr(neighbors, "_measured", lambda *a, measure=neighbors._measured: measured.append(len(a[3])) or measure(*a))
    query, at, d = nearest_rows(images[:200], images[200:], 1, "l1")
    away = np.abs(images[:200, None] - images[200:]).sum(axis=2)
    assert (at == away.argmin(axis=1)).all() and (d == away.min(axis=1)).all()
    assert sum(measured) < 0.02 * away.size


@pytest.mark.parametrize("metric", ["l2", "l1"])
def test_nearest_other_vector_over_blocks(spark, metric):
    rng = np.random.default_rng(3)
    rows = [(i, x.tolist()) for i, x in enumerate(rng.normal(size=(90, 13)) + 1e6)]
    table = spark.createDataFrame(rows, "id long, features array<double>")
    found = nearest_by_metrics(table, table, (metric,), query_block_rows=40, candidate_block_rows=25, skip_own=True).collect()
    want = _brute_k(rows, rows, metric, 1, True)
    assert {r["id"]: r["nn_id"] for r in found} == {i: near[0][0] for i, near in want.items()}


@pytest.mark.parametrize("metric", ["l2", "l1"])
def test_values_beyond_single_precision_are_compared(metric):
    vectors = np.array([[0.0, 1.0], [1e200, 0.0], [np.inf, 0.0], [3.0, 3.0]])
    query, at, _ = nearest_rows(np.array([[3.0, 2.0], [1e100, 0.0]]), vectors, 1, metric)
    assert query.tolist() == [0, 1] and at.tolist() == [3, 0]


def test_blocks_of_wide_vectors_stay_small():
    assert block_rows(784) * 784 * 8 <= 32 * 1024 * 1024
