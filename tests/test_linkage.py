import hashlib

import numpy as np
import pytest


from tessera.functions.scores import score_expr
from tessera.operators.thresholds import best_threshold, threshold_counts
from tessera.plans import linkage
from tests.compare import check

PAIR_SCHEMA = ("id_1 int, id_2 int, cmp_fname_c1 double, cmp_fname_c2 double, cmp_lname_c1 double, "
               "cmp_lname_c2 double, cmp_sex int, cmp_bd int, cmp_bm int, cmp_by int, cmp_plz int, is_match boolean")


def test_additive_score_matches_sql(spark, sf01):
    check(linkage.linkage_score_additive(spark, sf01), linkage.ADDITIVE_SCORE_SQL, sf01, ["linkage_pairs"])


def test_crosstab_matches_sql(spark, sf01):
    check(linkage.linkage_crosstab(spark, sf01), linkage.CROSSTAB_SQL, sf01, ["linkage_pairs"])


def test_class_profile_matches_sql(spark, sf01):
    check(linkage.linkage_class_profile(spark, sf01), linkage.CLASS_PROFILE_SQL, sf01, ["linkage_pairs"])


def test_threshold_sweep_matches_sql(spark, sf01):
    check(linkage.linkage_threshold_sweep(spark, sf01), linkage.THRESHOLD_SWEEP_SQL, sf01, ["linkage_pairs"])


def test_sql_over_views_matches_sql(spark, sf01):
    check(linkage.sql_over_views(spark, sf01), linkage.FIELD_RANKING_SQL, sf01, ["linkage_pairs"])


@pytest.mark.parametrize("name,sql", [
    ("linkage_score_sex_penalty", linkage.SEX_PENALTY_SQL),
    ("linkage_score_name_bonus", linkage.NAME_BONUS_SQL),
    ("linkage_profile_pivot", linkage.PROFILE_PIVOT_SQL),
    ("linkage_field_ranking", linkage.FIELD_RANK_SQL),
    ("linkage_score_histogram", linkage.SCORE_HISTOGRAM_SQL),
])
def test_more_match_sql(spark, sf01, name, sql):
    check(getattr(linkage, name)(spark, sf01), sql, sf01, ["linkage_pairs"])


@pytest.mark.parametrize("kind,sql", [
    ("additive", linkage.BEST_THRESHOLD_ADDITIVE_SQL),
    ("sex_penalty", linkage.BEST_THRESHOLD_SEX_PENALTY_SQL),
    ("name_bonus", linkage.BEST_THRESHOLD_NAME_BONUS_SQL),
])
def test_best_threshold_matches_sql(spark, sf01, kind, sql):
    check(linkage.choose_threshold(linkage.pairs(spark, sf01), kind), sql, sf01, ["linkage_pairs"])


def test_field_ranking_order(spark, sf01):
    rows = linkage.linkage_field_ranking(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    deltas = [r["delta"] for r in rows if r["delta"] is not None]
    assert deltas == sorted(deltas, reverse=True)


def test_score_examples(spark):
    rows = [(1, 2, 1.0, None, 0.8, None, None, None, None, None, None, True),
            (1, 3, 1.0, None, 0.875, None, None, None, None, None, None, True),
            (1, 4, None, None, 1.0, None, 0, 1, 1, 1, None, False),
            (1, 5, None, None, 1.0, None, None, 1, 1, 1, None, False),
            (1, 6, None, None, 1.0, None, 1, 1, 1, 1, None, False)]
    df = spark.createDataFrame(rows, PAIR_SCHEMA)
    got = {(r["id_2"], k): r["s"] for k in ("additive", "sex_penalty", "name_bonus")
           for r in df.select("id_2", score_expr(k).alias("s")).collect()}
    assert got[(2, "name_bonus")] == pytest.approx(0.8)
    assert got[(3, "name_bonus")] == pytest.approx(1.875)
    assert [got[(i, "sex_penalty")] for i in (5, 6, 4)] == [4.0, 4.0, 3.0]


def _greedy_loop(rows, start, end, max_fn=100):
    best_fp, chosen = None, None
    for i in range(start, end):
        t = i / 10.0
        fp = sum(1 for s, m in rows if s >= t and not m)
        fn = sum(1 for s, m in rows if s < t and m)
        if fn <= max_fn and (best_fp is None or fp < best_fp):
            best_fp, chosen = fp, t
        else:
            break
    return chosen


@pytest.mark.parametrize("kind", ["additive", "sex_penalty", "name_bonus"])
def test_best_threshold_equals_plain_loop(spark, sf01, kind):
    start, end = linkage.SEARCH_RANGES[kind]
    df = linkage.choose_threshold(linkage.pairs(spark, sf01), kind)
    got = df.collect()[0]
    scored = linkage.scored_pairs(linkage.pairs(spark, sf01), kind).select("score", "is_match").collect()
    want = _greedy_loop([(r["score"], r["is_match"]) for r in scored], start, end)
    assert got["found"] == (want is not None)
    assert got["threshold"] == pytest.approx(want if want is not None else 0.0)
    assert got["tp"] + got["fp"] + got["fn"] + got["tn"] == len(scored)


def test_best_threshold_none_accepted(spark):
    # Every match scores 0, so every candidate leaves 200 false negatives: nothing is accepted.
    df = spark.createDataFrame([(0.0, True)] * 200 + [(5.0, False)], "score double, is_match boolean")
    row = best_threshold(df, "is_match", 38, 50).collect()[0]
    assert row["threshold"] == 0.0 and row["found"] is False


def test_threshold_counts_exact_on_boundaries(spark):
    # Scores sitting exactly on thresholds count as at-or-above.
    df = spark.createDataFrame([(0.1 + 0.2, True), (0.3, False), (4.7, True)], "score double, is_match boolean")
    rows = {round(r["threshold"], 1): r for r in threshold_counts(df, "is_match", 0, 50).collect()}
    assert rows[0.3]["tp"] == sum(1 for s in (0.1 + 0.2, 4.7) if s >= 0.3)
    assert rows[4.7]["tp"] == 1 and rows[4.7]["fn"] == 1


def test_read_pair_files_round_trip_and_rejects(spark, sf01, tmp_path):
    src = linkage.pairs(spark, sf01)
    path = str(tmp_path / "pairs")
    src.write.option("header", True).option("nullValue", "?").csv(path)
    bad = tmp_path / "pairs" / "bad.csv"
    # Made-up broken lines: a non-numeric id, a missing label and a short line.
    bad.write_text(",".join(c for c, _ in linkage.PAIR_COLUMNS) + "\n"
                   "x,2,?,?,?,?,?,?,?,?,?,TRUE\n1,2,?,?,?,?,?,?,?,?,?,?\n1,2,3\n")
    parsed = linkage.read_pair_files(spark, path)
    assert parsed.rejected.count() == 3
    assert sorted(map(tuple, parsed.rows.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


def test_profile_has_no_python_udf(spark, sf01):
    plan = linkage.linkage_profile_pivot(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_entities_match_sql(spark, sf01):
    check(linkage.linkage_entities(spark, sf01), linkage.ENTITIES_SQL, sf01, ["linkage_pairs"])


def test_entities_follow_chains(spark):
    # Made-up pairs: four accepted (one of them repeated), one rejected.
    rows = [(a, b, s, s, s, s, 1.0, s) for a, b, s in ((1, 5, 1), (5, 9, 1), (7, 9, 1), (7, 9, 1), (2, 3, 0))]
    df = spark.createDataFrame([(a, b, float(l), p, y, d, f, m) for a, b, l, p, y, d, f, m in rows],
                               "id_1 int, id_2 int, cmp_lname_c1 double, cmp_plz int, cmp_by int, cmp_bd int, cmp_fname_c1 double, cmp_bm int")
    assert sorted(map(tuple, linkage.entities(df).collect())) == [
        (1, 1, 4), (2, 2, 1), (3, 3, 1), (5, 1, 4), (7, 1, 4), (9, 1, 4)]


def test_unlabelled_fit_equals_pairwise_rounds(spark, sf01, tmp_path):
    import numpy as np
    df = linkage.pairs(spark, sf01)
    got = {r["field"]: r for r in linkage.fit_unlabelled(df, str(tmp_path / "pairs")).collect()}
    fields = linkage.field_agreement()
    x = np.array([tuple(r) for r in df.select(*[c.cast("double") for c in fields.values()]).collect()], dtype=float)
    p, m, u = 0.01, np.full(7, 0.9), np.full(7, 0.1)
    known = ~np.isnan(x)

    def matches():
        like = [np.where(known, np.where(x == 1, q, 1 - q), 1).prod(axis=1) for q in (m, u)]
        return p * like[0] / (p * like[0] + (1 - p) * like[1])

    for _ in range(20):
        w = matches()
        p = (w.sum() + 1) / (len(x) + 2)
        m, u = [np.array([(v[x[:, k] == 1].sum() + 1) / (v[known[:, k]].sum() + 2) for k in range(7)]) for v in (w, 1 - w)]
    for k, name in enumerate(fields):
        assert np.allclose([got[name]["m"], got[name]["u"], got[name]["match_share"]], [m[k], u[k], p], rtol=1e-9)
    written = spark.read.parquet(str(tmp_path / "pairs"))
    assert written.count() == len(x)
    assert np.isclose(written.agg({"match_probability": "sum"}).first()[0], matches().sum())


def test_profile_of_no_pairs_has_every_field(spark, sf01):
    none = linkage.pairs(spark, sf01).limit(0)
    rows = linkage.profile_side_by_side(none, "is_match", linkage.NUMERIC_FIELDS).collect()
    assert {r["field"] for r in rows} == set(linkage.NUMERIC_FIELDS)
    assert all(r["match_count"] == r["miss_count"] == 0 and r["match_mean"] is None for r in rows)


def test_drift_of_changed_files(spark, tmp_path):
    # Made-up delivery: most columns left out, one new, others in another form or without values.
    (tmp_path / "a.csv").write_text("id_1,id_2,cmp_sex,cmp_bd,cmp_bm,is_match,day\n1,3000000000,1.0,?,yes,TRUE,2026-03-01\n2,3,?,?,no,false,?\n")
    got = {r["column_name"]: tuple(r)[1:] for r in linkage.pair_drift(spark, str(tmp_path)).collect()}
    assert len(got) == 13
    assert got["id_1"] == ("INT", "INT", 0, "same") and got["id_2"] == ("INT", "BIGINT", 0, "changed")
    assert got["cmp_sex"] == ("INT", "DOUBLE", 1, "changed") and got["cmp_bd"] == ("INT", None, 2, "same")
    assert got["cmp_bm"] == ("INT", "STRING", 0, "changed") and got["is_match"] == ("BOOLEAN", "BOOLEAN", 0, "same")
    assert got["day"] == (None, "STRING", 1, "new") and got["cmp_plz"] == ("INT", None, None, "absent")


def test_learned_weights_minimise_the_loss(spark, sf01, tmp_path):
    got = {r["score_kind"]: r for r in linkage.learn_weights(linkage.pairs(spark, sf01), f"{tmp_path}/out").collect()}
    pairs = spark.read.parquet(f"{tmp_path}/out/pairs").collect()
    weights = {r["field"]: r["weight"] for r in spark.read.parquet(f"{tmp_path}/out/weights").collect()}
    held = np.array([hashlib.md5(f"{r['id_1']}:{r['id_2']}".encode()).hexdigest()[0] in "0123" for r in pairs])
    x = np.array([[1.0, *(float(r[c] or 0) for c in linkage.WEIGHED_FIELDS)] for r in pairs])
    y = np.array([r["is_match"] for r in pairs], float)
    w = np.array([weights["constant"], *(weights[c] for c in linkage.WEIGHED_FIELDS)])
    assert np.allclose(x @ w, [r["learned"] for r in pairs])
    # At the minimum the gradient vanishes.
    gradient = x[~held].T @ (1 / (1 + np.exp(-x[~held] @ w)) - y[~held]) + [0, *w[1:]]
    assert np.abs(gradient).max() < 1e-3
    additive = np.array([sum(float(r[c] or 0) for c in ("cmp_lname_c1", "cmp_plz", "cmp_by", "cmp_bd", "cmp_bm")) for r in pairs])
    for kind, scores in (("learned", np.array([r["learned"] for r in pairs])), ("additive", additive)):
        s, hit = scores[held], y[held] == 1
        assert got[kind]["matches"] == hit.sum()
        assert got[kind]["average_precision"] == pytest.approx(np.mean([hit[s >= v].mean() for v in s[hit]]))
    none = linkage.learn_weights(linkage.pairs(spark, sf01).limit(0), f"{tmp_path}/none").collect()
    assert {tuple(r) for r in none} == {(kind, 0, None) for kind in got} and len(none) == 4
