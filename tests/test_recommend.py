import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tessera.operators.recommend import (_best_items, _top, clean_aliases, factor_table, fit_implicit_als, recommend_from_factors,
                                         resolved_plays, sum_interactions)
from tessera.operators.spellings import MIN_CHARS, _gaps, best_spellings
from tessera.plans import recommend
from tessera.session import read_table
from tessera.sources.files import read_delimited, write_delimited
from tests.compare import check


def test_artists_clean_matches_sql(spark, sf01):
    check(recommend.artists_clean(spark, sf01), recommend.ARTISTS_CLEAN_SQL, sf01, ["artists"])


def test_aliases_clean_matches_sql(spark, sf01):
    check(recommend.aliases_clean(spark, sf01), recommend.ALIASES_CLEAN_SQL, sf01, ["artist_aliases"])


def test_alias_conflicts_match_sql(spark, sf01):
    check(recommend.alias_conflicts(spark, sf01), recommend.ALIAS_CONFLICTS_SQL, sf01, ["artist_aliases"])


def test_resolve_matches_sql(spark, sf01):
    check(recommend.plays_resolve_aliases(spark, sf01), recommend.RESOLVE_SQL, sf01, ["plays", "artist_aliases"])


def test_training_counts_match_sql(spark, sf01):
    check(recommend.als_training_counts(spark, sf01), recommend.TRAINING_COUNTS_SQL, sf01,
          ["plays", "artist_aliases"])


def test_artist_totals_match_sql(spark, sf01):
    check(recommend.artist_play_totals(spark, sf01), recommend.ARTIST_TOTALS_SQL, sf01,
          ["plays", "artist_aliases", "artists"])


def test_artist_totals_are_summed_once_before_ranking(spark, monkeypatch):
    # Made-up plays: without a count, repeated, and of artists that the catalogue lacks or names twice or not at all.
    plays = spark.createDataFrame([(1, 7, None), (1, 8, 5), (1, 8, 5), (2, 8, None), (2, 9, 10), (3, 5, 1)],
                                  "user_id int, artist_id int, playcount int")
    artists = spark.createDataFrame([(8, "b"), (8, "a"), (9, None), (7, " c"), (6, "d")], "artist_id int, name string")
    ranked = []
    monkeypatch.setattr(recommend, "global_rank", lambda df, *a, rank=recommend.global_rank: (ranked.append(df), rank(df, *a))[1])
    got = recommend.artist_totals(plays, artists).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(8, "a", 10, 2, 1), (9, None, 10, 1, 2), (5, None, 1, 1, 3), (7, " c", 0, 1, 4)]
    assert "Aggregate" not in ranked[0]._jdf.queryExecution().optimizedPlan().toString()


def test_alias_chain_one_hop(spark):
    aliases = spark.createDataFrame([("1", "2"), ("2", "3"), (" 7 ", "8"), ("9", "10"), ("9", "11"),
                                     ("x1", "5"), (None, "5"), ("1", "2")], "badid string, goodid string")
    plays = spark.createDataFrame([(1, 1, 5), (1, 2, 2), (1, 3, 1), (1, 7, 4), (1, 9, 1), (2, None, 3),
                                   (1, 1, None)], "user_id int, artist_id int, playcount int")
    clean, conflicts = clean_aliases(aliases)
    assert sorted(map(tuple, clean.collect())) == [(1, 2), (2, 3), (7, 8)]
    assert sorted(map(tuple, conflicts.collect())) == [(9, 10), (9, 11)]
    counts = {(r[0], r[1]): r[2] for r in sum_interactions(resolved_plays(plays, aliases)).collect()}
    assert counts == {(1, 2): 5, (1, 3): 3, (1, 8): 4, (1, 9): 1}


def test_total_plays_kept_by_resolution(spark, sf01):
    plays = read_table(spark, sf01, "plays")
    kept = plays.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull())
    before = kept.agg(F.sum("playcount")).first()[0]
    after = recommend.plays_resolve_aliases(spark, sf01).agg(F.sum("playcount")).first()[0]
    assert before == after


def test_text_round_trip_keeps_spaces(spark, tmp_path):
    # Made-up catalogue rows with surrounding and doubled spaces and a tab-free name.
    df = spark.createDataFrame([(" 12 ", "The  Band "), ("x3", "Name"), (None, None)], "id string, name string")
    path = str(tmp_path / "artists")
    write_delimited(df, path, "\t")
    back = read_delimited(spark, path, ["id", "name"], "\t")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        [(" 12 ", "The  Band "), ("x3", "Name"), (None, None)], key=repr)


def test_als_recovers_planted_preferences(spark):
    # Made-up play counts: users 0-19 play artists 0-9, users 20-39 play artists 10-19.
    rows = [(u, a, 5) for u in range(40) for a in range(20) if (u < 20) == (a < 10) and (u + a) % 3]
    counts = spark.createDataFrame(rows, "user_id int, artist_id int, count long")
    model = fit_implicit_als(counts)
    recs = recommend_from_factors(factor_table(model), 5).collect()
    for r in recs:
        assert (r["user_id"] < 20) == (r["artist_id"] < 10)
    factors = {(r["side"], r["id"]): np.array(r["features"]) for r in factor_table(model).collect()}
    for r in recs[:20]:
        dot = float(np.dot(factors[("user", r["user_id"])], factors[("artist", r["artist_id"])]))
        assert abs(dot - r["score"]) < 1e-4
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["score"]))
    for lst in by_user.values():
        scores = [s for _, s in sorted(lst)]
        assert scores == sorted(scores, reverse=True)


def test_listeners_estimate_within_five_percent(spark, sf01):
    est = {r[0]: r[1] for r in recommend.artist_listeners_approx(spark, sf01).collect()}
    exact = {r["artist_id"]: r["listeners"] for r in recommend.artist_play_totals(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_equal_scores_go_to_the_lower_artist(spark):
    # Made-up factors: 30 artists alike, one better and one worse for user 1.
    rows = [("artist", i, [0.1, 0.7]) for i in range(30)] + [("artist", 40, [0.2, 0.8]), ("artist", 41, [0.0, 0.1]), ("user", 1, [0.3, 0.6])]
    got = recommend_from_factors(spark.createDataFrame(rows, "side string, id int, features array<float>"), 10).orderBy("rank").collect()
    assert [r["artist_id"] for r in got] == [40, *range(9)]
    assert recommend_from_factors(spark.createDataFrame(rows[:3], "side string, id int, features array<float>")).count() == 0


def test_known_artists_are_left_out(spark):
    # Made-up factors: the score is the artist's only factor; user 2 knows all but one artist.
    rows = [("artist", i, [float(i)]) for i in range(6)] + [("user", u, [1.0]) for u in (1, 2, 3)]
    factors = spark.createDataFrame(rows, "side string, id int, features array<float>")
    known = spark.createDataFrame([(1, 5), (1, 3), *((2, i) for i in range(5))], "user_id int, artist_id int")
    got = recommend_from_factors(factors, 3, known).orderBy("user_id", "rank").collect()
    assert [(r["user_id"], r["artist_id"]) for r in got] == [(1, 4), (1, 2), (1, 1), (2, 5), (3, 5), (3, 4), (3, 3)]


def test_saved_factors_are_enough(spark, tmp_path):
    # Made-up saved tables, counts and names.
    for name in ("users", "artists"):
        spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id int, features array<float>").write.parquet(f"{tmp_path}/m/{name}")
    counts = spark.createDataFrame([(1, 2, 9), (2, 1, 9)], "user_id int, artist_id int, count long")
    names = spark.createDataFrame([(1, "b"), (1, "a"), (3, "c")], "artist_id int, name string")
    got = recommend.recommend_unheard(f"{tmp_path}/m", counts, names, f"{tmp_path}/out").orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, "a", 1.0), (2, 1, 2, None, 4.0)]


def test_alias_proposals_match_sql(spark, sf01):
    check(recommend.artist_alias_proposals(spark, sf01), recommend.ALIAS_PROPOSALS_SQL, sf01,
          ["artists", "artist_aliases", "plays"])


def test_spellings(spark):
    # Made-up names: swapped, missing, added and replaced letters, short names, two slips, blanks.
    names = ["Blue Window", "bleu window", "Blue  Windo", "Blue Windows", "Blue Kindow", "Bleu Windows", "Abba", "Abbo",
             " abba", None, "", "Caf\u00e9 del Mar", "Cafe\u0301 del mar"]
    rows = [(i, name, 50 - i) for i, name in enumerate(names)]
    got = best_spellings(spark.createDataFrame(rows, "artist_id int, name string, plays long")).collect()
    # The sixth is two slips from the first and one from the second and the fourth.
    assert {r["bad_id"]: r["good_id"] for r in got} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 8: 6, 12: 11}


def _one_slip(a, b):
    """Whether one inserted, missing or replaced character or one swap of neighbours makes ``a`` into ``b``."""
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    at = [i for i in range(len(a)) if a[i] != b[i]]
    return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]


def test_spellings_equal_all_comparisons(spark):
    # Made-up names of few letters, so that many are alike in several ways; some are null, blank or repeated.
    chance = random.Random(4)
    names = ["".join(chance.choice("ab\U0001f3b5") for _ in range(chance.randint(MIN_CHARS - 1, MIN_CHARS + 2))) for _ in range(300)]
    names += [None, "", " ", None, *names[:20]]
    rows = [(i, name, chance.choice([0, 1, 1, 2, 7])) for i, name in enumerate(names)]
    alike = lambda a, b: a == b or min(len(a), len(b)) >= MIN_CHARS and _one_slip(a, b)
    order = lambda row: (row[2], -row[0])
    want = {}
    for row in rows:
        if row[1] and row[1].strip():
            best = max((other for other in rows if other[1] and alike(row[1], other[1])), key=order)
            if best is not row:
                want[row[0]] = best[0]
    got = best_spellings(spark.createDataFrame(rows, "artist_id int, name string, plays long")).collect()
    assert len(got) == len(want) and {r["bad_id"]: r["good_id"] for r in got} == want


def test_a_name_is_compared_under_one_text_for_each_character(spark):
    gaps = spark.createDataFrame([("blue window",)], "name string").select(F.inline(_gaps(F.col("name")))).collect()
    assert len(gaps) == 1 + len("blue window")
    assert {tuple(r) for r in gaps} >= {("blue window", 0, ""), ("lue window", 1, "b"), ("blue windo", 11, "w")}


def _plain_auc(users, artists, fitted, held):
    """Mean area under the curve by comparing every pair of candidates."""
    areas = []
    for user, factors in users.items():
        score = {a: float(np.float32(np.dot(factors, f))) for a, f in artists.items() if (user, a) not in fitted}
        wanted = [a for a in score if (user, a) in held]
        others = [a for a in score if a not in wanted]
        if wanted and others:
            areas.append(np.mean([(score[a] > score[b]) + (score[a] == score[b]) / 2 for a in wanted for b in others]))
    return len(areas), float(np.mean(areas)) if areas else None


def test_settings_are_judged_and_the_best_saved(spark, tmp_path):
    # Made-up plays: two groups of users, each with its own artists.
    rows = [(u, a, 5) for u in range(40) for a in range(20) if (u < 20) == (a < 10) and (u + a) % 3]
    counts = spark.createDataFrame(rows, "user_id int, artist_id int, count long")
    got = recommend.choose_settings(counts, f"{tmp_path}/best").collect()
    assert len(got) == 5 and len({r["users"] for r in got}) == 1 and sum(r["best"] for r in got) == 1
    best = next(r for r in got if r["best"])
    assert best["model"] == "als" and best["mean_auc"] == max(r["mean_auc"] for r in got if r["model"] == "als") > 0.9
    assert recommend.read_factors(spark, f"{tmp_path}/best").count() == 60


def test_similar_audiences_match_sql(spark, sf01):
    check(recommend.artist_similar_audience(spark, sf01), recommend.SIMILAR_AUDIENCE_SQL, sf01, ["plays", "artist_aliases"])


def test_recent_listeners_equal_a_plain_solution(spark, tmp_path):
    # Made-up factors and plays: user 3 only has plays taken back, user 4 only an artist without factors.
    rng = np.random.default_rng(9)
    y = rng.normal(size=(15, 3)).astype("float32")
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(y)], "id int, features array<float>").write.parquet(f"{tmp_path}/m/artists")
    old = {(1, 2): 5, (1, 3): 1, (2, 4): 2, (3, 5): 2, (9, 1): 4}
    new = {(1, 99): 3, (2, 6): 7, (2, 4): 1, (3, 5): -2, (4, 77): 1, (5, 0): 4}
    counts = spark.createDataFrame([(*k, v) for k, v in old.items()], "user_id int, artist_id int, count long")
    recent = spark.createDataFrame([(*k, v) for k, v in new.items()], "user_id long, artist_id long, total long")
    aliases = spark.createDataFrame([(99, 3)], "bad_id int, good_id int")
    got = recommend.recommend_recent_listeners(f"{tmp_path}/m", counts, recent, aliases, f"{tmp_path}/out", k=4).collect()
    plays = {1: {2: 5, 3: 4}, 2: {4: 3, 6: 7}, 5: {0: 4}}
    assert {r["user_id"] for r in got} == set(plays)
    for user, c in plays.items():
        left = 0.01 * len(c) * np.eye(3) + sum((1 + c.get(i, 0)) * np.outer(v, v) for i, v in enumerate(y.astype(float)))
        x = np.linalg.solve(left, sum((1 + n) * y[i].astype(float) for i, n in c.items()))
        best = sorted((i for i in range(15) if i not in c), key=lambda i: -(y[i] @ x))[:4]
        mine = sorted((r for r in got if r["user_id"] == user), key=lambda r: r["rank"])
        assert [r["artist_id"] for r in mine] == best and [r["score"] for r in mine] == pytest.approx([y[i] @ x for i in best], rel=1e-5)


def test_best_items_equal_sorting_all_scores(monkeypatch):
    # Made-up whole-number factors, so scores tie; some items are known to the users.
    monkeypatch.setattr("tessera.operators.recommend.ITEMS_AT_ONCE", 16, raising=False)
    rng = np.random.default_rng(8)
    items, users = rng.integers(-4, 5, (300, 3)), rng.integers(-4, 5, (40, 3))
    known = [None if i % 4 == 0 else np.arange(0, 300 if i == 1 else 5 * i + 1, dtype="int32") for i in range(40)]
    got = _best_items(10)((0, 0), pd.DataFrame({"id": range(40), "features": list(users), "known": known}),
                          pd.DataFrame({"id": range(300), "features": list(items)}))
    for i in range(40):
        scores = (items @ users[i]).astype(float)
        scores[known[i] if known[i] is not None else []] = -np.inf
        want = [j for j in np.argsort(-scores, kind="stable")[:10] if scores[j] > -np.inf]
        assert got[got["user_id"] == i]["artist_id"].tolist() == want


def test_short_items_are_not_scored(monkeypatch):
    # Made up: one item in 100 is long, and only these can be among the best.
    scored = []
    monkeypatch.setattr("tessera.operators.recommend._top", lambda *a, top=_top: scored.append(len(a[0])) or top(*a))
    factors = np.where(np.arange(50_000) % 100 == 0, 10.0, 0.01)[:, None]
    got = _best_items(10)((0, 0), pd.DataFrame({"id": [1], "features": [np.ones(1)], "known": [None]}),
                          pd.DataFrame({"id": range(50_000), "features": list(factors)}))
    assert got["artist_id"].tolist() == list(range(0, 1_000, 100)) and len(scored) == 1
