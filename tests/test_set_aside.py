"""Reports of rows and lines that ingestion sets aside. All lines are made up."""

import math

import pytest

from tessera.plans import linkage, spine, wine


def test_lines_that_break_the_pair_schema(spark, tmp_path):
    lines = ["1,2,0.5,?,1.0,?,1,1,1,1,1,true", "3,4,0.5,?,1.0,?,1,1.5,1,1,1,true", "5,6,0x1p3,?,1.0,?,1,1,1,1,1,true",
             "7,8,0.5,?,1.0,?,1,1,1,1,1,?", "9,10,0.5,?,1.0,?,1,1,1,1,1"]
    (tmp_path / "pairs.csv").write_text("\n".join(lines))
    got = linkage.pair_rejects(spark, str(tmp_path)).orderBy("id_1").collect()
    assert [(r["id_1"], r["id_2"], r["bad_field"]) for r in got] == [
        (3, 4, "cmp_bd"), (5, 6, "cmp_fname_c1"), (7, 8, "is_match"), (9, 10, "is_match")]
    assert [r["line"] for r in got] == lines[1:]


def test_wine_lines_that_cannot_be_read(spark, tmp_path):
    good = ",".join(["1", *["2.5"] * 13])
    lines = [good, good[:-4], good.replace("2.5", "1.5d", 1), good.replace("2.5", "", 1)]
    (tmp_path / "wine.txt").write_text("\n".join(lines))
    got = wine.wine_text_rejects(spark, str(tmp_path)).orderBy("pos").collect()
    assert [tuple(r) for r in got] == [(1, lines[1], "field_count"), (2, lines[2], "bad_value"), (3, lines[3], "bad_value")]


def test_diagnoses_in_white_space_are_known(spark, tmp_path):
    codes = ["DH", "\tno\n", " Sl ", None, "UNK", " ", ""]
    rows = [(i, *[float(i)] * 6, code) for i, code in enumerate(codes)]
    names = "exam_id long, " + ", ".join(f"m{i} double" for i in range(1, 7)) + ", diagnosis string"
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "spine_exams.parquet"))
    got = {r["exam_id"]: (r["diagnosis"], r["reason"]) for r in spine.spine_quarantine(spark, str(tmp_path)).collect()}
    assert got == {3: (None, "null"), 4: ("UNK", "unknown"), 5: (" ", "unknown"), 6: ("", "unknown")}
    assert {r["exam_id"] for r in spine.spine_load_labels(spark, str(tmp_path)).collect()} == {0, 1, 2}


def test_outline_points_lie_around_their_centre(spark, sf01):
    ellipses = {r["cultivar"]: r for r in wine.wine_confidence_ellipses(spark, sf01).collect()}
    points = wine.wine_ellipse_outline(spark, sf01).collect()
    for cultivar, e in ellipses.items():
        mine = [r for r in points if r["cultivar"] == cultivar]
        assert sorted(r["k"] for r in mine) == list(range(100))
        assert sum(r["x"] for r in mine) / 100 == pytest.approx(e["cx"]) and sum(r["y"] for r in mine) / 100 == pytest.approx(e["cy"])
        assert max(math.hypot(r["x"] - e["cx"], r["y"] - e["cy"]) for r in mine) == pytest.approx(e["major"])
