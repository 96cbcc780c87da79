import pytest

from tessera.operators.records import conform, decode_labels, encode_labels, zip_by_position
from tessera.sources.files import read_csv_inferred, read_labeled_vectors


def test_conform(spark):
    df = spark.createDataFrame([("1", 2.5), ("2", None)], "a string, b double")
    out = conform(df, [("a", "int"), ("b", "double")], required=("a",))
    assert [tuple(r) for r in out.collect()] == [(1, 2.5), (2, None)]
    with pytest.raises(Exception, match="required field b"):
        conform(df, [("a", "int"), ("b", "double")], required=("b",)).collect()


def test_encode_decode(spark):
    df = spark.createDataFrame([("DH",), ("NO",)], "d string")
    out = decode_labels(encode_labels(df, "d", ["NO", "DH", "SL"]), "label", ["NO", "DH", "SL"], "back")
    assert [(r["label"], r["back"]) for r in out.collect()] == [(1, "DH"), (0, "NO")]
    with pytest.raises(Exception, match="unknown label"):
        encode_labels(spark.createDataFrame([("XX",)], "d string"), "d", ["NO"]).collect()


def test_zip_by_position(spark):
    a = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "pos long, features array<double>")
    b = spark.createDataFrame([(1, 7), (0, 3)], "pos long, label int")
    assert sorted(tuple(r) for r in zip_by_position(a, b).collect()) == [(0, [1.0], 3), (1, [2.0], 7)]
    c = spark.createDataFrame([(0, 3)], "pos long, label int")
    with pytest.raises(Exception, match="unmatched position 1"):
        zip_by_position(a, c).collect()


def test_labeled_vectors_label_last(spark, tmp_path):
    # Made-up space-separated rows with the label last, and one short line.
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a.txt").write_text("1.5 2.5 DH\n3 4 SL\n5 NO\n")
    parsed = read_labeled_vectors(spark, str(tmp_path / "d"), " ", 2, label_at="last", label_type="string")
    assert [tuple(r) for r in parsed.rows.orderBy("pos").collect()] == [(0, "DH", [1.5, 2.5]), (1, "SL", [3.0, 4.0])]
    assert parsed.rejected.count() == 1


def test_csv_inferred(spark, tmp_path):
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "a.csv").write_text("x,y\n1,?\n2,0.5\n")
    df = read_csv_inferred(spark, str(tmp_path / "c"))
    assert dict(df.dtypes) == {"x": "int", "y": "double"}
    assert df.where("y IS NULL").count() == 1


def test_line_numbers_across_chunks_and_files(spark, tmp_path):
    from tessera.sources.files import read_lines_numbered
    d = tmp_path / "lines"
    d.mkdir()
    (d / "a.txt").write_text("".join(f"a{i}\n" for i in range(3000)))
    (d / "b.txt").write_text("".join(f"b{i}\n" for i in range(50)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # many chunks per file
    try:
        rows = read_lines_numbered(spark, str(d)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r["pos"], r["value"]) for r in rows)
    want = [(i, f"a{i}") for i in range(3000)] + [(3000 + i, f"b{i}") for i in range(50)]
    assert got == want


def test_cast_and_clean_and_filter(spark):
    from tessera.operators.records import cast_and_clean, filter_class
    df = spark.createDataFrame([(" 7 ", "a"), ("1.5", "b"), ("x", "c"), (None, "d")], "id string, name string")
    out = cast_and_clean(df, {"id": "int"}, required=("artist_id",), renames={"id": "artist_id"})
    assert [tuple(r) for r in out.collect()] == [(7, "a")]
    lab = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, m boolean")
    assert [r["id"] for r in filter_class(lab, "m", True).collect()] == [1]
