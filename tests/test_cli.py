from tessera.cli import jobs, main


def test_every_plan_job_is_listed(capsys):
    names = set(jobs())
    assert {"linkage_threshold_sweep", "wine_pair_sweep", "digits_nn_error", "permutation_validate",
            "listens_parse", "artist_play_totals", "spine_nn_confusion"} <= names
    main(["--list"])
    assert set(capsys.readouterr().out.split()) == names


def test_job_writes_parquet(spark, sf01, tmp_path):
    out = str(tmp_path / "crosstab")
    main(["linkage_crosstab", "--tables", sf01, "--out", out])
    rows = {r["above"]: (r["matches"], r["misses"]) for r in spark.read.parquet(out).collect()}
    assert set(rows) == {True, False}
