import random
from collections import defaultdict

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tessera.operators.bandwidth import bandwidth, narrowing_map, reduce_bandwidth
from tessera.operators.reindex import (InvalidMappingError, combine_entries, invert, remap_ids,
                                       reorder_matrix, reorder_vector, require_valid, validate_mappings)
from tessera.plans import reindex
from tessera.session import read_table
from tests.compare import check

TABLES = ["permutations", "sparse_entries"]


@pytest.mark.parametrize("name,sql", [
    ("permutation_validate", reindex.VALIDATE_SQL),
    ("permutation_inverse", reindex.INVERSE_SQL),
    ("permutation_remap_ids", reindex.REMAP_IDS_SQL),
    ("permutation_reorder_rows", reindex.REORDER_ROWS_SQL),
    ("permutation_reorder_vector", reindex.REORDER_VECTOR_SQL),
    ("permutation_reorder_matrix", reindex.REORDER_MATRIX_SQL),
    ("sparse_matrix_build", reindex.SPARSE_BUILD_SQL),
    ("permutation_invalid", reindex.INVALID_SQL),
])
def test_matches_sql(spark, sf01, name, sql):
    check(getattr(reindex, name)(spark, sf01), sql, sf01, TABLES)


def _perm(spark, old, pid=1):
    return spark.createDataFrame([(pid, i, o) for i, o in enumerate(old)], "perm_id int, new_pos long, old_pos long")


def test_validity_examples(spark):
    df = _perm(spark, [0, 0, 1], 1).unionByName(_perm(spark, [0, 1, 3], 2)).unionByName(_perm(spark, [2, 0, 1], 3))
    got = {r["perm_id"]: r["valid"] for r in validate_mappings(df).collect()}
    assert got == {1: False, 2: False, 3: True}
    with pytest.raises(InvalidMappingError):
        require_valid(df, 1)


def test_vector_and_matrix_examples(spark):
    p = _perm(spark, [2, 0, 1]).select("new_pos", "old_pos")
    v = spark.createDataFrame([(0, 10.0), (1, 20.0), (2, 30.0)], "pos long, value double")
    assert [r["value"] for r in reorder_vector(v, p).orderBy("pos").collect()] == [30.0, 10.0, 20.0]
    a = spark.createDataFrame([(0, 1, 5.0)], "row_id long, col_id long, value double")
    assert [tuple(r) for r in reorder_matrix(a, p).collect()] == [(1, 2, 5.0)]


def test_missing_mapping_fails(spark):
    p = _perm(spark, [1, 0]).select("new_pos", "old_pos")
    df = spark.createDataFrame([(0, 5, 1.0)], "row_id long, col_id long, value double")
    with pytest.raises(Exception, match="no mapping"):
        remap_ids(df, "col_id", p).collect()


@settings(max_examples=5, deadline=None)
@given(st.permutations(list(range(12))))
def test_inverse_composes_to_identity(spark, old):
    perm = _perm(spark, old)
    inv, bad = invert(perm)
    assert bad.count() == 0
    ids = spark.createDataFrame([(i,) for i in range(12)], "x long")
    there = remap_ids(ids, "x", perm.select("new_pos", "old_pos"))
    back = remap_ids(there, "x", inv.select("new_pos", "old_pos"))
    assert sorted(r["x"] for r in back.collect()) == list(range(12))
    assert validate_mappings(inv).first()["valid"]


def test_combined_matrix_keeps_total(spark, sf01):
    raw = read_table(spark, sf01, "sparse_entries")
    total = raw.agg(F.sum("value")).first()[0]
    assert combine_entries(raw).agg(F.sum("value")).first()[0] == pytest.approx(total)


def _plain_order(entries, n):
    """Placing order by a plain loop, reversed."""
    near = defaultdict(set)
    for a, b in entries:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    key = lambda p: (len(near[p]), p)
    placed, seen = [], set()
    for start in sorted(range(n), key=key):
        if start in seen:
            continue
        at = len(placed)
        placed.append(start)
        seen.add(start)
        while at < len(placed):
            following = sorted(near[placed[at]] - seen, key=key)
            placed += following
            seen.update(following)
            at += 1
    return placed[::-1]


def _entries(spark, pairs):
    return spark.createDataFrame([(*p, 0.0) for p in pairs], "row_id long, col_id long, value double")


@pytest.mark.parametrize("at_once", [0, 100_000])
def test_narrowing_map_equals_a_plain_loop(spark, monkeypatch, at_once):
    # Made-up matrix: single positions, a ring, a hub, random links, repeated and diagonal entries.
    monkeypatch.setattr("tessera.operators.bandwidth.SORTED_AT_ONCE", at_once)
    chance = random.Random(8)
    pairs = [(i, (i - 10 + 3) % 9 + 10) for i in range(10, 19)] + [(25, i) for i in range(26, 45)] + [(3, 3), (0, 2), (2, 0), (0, 2)]
    pairs += [(chance.randrange(50, 80), chance.randrange(50, 80)) for _ in range(35)]
    got = narrowing_map(_entries(spark, pairs), 85).orderBy("new_pos").collect()
    assert [r["new_pos"] for r in got] == list(range(85))
    assert [r["old_pos"] for r in got] == _plain_order(pairs, 85)


def test_narrowing_map_examples(spark, tmp_path):
    mapping = reduce_bandwidth(_entries(spark, [(0, 2), (2, 1)]), 3, f"{tmp_path}/out")
    assert [r["old_pos"] for r in mapping.orderBy("new_pos").collect()] == [1, 2, 0]
    assert tuple(spark.read.parquet(f"{tmp_path}/out/bandwidth").first()) == (3, 2, 1)
    none = _entries(spark, [(0, 0)]).limit(0)
    assert [r["old_pos"] for r in narrowing_map(none, 3).orderBy("new_pos").collect()] == [2, 1, 0]
    assert bandwidth(none) is None
    with pytest.raises(InvalidMappingError):
        narrowing_map(_entries(spark, [(0, 3)]), 3)


def test_narrowed_matrix_of_the_tables(spark, sf01):
    report = reindex.permutation_bandwidth_report(spark, sf01).first()
    assert report["after"] <= report["before"] < report["n"]
