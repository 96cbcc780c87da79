"""Source mixes, shards and the pipeline of all stages. All rows are made up."""

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import mixing, sharding

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(n=600):
    sources = ["b", "a", "B", None, "ä", "tiny"]
    return [(i, "w " * (i * 37 % 90 + 1), "en", sources[i % 5], 1) for i in range(n)] + [(n, "only one", "en", "tiny", 1), (n + 1, None, "en", "a", 0)]


def test_mix_meets_targets(spark):
    rows = _docs()
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS).selectExpr("*", "'old' as size", "1 as target")).collect()
    assert len(got) == len(rows)
    size = Counter()
    for i, text, _, source, _ in rows:
        size[source] += len((text or "").split())
    order = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    want, free = {}, set(order)  # shared again until no source is above its limit
    while free:
        left = sum(size.values()) - sum(want.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * size[s]}
        want |= {s: 3 * size[s] for s in above} if above else share
        free = free - above if above else set()
    taken = defaultdict(int)
    for r in got:
        taken[r["source"]] += r["size"] * r["copies"]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["copies"] <= 3
    assert want["tiny"] == 6
    assert all(abs(taken[s] - want[s]) <= 2 for s in order)


def _raked(words, targets, wanted):
    """Rates by scaling the sources and the languages in turn until both fit."""
    rates = np.ones_like(words)
    for _ in range(5_000):
        rates *= (targets / (words * rates).sum(axis=1))[:, None]
        rates *= wanted / (words * rates).sum(axis=0)
    return rates


def test_balance_equals_raking(spark):
    chance = np.random.default_rng(3)
    words = chance.integers(200, 2_000, (7, 4)).astype(float)
    targets = words.sum(axis=1) * chance.uniform(0.7, 1.4, 7)
    wanted = words.sum(axis=0) / words.sum() * targets.sum()
    rows = spark.createDataFrame([(w.tolist(), float(t)) for w, t in zip(words, targets)], "words array<double>, target double")
    at = mixing.balance(rows, wanted, 3.0)
    got = np.array([mixing._source_rates(w, at, t, 3.0) for w, t in zip(words, targets)])
    assert got == pytest.approx(_raked(words, targets, wanted), rel=0.01)
    assert (words * got).sum(axis=1) == pytest.approx(targets)


def test_mix_keeps_the_share_of_languages(spark):
    # Source b counts twice as much as a and has most of the German words.
    rows = [(i, "word " * (i % 40 + 1), "de" if i % 10 < (2 if i % 2 else 7) else "en", "ba"[i % 2], 1) for i in range(4000)]
    before, after, sources = Counter(), Counter(), Counter()
    for r in mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect():
        before[r["lang"]] += r["size"]
        after[r["lang"]] += r["size"] * r["copies"]
        sources[r["source"]] += r["size"] * r["copies"]
    total = sum(before.values())
    assert after["de"] / total == pytest.approx(before["de"] / total, abs=0.005)
    assert sources["a"] == pytest.approx(total / 3, abs=3) and sources["b"] == pytest.approx(2 * total / 3, abs=3)


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
    empty = mixing.mix_sources(spark.createDataFrame([(1, None, "en", "a", 0), (2, "", "en", None, 0)], DOCS)).collect()
    assert [r["size"] for r in empty] == [0, 0]


def test_mix_divides_documents_of_one_size(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 50)
    rows = [(i, "two words", "en", "ab"[i % 2], 1) for i in range(2000)]
    taken = Counter()
    for r in mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect():
        taken[r["source"]] += 2 * r["copies"]
    assert taken["a"] == pytest.approx(4000 / 3, rel=0.02) and taken["b"] == pytest.approx(8000 / 3, rel=0.02)


def test_shards_have_equal_bytes_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_BYTES", 700)
    rows = [(i, "x" * (i * 31 % 80) + str(i % 1500), "en", "s", 1) for i in range(3000)]
    rows += [(5000 + i, "a common text", "en", "s", 1) for i in range(1500)] + [(None, None, None, None, None), (0, "x", "en", "s", 1), (0, "x", "en", "s", 1)]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, DOCS).selectExpr("*", "'old' as shard"), shards=8).collect()
    assert len(got) == len(rows)
    sizes, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        where[r["text"]].add(r["shard"])
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) <= 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for text, shards in where.items() if text != "a common text")


def test_few_documents_and_none(spark):
    few = sharding.shard_by_bytes(spark.createDataFrame([(1, "a", "en", "s", 1), (2, "b" * 100, "en", "s", 1)], DOCS)).collect()
    assert len(few) == 2 and all(0 <= r["shard"] < 16 for r in few)
    assert sharding.shard_by_bytes(spark.createDataFrame([], DOCS)).count() == 0


def test_one_of_each_group_of_near_duplicates_stays(spark):
    texts = ["the quick brown fox jumps over it", "an entirely different text about ships and sails", "nothing here is like the others at all"]
    rows = [(i, texts[which], "en", "s", 1) for i, which in ((7, 0), (7, 0), (None, 0), (9, 0), (None, 1), (None, 1), (7, 2))]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=repr) == sorted([(7, texts[0]), (None, texts[1]), (7, texts[2])], key=repr)


def _words(seed, n=60):
    chance = np.random.default_rng(seed)
    return " ".join("".join(chance.choice(list("abcdefghijklm"), 6)) for _ in range(n))


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    # Made-up documents, insults and a benchmark passage; the further columns have names that operators use.
    passage = _words(1)
    rows = [(i, _words(100 + i) + (" you filthy awful scum" if i % 4 == 0 else ""), "en", "ab"[i % 2], 1) for i in range(200)]
    rows += [(900, _words(900) + " " + passage, "en", "a", 1), (901, _words(101), "en", "b", 1), (902, None, None, None, None)]
    more = ["size", "target", "source_size", "copies", "score", "row", "_row", "_score", "_part", "_place", "doc", "kept", "draw"]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", *[f"concat('{name}', doc_id) as `{name}`" for name in more])
    labels = [(i, 1, int(i % 4 == 0)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        lost = {"size", "shard", "slot"} if name == "sharding" else set()
        assert set(got.columns) == {*docs.columns, *lost}, name
        found = got.collect()
        assert all(r[c] == (None if r["doc_id"] is None else f"{c}{r['doc_id']}") for r in found for c in more if c not in lost), name
        ids[name] = Counter(r["doc_id"] for r in found)
    every = {r[0] for r in rows}
    assert every - set(ids["toxicity"]) == {i for i in range(200) if i % 4 == 0}
    assert every - set(ids["near_duplicates"]) == {901}
    assert every - set(ids["decontamination"]) == {900}
    assert set(ids["mixing"]) <= every and max(ids["mixing"].values()) <= 3
    assert set(ids["sharding"]) == every and max(ids["sharding"].values()) == 1
