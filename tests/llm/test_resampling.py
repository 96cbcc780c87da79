"""Drawing documents like a target text, against a plain computation. All rows are made up."""

import hashlib
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from tessera.llm import resampling

DOCS = "doc_id long, text string, score string"


def _features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % resampling.BUCKETS for run in runs]


def _plain(docs, target, percent, min_words):
    source, wanted = [0] * resampling.BUCKETS, [0] * resampling.BUCKETS
    for counts, texts in ((source, [text for _, text in docs]), (wanted, target)):
        for text in texts:
            for bucket in _features(text)[1]:
                counts[bucket] += 1
    s_all, t_all = sum(source) + resampling.BUCKETS, sum(wanted) + resampling.BUCKETS
    rows = []
    for doc_id, text in docs:
        n_words, found = _features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words))
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {id(r): i for i, r in enumerate(able, 1) if i <= len(able) * percent // 100}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_draw_equals_plain_computation(spark):
    chance = random.Random(3)
    words = ["one", "Two", "ÄRA", "été", "x1", "語", "end.", "a-b", "—", "\x7f"]
    docs = [(i * 7 - 500, " ".join(chance.choices(words, k=chance.randrange(60)))) for i in range(300)]
    docs += [(None, "two two two " * 20), (9_000_000_000, None), (9_000_000_001, ""), (9_000_000_002, "one " * 50_000)]
    target = ["two end. ära", None, "one two"]
    table = spark.createDataFrame([(*row, "kept") for row in docs], DOCS).repartition(5)
    ranks = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=20, min_words=5)
    assert ranks.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = _plain(docs, target, 20, 5)
    assert _sorted(ranks.collect()) == _sorted(want)
    drawn = resampling.drawn_documents(table, ranks.where("doc_id is not null"))
    assert drawn.columns == table.columns
    assert {r.doc_id for r in drawn.collect()} == {r[0] for r in want if r[4] and r[0] is not None}


def test_radix_rank_sorts_by_all_keys(spark):
    chance = random.Random(5)
    rows = [(chance.choice([None, -2 ** 63, 2 ** 63 - 1, -1, 0, 1]), chance.randrange(-50_000, 50_000), i) for i in range(500)]
    table = spark.createDataFrame(rows, "a long, b long, i int").repartition(4)
    got = resampling.radix_rank(table, [F.col("a"), F.col("b"), F.col("i")], "place").orderBy("place").collect()
    assert [r.place for r in got] == list(range(1, 501))
    assert [(r.a, r.b, r.i) for r in got] == sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))


def test_radix_rank_of_equal_and_of_no_rows(spark):
    equal = spark.range(20).selectExpr("5L as a")
    assert sorted(r.rank for r in resampling.radix_rank(equal, [F.col("a")]).collect()) == list(range(1, 21))
    assert resampling.radix_rank(equal.limit(0), [F.col("a")]).collect() == []


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(1, "a b c", "")], DOCS)
    assert resampling.resample(none, some).collect() == []
    assert [r.doc_id for r in resampling.resample(some, none, percent=100, min_words=1).where("rank = 1").collect()] == [1]
