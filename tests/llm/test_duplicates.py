"""Duplicate lines, texts and vectors against comparisons of all pairs. All rows are made up."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tessera.llm import embedding_dedup, line_dedup, simhash
from tessera.operators.components import connected_components
from tests.llm.brute import groups

DOCS = "doc_id long, text string, size string, label string"


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (200, 201)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {frozenset(x) for x in links}
    want = groups({n for a, b in links for n in (a, b)}, lambda a, b: frozenset((a, b)) in linked)
    assert len({(want[n], root) for n, root in got.items()}) == len(set(want.values())) == 3
    assert set(got) == set(want)


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shared_lines_against_counting(spark):
    random.seed(5)
    lines = ["Menu", " menu\t", "MENU", "", " ", "Ärger", "ärger", "one", "two", "x" * 5000]
    texts = ["\n".join(random.choices(lines, k=random.randrange(1, 8))) for _ in range(40)] + [None, "", "\n\n", "Menu\nMenu\nkept"]
    rows = [(i, t, "s", "l") for i, t in enumerate(texts)] + [(None, "one", None, None), (3, texts[3], "s", "l")]
    white = " \t\n\x0b\x0c\r"
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(white))
    counts = Counter(k for _, t, *_ in rows for k in {key(x) for x in (t or "").split("\n")})
    want = []
    for i, t, *_ in rows:
        split = (t or "").split("\n")
        kept = [x for x in split if not key(x) or counts[key(x)] < 10]
        want.append((i, "\n".join(kept), len(split), len(split) - len(kept)))
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, DOCS), min_docs=10)
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert any(dropped for *_, dropped in want)


def test_no_documents_have_no_lines(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprint_counts_bits_of_shingle_hashes():
    text = "The  quick\tbrown FOX jumps\nover the quick brown fox É"
    words = "the quick brown fox jumps over the quick brown fox É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n ") == 0


def _check_groups(spark, prints):
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()}
    assert got == groups(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)


def test_fingerprints_up_to_three_bits_apart_are_grouped(spark):
    random.seed(9)
    flip = lambda p, n: p ^ sum(1 << b for b in random.sample(range(64), n))
    prints = [0, 0, 0b111, 0b1111 << 60]
    for _ in range(60):
        prints.append(random.getrandbits(64))
        prints += [flip(prints[-1], n) for n in (1, 2, 3, 4)]
    prints += [prints[4] ^ 0b111, prints[9] ^ 0b111 << 21, prints[14] ^ 0b111 << 61]
    _check_groups(spark, prints)


def test_crowded_buckets_lose_no_link(spark):
    random.seed(11)
    centre = random.getrandbits(64)
    near = {centre ^ sum(1 << b for b in random.sample(range(21), 4)) for _ in range(150)}
    far = {centre ^ sum(1 << b for b in random.sample(range(64), 6)) for _ in range(100)}
    _check_groups(spark, sorted(near | far))


def test_groups_of_rows_without_ids(spark):
    rows = [(None, 31), (None, 1 << 40), (9, 1 << 40), (4, 1 << 40 | 1)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    assert Counter((r["doc_id"], r["component_id"]) for r in got.collect()) == Counter([(None, None), (None, 4), (9, 4), (4, 4)])
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, fingerprint long")).count() == 0


def test_vectors_against_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 20)  # so that buckets are divided
    random = np.random.default_rng(1)
    centres = random.standard_normal((6, 16))
    vectors = [(c + random.standard_normal(16) * s).tolist() for c in centres for s in (0.05, 0.1, 0.15) for _ in range(25)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(900 + i, vectors[0], 0) for i in range(30)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [None] + vectors[0][1:], 0), (2003, [float("nan")] * 16, 0),
           (2004, [float("inf")] + vectors[0][1:], 0), (2005, vectors[0], None), (2006, [], 0), (2007, vectors[0][:5], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_dedup.link_vectors(frame).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    linked = lambda a, b: label[a] == label[b] and unit[a] @ unit[b] >= 0.98
    root = groups(unit, linked)
    want = {i: (sum(linked(i, j) for j in unit if j != i), root[i], root[i] == i) for i in unit}
    assert {i: got[i] for i in unit} == want
    assert all(got[i] == (0, i, True) for i, *_ in odd)
    assert len(got) == len(rows) + len(odd)


def test_lower_threshold_finds_all_links_of_text_labels(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((8, 24))
    vectors = [(c + random.standard_normal(24) * 0.45).tolist() for c in centres for _ in range(40)]
    frame = spark.createDataFrame([(i, v, "ab"[i % 2]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.8) & (np.arange(320)[:, None] % 2 == np.arange(320) % 2)
    got = {r["vec_id"]: r["n_links"] for r in embedding_dedup.link_vectors(frame, min_cosine=0.8).collect()}
    assert got == dict(enumerate((close.sum(axis=1) - 1).tolist())) and sum(got.values()) > 1000
    with pytest.raises(ValueError):
        embedding_dedup.link_vectors(frame, min_cosine=0.3)
