"""Page texts, chat formats, archives, toxicity and benchmark passages. All texts are made up."""

import gc
import gzip
import hashlib
import math
import random
import time
import weakref

import numpy as np
import pytest

from tessera.llm import archives, chat, decontamination, extraction, toxicity


def test_article_without_what_surrounds_it():
    page = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie notice">We use cookies</div>
      <article><h1>A &amp; B</h1><p>First <b>bold</b>
      line<br>next.<p>Short.<div class=ad>Buy!</div><form><input><button>Send</button></form><p>Last &lt;tag&gt;.</article>
      <aside>More</aside><section id="comments"><article><p>Nice one, I think so too</p></article></section><footer>&copy; X</footer>"""
    assert extraction.main_text(page) == "A & B\n\nFirst bold line next.\n\nShort.\n\nLast <tag>."


def test_unmarked_pages_by_text_distribution():
    prose = "This is a long line of prose that goes on for well over eighty characters, as articles do."
    page = f"<body><div><a href=/>Home</a></div><div class=menu>About us</div><div><p>{prose}</p><p>End.</p></div><div class=footer>c</div><p>Stray</p>"
    assert extraction.main_text(page) == f"{prose}\n\nEnd."
    assert extraction.main_text("<p>Only this") == "Only this"


def test_article_in_what_looks_like_page_furniture():
    prose = "This is a long line of prose that goes on for well over eighty characters, as articles do."
    bar = "<div class=sidebar>Latest news</div>"
    for start, end in (('<article class="post category-social">', "</article>"), ('<div class="post tag-menu">', "</div>"),
                       ('<div class="site right-sidebar"><article>', f"</article>{bar}</div>"), ('<div class="site right-sidebar">', f"{bar}</div>"),
                       ('<form id="aspnetForm"><input type="hidden"><div>', f"</div>{bar}</form>"), ("<form><main>", "</main></form>")):
        assert extraction.main_text(f"<body><nav>Menu</nav>{start}<p>{prose}</p><p>End.</p>{end}<footer>c</footer>") == f"{prose}\n\nEnd.", start
    assert extraction.main_text(f"<article><p>Short.</p></article><div id=comments><article><p>{prose}</p></article></div>") == "Short."


def test_parts_of_an_article_named_by_their_own_words():
    prose = "This is a long line of prose that goes on for well over eighty characters, as articles do."
    for part, want in (
            ('<h2 id="related">Related work</h2>', "Related work"), ('<h2 id="comments">Comments on method</h2>', "Comments on method"),
            ('<section id="social"><h2>Social life</h2><p>They live in groups of up to forty, led by the oldest.</p></section>',
             "Social life\n\nThey live in groups of up to forty, led by the oldest."),
            ('<ul id="menu"><li>Soup</li><li>Fish</li></ul>', "Soup\n\nFish"),
            ('<ul id="menu"><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul>', ""), ('<div class="ad">Buy!</div>', ""),
            ('<p class="ad">Buy!</p>', ""), ('<div class="notice" id="news">We use cookies</div>', "")):
        page = f"<nav>Menu</nav><article><p>{prose}</p>{part}<p>{prose}</p></article><section id=comments><p>Nice one, I think so too</p></section>"
        assert extraction.main_text(page) == "\n\n".join(filter(None, [prose, want, prose])), part


def test_time_follows_the_length_of_a_broken_page():
    def seconds(n):
        start = time.process_time()
        assert extraction.main_text("<div>" * n + "</section>" * n + "Text") == "Text"
        return time.process_time() - start

    seconds(2_000)
    assert seconds(32_000) < 40 * max(0.01, seconds(2_000))


def test_story_beside_a_marked_teaser():
    prose = "This is a long line of prose that goes on for well over eighty characters, as articles do."
    page = f"<div><p>{prose}</p><p>End.</p></div><p>Stray</p><div class=menu>Menu</div><p>By the way</p><article><h2><a href=/b>Next</a></h2></article><p>Stray</p>"
    assert extraction.main_text(page) == f"{prose}\n\nEnd.\n\nStray\n\nNext"
    assert extraction.main_text(f"<div class=ad>{prose}</div><article><p>Short.</p></article>") == "Short."


def test_short_parts_around_an_inserted_element():
    prose = "This is a long line of prose that goes on for well over eighty characters, as articles do."
    for inserted in ("<aside>More</aside>", "<nav>Menu</nav>", "<div class=sidebar>News</div>"):
        for text in (f"<p>{prose}</p>", f"<ul><li>{prose}</li></ul>", f"<div>{prose}</div>", f"<section><p>{prose}</p></section>", prose):
            story = f"<h1>Title</h1>{inserted}{text}{inserted}<p>Short ending.</p>"
            want = f"Title\n\n{prose}\n\nShort ending."
            assert extraction.main_text(story) == want, story
            assert extraction.main_text(f"<div>{story}</div><footer>c</footer><p>Stray</p>") == want, story


def test_pages_without_text_and_long_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<nav>Menu</nav>", "x"), (4, "<article>" + "<p>word</p>" * 30_000, "x"), (5, "<" * 20_000, "x")]
    got = {r["page_id"]: r["text"] for r in extraction.extract_main_text(
        spark.createDataFrame(rows, "page_id int, html string, text string")).collect()}
    assert got[1] == got[2] == got[3] == ""
    assert got[4] == "\n\n".join(["word"] * 30_000)
    assert extraction.extract_main_text(spark.createDataFrame([], "html string")).count() == 0


def test_any_conversation_reads_back():
    random.seed(2)
    bits = [*chat._CONTROLS, "\\", "<", "[", "s>", "INST]", " ", "\n", "é", "text"]
    for _ in range(3000):
        turns = [(random.choice(["user", "assistant", "system", "tool", "", "[TEXT]"]), "".join(random.choices(bits, k=random.randrange(6))))
                 for _ in range(random.randrange(4))]
        text, spans = chat.render(turns)
        assert chat.parse(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in spans] == [said for role, said in turns if role == "assistant"]


def test_layouts_give_the_same_turns(spark):
    records = ['{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"yo"}]}',
               '{"conversations":[{"value":"hi","from":"human"},{"from":"gpt","value":"yo"}]}',
               '{"response":"yo","prompt":"hi"}', '{"instruction":"hi","output":"yo"}']
    odd = ['{"question":"hi"}', "[1]", "no json", None, '{"messages":[]}', '{"system":null,"prompt":"hi","response":"yo"}']
    frame = spark.createDataFrame(list(enumerate(records + odd)), "id long, record string")
    made = chat.format_conversations(frame, "id")
    texts = [r["formatted"] for r in made.orderBy("id").collect()]
    assert texts[:4] == ["<s>[INST] hi [/INST] yo </s>"] * 4
    assert texts[4:] == [None] * 4 + ["<s>", "<s><<SYS>>  <</SYS>>[INST] hi [/INST] yo </s>"]
    read = {r["id"]: r for r in chat.read_back(made, "id").collect()}
    assert set(read) == {0, 1, 2, 3, 8, 9}
    assert read[0]["turns_sha256"] == hashlib.sha256(b"user\nhi\nassistant\nyo\n").hexdigest()
    assert (read[0]["n_turns"], read[0]["loss_chars"], read[0]["formatted_chars"]) == (2, 2, len(texts[0]))


BODY = b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n"


def _archive(version, documents):
    first = b"%d 0 Made-up\nURL fields\n\n" % version
    extra = b"" if version == 1 else b"200 - - 0 a.arc "
    parts = [b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain " + extra + b"%d\n" % len(first) + first]
    for url, body in documents:
        parts.append(b"%s 192.0.2.7 20010203040506 text/html " % url + extra + b"%d\n" % len(body) + body + b"\n")
    return b"".join(parts)


def test_archives_of_both_versions_become_warc(spark, tmp_path):
    same = "é".encode() * 600
    documents = [(b"http://a.example/x y", BODY % 1 + same), (b"http://b.example/", BODY % 2 + same), (b"http://c.example/", BODY % 3 + b"small"),
                 (b"http://d.example/", BODY % 4 + b"small"), (b"http://e.example/", b"\xff\xfe\r\n\r\nWARC/1.1\r\n no text"), (b"http://f.example/", BODY % 6)]
    files = [("one", _archive(1, documents[:3])), ("two", gzip.compress(_archive(2, documents[3:5])) + gzip.compress(_archive(2, documents[5:])))]
    records = archives.read_arc(spark.createDataFrame(files, "path string, content binary"))
    archives.write_warc(archives.mark_revisits(records, "url", min_bytes=1000), str(tmp_path / "warc"))
    got = {r["url"]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(got) == 6
    for url, body in documents:
        row, payload = got[url.decode()], body.partition(b"\r\n\r\n")[2] if body.startswith(b"HTTP") else body
        assert (row["digest"], row["payload_bytes"]) == (hashlib.sha1(payload).hexdigest(), len(payload))
        assert row["date"] == "2001-02-03T04:05:06Z"
    assert [u for u, r in got.items() if r["type"] == "revisit"] == ["http://a.example/x y"]
    assert got["http://a.example/x y"]["refers_to"] == got["http://b.example/"]["record_id"]


def test_broken_archives_are_reported():
    with pytest.raises(ValueError, match="no ARC header line at 0"):
        list(archives.arc_records("a", b"not an archive\n"))
    assert list(archives.arc_records("a", b"")) == []


def test_toxicity_on_texts_not_seen(spark):
    random.seed(4)
    words = [f"word{i}" for i in range(300)]

    def text(toxic):
        said = random.choices(words, k=60)
        for _ in range(3 * toxic):
            said.insert(random.randrange(60), random.choice(["Badword!", "awful,", "nasty"]))
        return " ".join(said)

    rows = [(i, text(i % 5 == 0), "old") for i in range(600)] + [(None, "awful", "old"), (5000, None, "old"), (5001, "", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(3, None), (None, 1), (0, 1), (5000, 0)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    assert sum((scores[i] >= 0.3) == (i % 5 == 0) for i in range(400, 600)) >= 190
    assert scores[5000] == scores[5001] < 0.3
    empty = toxicity.train_toxicity(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score_toxicity(docs, empty).collect()} == {0.5}


def test_passages_with_small_changes_are_found(spark):
    random.seed(6)
    word = lambda: "".join(random.choices("abcdefghijklmnop", k=random.randrange(2, 9)))
    say = lambda n: " ".join(word() for _ in range(n))
    passages = [(i, say(random.choice([6, 20, 50]))) for i in range(30)] + [(90, None), (91, "a b"), (92, "")]

    def changed(text):
        chars = list(text)
        for place in random.sample(range(len(chars)), len(chars) // 25):
            chars[place] = random.choice(["", "#", chars[place] + "+"])
        return "".join(chars)

    docs = [(i, f"{say(80)}\n{changed(text).upper()}  {say(40)}", "x") for i, text in passages[:30]]
    docs += [(100 + i, say(150), "x") for i in range(30)] + [(200, None, "x"), (201, "", "x"), (202, "the " * 3000, "x"), (None, passages[0][1], "x")]
    docs += [(203, say(12_000) + " " + passages[1][1], "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(frame, benchmark).collect()}
    assert found == {(i, i) for i in range(30)} | {(None, 0), (203, 1)}
    kept = {r["doc_id"] for r in decontamination.drop_contaminated(frame, benchmark).collect()}
    assert kept == {*range(100, 130), 200, 201, 202}
    assert decontamination.find_passages(frame, benchmark.limit(0)).count() == 0


def test_banded_distance_is_edit_distance_to_a_part():
    to = decontamination.normalised
    assert decontamination.banded_distance(to("kitten"), to("xx sitting yy"), 0, 8) == 2
    assert decontamination.banded_distance(to("abc"), to("abc"), -2, 4) == 0


def _fewest_edits(passage, text):
    """Edit distance of a passage to the part of a text most like it."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(passage, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (char != other)))
    return min(row)


def test_found_passages_equal_edit_distances(spark):
    # Made-up words; changes go up to and beyond the share of edits that counts.
    chance = random.Random(12)
    say = lambda n: " ".join("".join(chance.choices("abcde", k=chance.randrange(2, 8))) for _ in range(n))
    passages = [(i, say(chance.randrange(5, 20))[:decontamination.STRETCH].strip()) for i in range(12)]

    def changed(text, edits):
        chars = list(text)
        for place in chance.sample(range(1, len(chars) - 1), edits):
            chars[place] = chance.choice(["", "z", chars[place] + "y"])
        return "".join(chars)

    docs = [(100 * i + k, f"{say(6)} {changed(text, k)} {say(6)}") for i, text in passages for k in range(0, len(text) // 9, 2)]
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(passages, "item_id long, text string")).collect()}
    clean = lambda text: " ".join(text.lower().split())
    want = {(doc, item) for doc, text in docs for item, passage in passages
            if _fewest_edits(clean(passage), clean(text)) <= int(decontamination.EDITS * len(clean(passage)))}
    assert got == want and len(passages) < len(want) < len(docs)


def test_toxicity_weights_equal_a_plain_loop():
    chance = np.random.default_rng(8)
    examples = [np.unique(chance.integers(0, 60, chance.integers(1, 25))).astype("int32") for _ in range(80)]
    labels = np.array([int(7 in x or 11 in x) for x in examples])
    s = toxicity.FtrlSettings(l1=0.5, examples=200, min_docs=15)
    model = toxicity.fit_ftrl(examples, labels, s)
    used = {f for f in range(60) if sum(f in x for x in examples) >= s.min_docs}
    z, n, order = dict.fromkeys([*used, -1], 0.0), dict.fromkeys([*used, -1], 0.0), np.random.default_rng(0)

    def weight(f):
        if f == -1:  # the intercept has no penalty
            return -z[f] * s.alpha / (s.beta + n[f] ** 0.5)
        pull = max(0.0, abs(z[f]) - s.l1)
        return -math.copysign(pull, z[f]) / ((s.beta + n[f] ** 0.5) / s.alpha + s.l2)

    for _ in range(3):  # 200 examples take three passes over 80
        for i in order.permutation(80):
            at = [f for f in examples[i].tolist() if f in used] + [-1]
            w = {f: weight(f) for f in at}
            g = 1 / (1 + math.exp(-sum(w.values()))) - labels[i]
            for f in at:
                z[f] += g - ((n[f] + g * g) ** 0.5 - n[f] ** 0.5) / s.alpha * w[f]
                n[f] += g * g
    assert model.intercept == pytest.approx(weight(-1))
    assert dict(zip(model.features.tolist(), model.weights)) == pytest.approx({f: weight(f) for f in used if weight(f)})


def test_short_passages_are_found_between_word_borders(spark):
    benchmark = spark.createDataFrame([(1, "Who am I?"), (2, "今天天气怎么样"), (3, "2 + 2"), (4, " "), (5, "who  AM i?")], "item_id long, text string")
    docs = [(1, "He asked: who\nam I? Then he left."), (2, "他问今天天气怎么样。"), (3, "12 + 2 and 2 + 25"), (4, "x " * 30_000 + "2 + 2"), (5, "who am"), (6, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"], r["place"]) for r in decontamination.find_passages(frame, benchmark).collect()}
    assert found == {(1, 1, 0, 10), (1, 5, 0, 10), (2, 2, 0, 2), (4, 3, 0, 60_000)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(frame, benchmark).collect()} == {3, 5, 6}


def test_one_index_at_a_time_for_a_large_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_CHARS", 100)
    build, alive, most = decontamination.PassageIndex.build, weakref.WeakSet(), []

    def counted(passages):
        gc.collect()
        most.append(len(alive))
        index = build(passages)
        alive.add(index)
        return index

    monkeypatch.setattr(decontamination.PassageIndex, "build", staticmethod(counted))
    monkeypatch.setattr(decontamination.PassageIndex, "__hash__", object.__hash__)
    passages = [(i, f"passage number {i} of a benchmark, made up for the test") for i in range(8)]
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    docs = spark.createDataFrame([(i, f"so {text} so") for i, text in passages] + [(8, "clean"), (8, "clean"), (None, None)], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found >= {(i, i) for i in range(8)}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted((r["doc_id"] or 0 for r in kept.collect())) == [0, 8, 8]
    assert len(most) > 4 and max(most) == 0
