"""Corpus operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from reelrank.llm import (
    decontaminate,
    jobs,
    language,
    main_text,
    packing,
    quality,
    simhash,
    token_counts,
    url_lists,
    warc,
    winnowing,
)
from reelrank.store import Store

WORDS = ["sun", "moon", "Tide", "wind", "rain", "été", "snow", "leaf"]
#: Made-up texts: null, empty, blank, one word, repeated, and very long.
ODD_TEXTS = [None, "", " \n", "sun", "sun moon", "sun moon", "wind " * 20_000]


def docs_of(spark, texts):
    """Documents with columns named like those the operators make."""
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, fingerprint string")


def random_texts(seed, count, words=30):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(0, words))) for _ in range(count)]


def test_near_duplicates_match_all_pairs(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = ODD_TEXTS + [base, base + " more", "other " + base] + random_texts(1, 60, 8)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs_of(spark, texts)).collect()}
    assert len(got) == len(texts)
    value = {i: r.fingerprint & (2**64 - 1) for i, r in got.items()}
    group = {i: i for i in value}
    for i in value:
        for j in value:
            if (value[i] ^ value[j]).bit_count() <= 4:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert value[0] == value[1] == value[2] == 0


def test_spanning_links_connect_a_dense_group():
    rng = random.Random(3)
    values = list({sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) % 2**64 for _ in range(400)})
    parent = {v: v for v in values}

    def root(parent, v):
        while parent[v] != v:
            v = parent[v]
        return v

    links = simhash.spanning_links(values, 4)
    for a, b in links:
        assert (a ^ b).bit_count() <= 4
        parent[root(parent, a)] = root(parent, b)
    whole = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 4:
                whole[root(whole, a)] = root(whole, b)
    assert len({root(parent, v) for v in values}) == len({root(whole, v) for v in values})
    assert len(links) < len(values)


@pytest.mark.parametrize("slice_bytes", [1 << 20, 60])
def test_benchmark_matches_equal_a_scan(spark, slice_bytes):
    texts = ODD_TEXTS + random_texts(2, 40, 60) + ["A sun, moon; TIDE wind rain snow leaf sun sun sun moon."]
    items = [("a", "sun moon tide wind rain snow leaf sun sun sun moon"), ("b", "leaf leaf leaf"), ("c", None), (None, "...")]
    items += [("a", items[0][1])] + [(f"r{i}", t) for i, t in enumerate(random_texts(5, 6, 14))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = decontaminate.contamination_report(docs_of(spark, texts), benchmark, slice_bytes=slice_bytes).collect()
    for row in rows:
        words = decontaminate.words_of((texts[row.doc_id] or "").encode())
        hit, names = set(), set()
        for name, item in items:
            wanted = decontaminate.words_of((item or "").encode())
            n = min(10, len(wanted))
            windows = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else set()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    names.add(name or "")
        assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(words), len(hit), names)
    clean = decontaminate.remove_contaminated(docs_of(spark, texts), benchmark, slice_bytes=slice_bytes)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in rows if not r.n_hit}
    assert clean.columns == ["doc_id", "text", "id", "fingerprint"]


def test_token_counts_equal_the_tokenizer():
    rng = random.Random(4)
    letters = "abc▁é "
    for _ in range(60):
        pieces = list({"".join(rng.choices(letters[:5], k=rng.randint(1, 4))) for _ in range(rng.randint(1, 25))})
        scored = [(p, -float(rng.randint(1, 4))) for p in pieces]
        # The unknown token's own score must not lower the least one.
        tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *scored], 0, False))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", True)
        counter = token_counts.PieceCounter(scored, False)
        for _ in range(20):
            text = "".join(rng.choices(letters + "z", k=rng.randint(0, 14)))
            assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), (text, scored)
    assert counter.count(None) == 0


def test_packing_holds_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + ["it's <|endoftext|> É!"] + random_texts(6, 50)
    pieces = packing.pack_documents(docs_of(spark, texts), path, 2, window=64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    sizes = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        sizes.append(own["length"].sum())
    assert max(sizes) <= 64 and sum(s < 64 for s in sizes) <= 1


def test_packing_brings_likes_together_from_all_documents(spark, monkeypatch):
    # Made-up topics: documents of one share rare words, whatever their ids are.
    rng = random.Random(11)
    topics = [["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(12)] for _ in range(40)]
    texts = [" ".join(rng.choices(WORDS, k=20) + rng.sample(topics[i % 40], 10)) for i in range(800)]
    monkeypatch.setattr(packing, "TASK_BYTES", sum(map(len, texts)) // 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs_of(spark, texts), path, 2, window=256).toPandas()
    assert (pieces["sequence_id"] // 2**32).nunique() > 20
    together = [own["doc_id"].mod(40).value_counts(normalize=True).max() for _, own in pieces.groupby("sequence_id")]
    assert np.mean(together) > 0.6
    copies = packing.pack_documents(docs_of(spark, texts[:1] * 800), path, 2, window=256).toPandas()
    assert (copies["sequence_id"] // 2**32).value_counts().max() < len(copies) / 10


def test_archives_give_back_every_payload(spark, scratch):
    big = "<p>é</p>" * 300_000  # more than one chunk
    html = [None, "", "small", "small", "x" * 1000, "x" * 1000, "x" * 1000, big]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h, 0) for i, h in enumerate(html)], "page_id long, url string, html string, sha1 int")
    store = Store(spark, scratch)
    rows = warc.read_archives(warc.write_archives(pages, store), store).toPandas()
    for i, own in rows.sort_values("chunk_no").groupby("record_id"):
        body, last = (html[i] or "").encode(), own.iloc[-1]
        assert (last.bytes_so_far, last.sha1_so_far) == (len(body), hashlib.sha1(body).hexdigest())
        assert last.record_type == ("revisit" if i in (4, 5) else "response")
        if i in (4, 5):
            assert last.refers_to == 6
        else:
            assert b"".join(own.data) == body
    assert set(rows.record_id) == set(range(len(html))) and (rows.record_id == 7).sum() > 1


def test_archived_pages_come_from_whole_chunks(spark, scratch, monkeypatch):
    html = ["<p>small</p>", "<p>é</p>" * 300_000]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    tables, read = [], warc.read_archives
    monkeypatch.setattr(warc, "read_archives", lambda *a, **b: tables.append(read(*a, **b)) or tables[-1])
    got = {r.page_id: r.payload_digest for r in jobs.archived_pages(spark, scratch).collect()}
    assert got == {i: hashlib.sha1(h.encode()).hexdigest() for i, h in enumerate(html)}
    for i, own in tables[0].toPandas().sort_values("chunk_no").groupby("record_id"):
        assert b"".join(own.data) == html[i].encode()


def test_page_text_leaves_out_furniture(spark):
    page = (
        "<html><head><title>T</title><script>'</p>'</script></head><body class='has-sidebar'><header>Site</header>"
        "<nav><ul><li>Home<li>News</ul></nav><div class='cookie-notice'>OK?</div><article><header><h1>A &amp; B</h1>"
        "</header><p><b>One\n two<br>three<p>Four {n}</p><form>Name<input></form></article>"
        "<div class=comments><p>First!</p></div><footer>&copy; me</footer>"
    )
    rows = [(i, f"http://h.example/{i}", page.replace("{n}", str(i))) for i in range(5)] + [(9, None, None)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"A & B\nOne two three\nFour {i}" for i in range(5)} | {9: ""}


def test_style_tree_finds_unmarked_menus(spark):
    rows = [(i, "http://h.example/", f"<div><div><p>Same menu</p></div><section>Story {i}</section></div>") for i in range(8)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}" for i in range(8)}


def test_hosts_of_all_sizes_give_the_same_text(spark):
    page = (
        "<div class='content-sidebar-wrap'><article><h2>Ingredients</h2><p>Story {n}</p></article><p>Open end {n}</p></div>"
        "<div class=sidebar><p>Latest: item {n}</p></div><form><p>Ask about item {n}</p></form>"
        "<div class=newsletter><p>Get news on {n}</p></div><div class=comments><p>Reply {n}</p></div><div hidden>Secret {n}</div>"
    )
    sizes = {"one": 1, "nine": 9, "ten": 10, "hundred": 100}
    rows = [(k, f"http://{h}.example/{i}", page.replace("{n}", str(i))) for k, (h, m) in enumerate(sizes.items()) for i in range(m)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    for r in got:
        number = r.url.rsplit("/", 1)[1]
        assert r.text == f"Ingredients\nStory {number}\nOpen end {number}"


def test_importance_follows_its_definition(spark):
    page = "<main><div class=box>{a}</div><p>Story {n}</p></main><div><p>{b}</p></div>"
    for m in (1, 12, 60):
        rows = [("h", page.format(n=i, a="Same", b=i % 3)) for i in range(m)]
        got = {r.branch: r.importance for r in main_text.style_tree(spark.createDataFrame(rows, "host string, html string")).collect()}

        def importance(weight, counts):
            content = sum(1 - math.log(n) / math.log(max(m, 2)) for n in counts) / len(counts)
            return 0.6 * weight + 0.3 * content + 0.1 - 0.25 * m / (m + 8) * (1 - content)

        assert got["/main/div.box"] == pytest.approx(importance(1.0, [m]))
        assert got["/main/p"] == pytest.approx(importance(1.0, [1] * m))
        assert got["/div/p"] == pytest.approx(importance(0.5, [len(range(k, m, 3)) for k in range(min(m, 3))]))
        # What all of many articles share is no part of them.
        assert (got["/main/div.box"] < main_text.LEAST_IMPORTANCE) == (m == 60)


def test_unclosed_elements_do_not_end_the_page():
    # Deliberately malformed markup, made up for this test.
    page = (
        "<div><button>Menu</div><article><p>One <button>Like</button> two <math><mi>x</mi><mo>=</mo><mn>1</mn></math></p>"
        "<svg><svg></svg><text>Icon</text></svg><p>Three</p></article><script>'<p>No</p>'"
    )
    blocks = main_text.page_blocks(page)[0]
    assert [(weight, text) for _, weight, text in blocks] == [(0, "Menu"), (1, "One two x=1"), (1, "Three")]


def test_winnowing_keeps_window_minima(spark):
    texts = ODD_TEXTS + random_texts(7, 40)
    rows = docs_of(spark, texts).select("text", winnowing.winnow(F.col("text")).alias("kept")).collect()
    hashes = {}
    for text, kept in rows:
        words = (text or "").lower().split()
        for v in kept:
            place = v & winnowing.POSITIONS
            gram = tuple(words[place : place + 5])
            assert hashes.setdefault(gram, v >> 32) == v >> 32
        places = [v & winnowing.POSITIONS for v in kept]
        # A kept hash in every window, so any 8 shared words are found.
        assert places == sorted(places) and (not words) == (not kept)
        assert all(b - a <= 4 for a, b in zip(places, places[1:]))


def test_next_text_follows_ids_down_and_around(spark):
    rows = winnowing.with_next_text(docs_of(spark, ["a", None, "c", "d"])).collect()
    assert {r.id: (r.text, r.next_text) for r in rows} == {3: ("d", "c"), 2: ("c", ""), 1: ("", "a"), 0: ("a", "d")}


def test_lists_apply_as_of_the_day(spark):
    entries = spark.createDataFrame(
        [("l", "Bad.example", "2024-01-05", True), ("l", "bad.example", "2024-01-10", False), ("m", "a.example/x/", "2024-01-01", True)],
        "list_name string, entry string, changed_on string, listed boolean",
    ).withColumn("changed_on", F.to_date("changed_on"))
    rows = [(i, u, d) for i, (u, d) in enumerate([
        ("http://www.bad.example/p", "2024-01-04"), ("http://www.bad.example/p", "2024-01-05"),
        ("http://www.bad.example:80/p", "2024-01-10"), ("http://notbad.example/", "2024-01-06"),
        ("https://u@A.example/x/y?z", "2024-02-01"), ("http://a.example/xy", "2024-02-01"), (None, "2024-02-01"), ("http://bad.example", None),
    ])]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_on string").withColumn("fetched_on", F.to_date("fetched_on"))
    got = {r.page_id: r.lists for r in url_lists.check_captures(captures, entries).collect()}
    assert got == {0: [], 1: ["l"], 2: [], 3: [], 4: ["m"], 5: [], 6: [], 7: []}


def test_languages_of_switched_text(spark):
    rng = random.Random(8)
    lexicon = {"aa": ["bana", "kana", "lama", "tala"], "oo": ["posto", "robot", "komo", "zolo"]}
    samples = [(k, rng.choices(words, k=60)) for k, words in lexicon.items() for _ in range(20)]
    model = language.fit_language_model(samples)
    docs = docs_of(spark, [None, "12 !", "bana tala lama", "komo robot", "bana lama kana tala posto komo zolo robot robot"])
    rows = docs.select("doc_id", language.text_language(model, F.col("text")).alias("of")).collect()
    assert [r.of.lang for r in sorted(rows)] == ["und", "und", "aa", "oo", "oo"]
    runs = docs.where("doc_id = 4").select(language.word_languages(model, F.col("text")).alias("runs")).first().runs
    assert [(r.lang, r.word, r.n_words) for r in runs] == [("aa", 0, 4), ("oo", 4, 5)]
    assert language.fit_language_model([]) is None


def test_quality_learns_from_labels(spark):
    texts = [t + " end." if i % 2 else "$$ ## " * 9 + t for i, t in enumerate(random_texts(9, 120))]
    docs = docs_of(spark, texts).withColumns({"source": F.lit("s"), "lang": F.lit(None).cast("string"), "n_chars": F.length("text")})
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(81, None)], "doc_id long, quality int")
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(1, 120, 2))
    assert quality.keep_good_documents(docs, labels.where("quality = 1")).count() == 120


def test_empty_tables(spark):
    none = docs_of(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id string, text string")
    assert simhash.near_duplicate_groups(none).count() == 0
    assert decontaminate.contamination_report(none, items).count() == 0
    assert language.labelled_sample(none.withColumn("lang", F.lit("a")), "doc_id", "text", "lang") == []
    assert winnowing.with_next_text(none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2).count() == 0


def test_repeated_words_on_both_sides_stay_small():
    """A text and an item that both repeat one word: every pair of places would be millions of rows."""
    item = b"la " * 20_000
    known = decontaminate.BenchmarkSlice([("a", item), ("b", b"la la")], 10)
    numbers = np.array([known.numbers[w] for w in decontaminate.words_of(item)])
    matches = known.search([numbers, numbers[:1], numbers[:3]])
    assert [{(m["item_id"], m["start"], m["length"]) for m in of} for of in matches] == [
        {("a", 0, 20_000), ("b", 0, 20_000)}, set(), {("b", 0, 3)},
    ]


def test_numerals_are_no_letters():
    assert language.words_of("12 \u00bd \u00b2 x\u00b2 \u4e00_\u00e9") == ["x", "\u4e00", "\u00e9"]


def test_rows_without_an_id_are_kept(spark, scratch):
    rows = [(None, "a b c d e f"), (None, "g h i j k l"), (3, "m n o p q r"), (3, "s t u v w x"), (4, "m n o p q r"), (4, "m n o p q r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert sorted(kept, key=lambda r: r.text) == rows[:4]
    pairs = winnowing.with_next_text(docs.dropDuplicates()).collect()
    assert sorted((r.text, r.next_text) for r in pairs if r.id is None) == [("a b c d e f", ""), ("g h i j k l", "")]
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://h/").alias("url"), F.repeat("text", 200).alias("html"))
    store = Store(spark, scratch)
    records = warc.read_archives(warc.write_archives(pages, store), store).where("last").collect()
    assert sorted((r.record_id is None, r.record_type) for r in records)[-2:] == [(True, "response")] * 2
    assert len(records) == len(rows)
