"""Merkle manifests, drawing by word distribution and secret scans against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from reelrank.llm import importance, merkle, secret_scan
from reelrank.store import Store

#: Made-up rows: null and repeated ids, a null group, an empty and a repeated text.
ODD_ROWS = [(None, "en", "a"), (None, "en", "b"), (3, "en", "a"), (3, "en", "a"), (4, None, None), (5, "é", ""), (6, "-", "x")]


def joined_digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_levels(level):
    levels = [level]
    while len(level) > 1:
        level = [joined_digest(*level[k : k + 2]) for k in range(0, len(level), 2)]
        levels.append(level)
    return levels


def siblings(levels, place):
    for level in levels[:-1]:
        yield "".join(level[place ^ 1 : (place ^ 1) + 1])
        place >>= 1


@pytest.mark.parametrize("hop_levels", [1, 2, merkle.HOP_LEVELS])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, hop_levels):
    """Trees of many hops and of one, with lone nodes at the end of their levels."""
    monkeypatch.setattr(merkle, "HOP_LEVELS", hop_levels)
    rows = ODD_ROWS + [(i, random.Random(i).choice(["de", "fr"]), f"t{i}") for i in range(10, 47)]
    docs = spark.createDataFrame(rows, "doc_id long, place string, text string")
    digest = merkle.row_digest([F.col(c) for c in docs.columns])
    changed = merkle.row_digest([F.col("doc_id"), F.col("place"), F.lit("other")])
    presented = F.when(F.col("doc_id") % 5 == 0, changed).otherwise(digest)
    store = Store.for_run(spark, "test")
    manifest = merkle.build_manifest(docs, "doc_id", "place", digest, presented, store)
    got = merkle.climb(manifest, store).collect()

    def row_digest(row):
        return joined_digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, row_digest(row)))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: tree_levels([d for *_, d in sorted(groups[n])]) for n in names}
    top = tree_levels([trees[n][-1][0] for n in names])
    assert manifest.root == top[-1][0]
    want = sorted(
        (leaf, joined_digest(*siblings(trees[n], place), *siblings(top, k)))
        for k, n in enumerate(names)
        for place, leaf in enumerate(trees[n][0])
    )
    assert sorted((r.digest.hex(), hashlib.sha256(r.siblings.hex().encode()).hexdigest()) for r in got) == want
    assert len(got) == len(rows)
    for r in got:
        assert (r.folded.hex() == manifest.root) == (r.id is None or r.id % 5 != 0)


def test_manifest_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string")
    store = Store.for_run(spark, "test")
    digest = merkle.row_digest([F.col("doc_id")])
    manifest = merkle.build_manifest(docs, "doc_id", "lang", digest, digest, store)
    assert manifest.root is None and merkle.climb(manifest, store).count() == 0


def plain_draw(rows, target, buckets, longest, least_words, percent, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    def counts(texts):
        found = [0] * buckets
        for text in texts:
            for b in features(text)[1]:
                found[b] += 1
        return found

    s, t = counts(text for _, text in rows), counts(target)
    gains = [
        math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets))))
        for b in range(buckets)
    ]
    scored = []
    for doc_id, text in rows:
        words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((doc_id, words, len(found), weight, weight + noise))
    order = sorted((-r[4], r[0] is None, r[0] or 0) for r in scored if r[1] >= least_words)
    drawn = order[: len(order) * percent // 100]
    return scored, [(key[2] if not key[1] else None, -key[0], k) for k, key in enumerate(drawn, 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_a_full_sort(spark, monkeypatch, longest):
    """Small chunks, so that several rounds of medians are needed; null and repeated ids tie."""
    monkeypatch.setattr(importance, "SORTED_ROWS", 2)
    monkeypatch.setattr(importance, "CHUNK_ROWS", 7)
    rng = random.Random(5)
    words = ["Sun", "moon", "été", "1st", "tide", "a_b", "rain"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 9)))) for i in range(150)]
    rows += [(None, "sun moon tide"), (None, "sun moon tide"), (7, "sun sun sun"), (7, "sun sun sun"), (200, None), (201, "")]
    target = ["sun moon", None, "tide sun 1st"]
    settings = dict(buckets=50, longest=longest, least_words=2, percent=40, seed=9)
    got = importance.draw_like_target(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x")),
        spark.createDataFrame([(t,) for t in target], "text string"),
        **settings,
    ).collect()
    scored, drawn = plain_draw(rows, target, **settings)
    none_last = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted((tuple(r[:5]) for r in got), key=none_last) == sorted(scored, key=none_last)
    assert sorted(((r.doc_id, r.score, r["rank"]) for r in got if r["rank"]), key=lambda r: r[2]) == drawn


def test_draw_from_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_like_target(empty, empty).count() == 0


#: Made-up credentials for the test.
SOURCE = """BASE = "k9Xv2bQ7pLm4"
greeting = "k9Xv2bQ7pLm5 hello"
db_password = BASE + "zz81QwPu77Tx"
config: {"apiKey": "ab12CD34ef56GH78", 'user': 'bob'}
const token: string = "qwer9876TYUI1234"
export AWS_SECRET_KEY=wJalrXUtnFEMIK7MDENGbPx
The password: information is important. Key: value
secret_name = "abcdef123456ghi789"
password = os.getenv("DB_PASSWORD_VALUE1")
url = f"{HIDDEN}"
"""


def test_literals_reach_sensitive_targets():
    found = {(SOURCE[a:b], target) for a, b, target, _ in secret_scan.assigned_literals(SOURCE)}
    assert found == {
        ("k9Xv2bQ7pLm4", "db_password"),
        ("zz81QwPu77Tx", "db_password"),
        ("ab12CD34ef56GH78", "apiKey"),
        ("qwer9876TYUI1234", "token"),
        ("wJalrXUtnFEMIK7MDENGbPx", "AWS_SECRET_KEY"),
    }


def test_patterns_find_what_their_definition_says(spark):
    """The stated patterns, each match checked for its least length, on random made-up text."""
    rng = random.Random(2)
    bits = ["token", "API_key", "secret", '"', "'", " ", " = ", ":", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "é", "\n", "ſecret", "x" * 12]
    texts = [None, "", "token = " + "a" * 50_000] + ["".join(rng.choices(bits, k=12)) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.found for r in rows.select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found")).collect()}
    kinds = [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    for k, text in enumerate(texts):
        want = [
            (m.start(), order, kind, m.end())
            for order, (kind, pattern, group, least) in enumerate(kinds)
            for m in re.finditer(pattern, text or "", re.ASCII)
            if len(m[group]) >= least
        ]
        plain = [s for s in got[k] if s.kind != secret_scan.LITERAL]
        assert [(s.start, s.kind, s.end) for s in plain] == [(a, kind, b) for a, _, kind, b in sorted(want)]


def test_constants_that_build_on_each_other_take_linear_work():
    text = "a = 'k9Xv2bQ7pLm4'\n" + "a = a + a\n" * 20_000 + "password = a\n"
    assert [text[a:b] for a, b, *_ in secret_scan.assigned_literals(text)] == ["k9Xv2bQ7pLm4"]
