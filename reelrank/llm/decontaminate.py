"""Verbatim benchmark passages in training text, found with suffix arrays.

The training text is indexed in shards, one suffix array over the words of each
batch of documents. Every suffix of the benchmark is then looked up in each
shard by binary search, which gives all places where ten of its words in a row
occur, and neighbouring places join into the longest verbatim matches.

Two things keep this cheap. A word that no benchmark item has can't be part of
a match, so a shard's array only holds stretches of benchmark words long enough
for one. And documents are never shuffled to find matches: the benchmark goes to the
executors in slices of bounded size, and each slice searches every document. Only
one slice is out at a time. Its matches are stored before the next one follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.store import Store

WINDOW_WORDS = 10
#: Benchmark text sent to the executors at once; a larger benchmark takes several slices.
SLICE_BYTES = 16 << 20
#: Words indexed in one suffix array.
SHARD_WORDS = 2_000_000

#: A-Z become a-z; of ASCII, only letters and digits belong to words.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20
    for b in range(256)
)

MATCHES = pa.struct(
    [
        ("n_words", pa.int64()),
        ("matches", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item_id", pa.string())]))),
    ]
)
MATCHES_DDL = "n_words long, matches array<struct<start: long, length: long, item_id: string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        keys, rank = np.unique(rank * (len(text) + 1) + after, return_inverse=True)
        width *= 2
        if len(keys) == len(text) or width >= len(text):
            return np.argsort(rank, kind="stable")


class BenchmarkSlice:
    """Benchmark items as word numbers, with the start of every window."""

    def __init__(self, items: list[tuple[str, bytes | None]], window_words: int):
        self.numbers: dict[bytes, int] = {}
        self.item_ids = [item_id for item_id, _ in items]
        text, windows = [], []
        for k, (_, item) in enumerate(items):
            words = words_of(item)
            width = min(window_words, len(words))
            windows += [(len(text) + i, width, k) for i in range(len(words) - width + 1) if width]
            text += [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words] + [0]
        numbered = np.array(text, np.int64)
        start, widths, item = np.array(windows, np.int64).reshape(-1, 3).T
        #: For each width: the different windows, and the items that have them, window by window.
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for width in np.unique(widths).tolist():
            of = np.flatnonzero(widths == width)
            different, which = np.unique(numbered[start[of][:, None] + np.arange(width)], axis=0, return_inverse=True)
            owners = np.unique(np.stack([which.ravel(), item[of]]), axis=1)
            self.windows[width] = different, np.bincount(owners[0], minlength=len(different)), owners[1]

    def search(self, documents: list[np.ndarray]) -> list[list[dict]]:
        """Longest verbatim matches of each document, given as word numbers."""
        found: list[list[dict]] = [[] for _ in documents]
        if not self.windows or not documents:
            return found
        joined = np.concatenate([x for words in documents for x in (words, [0])])
        offsets = np.cumsum([0] + [len(words) + 1 for words in documents])
        gaps = np.concatenate([[-1], np.flatnonzero(joined == 0)])
        lengths = np.diff(gaps) - 1
        runs = np.flatnonzero(lengths >= min(self.windows))
        if not len(runs):
            return found
        # The shard's text: each stretch of known words, closed by a number of its own.
        sizes = lengths[runs] + 1
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1]) + np.repeat(gaps[runs] + 1 - (ends - sizes), sizes)
        shard = joined[place]
        shard[ends - 1] = -1 - np.arange(len(runs))
        order = suffix_array(shard)
        padded = np.concatenate([shard, np.full(max(self.windows), np.iinfo(np.int64).min)])

        hits = []
        for width, (wanted, owners, items) in self.windows.items():
            first, last = (_bound(padded, order, wanted, after) for after in (False, True))
            which, rank = _spread(first, last - first)
            own, owner = _spread(np.cumsum(owners)[which] - owners[which], owners[which])
            at = place[order[rank]][own]
            hits.append(np.stack([at, np.full(len(at), width), items[owner]]))
        at, width, item = np.concatenate(hits, axis=1)
        # Windows of an item that follow each other are one longer match.
        by = np.lexsort((at, item))
        at, width, item = at[by], width[by], item[by]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(item) != 0)
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(at))[: len(heads)] - 1
        document = np.searchsorted(offsets, at[heads], "right") - 1
        length = at[tails] + width[tails] - at[heads]
        for d, s, n, k in zip(document, at[heads] - offsets[document], length, item[heads]):
            found[d].append({"start": int(s), "length": int(n), "item_id": self.item_ids[k]})
        return found


def _spread(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each k, the numbers from ``start[k]`` on, ``count[k]`` of them, and k beside each."""
    which = np.repeat(np.arange(len(count)), count)
    return which, np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)


def _bound(text: np.ndarray, order: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Rank of the first suffix not before (or, with ``after``, beyond) each wanted row."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    steps, rows = np.arange(wanted.shape[1]), np.arange(len(wanted))
    while (low < high).any():
        middle = (low + high) // 2
        suffix = text[order[np.minimum(middle, len(order) - 1)][:, None] + steps]
        first = (suffix != wanted).argmax(axis=1)
        left, right = suffix[rows, first], wanted[rows, first]
        later = (left <= right) if after else (left < right)
        open_ = low < high
        low = np.where(open_ & later, middle + 1, low)
        high = np.where(open_ & ~later, middle, high)
    return low


def _slices(benchmark: DataFrame, item_col: str, text_col: str, slice_bytes: int) -> Iterator[tuple[list, bool]]:
    """Items and their texts, slice by slice, and whether it is the last slice."""
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item_id"),
        F.col(text_col).cast("binary").alias("text"),
    ).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // slice_bytes + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield [(r.item_id, bytes(r.text) if r.text is not None else None) for r in rows.toLocalIterator()], part == parts - 1


def _search(text: Column, part: Broadcast) -> Column:
    """struct(n_words, matches) of a text, for the items of one slice."""

    @F.arrow_udf(MATCHES_DDL)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = part.value
        number = known.numbers.get
        for texts in batches:
            counts, out, shard, held = [], [], [], 0
            for t in texts:
                words = words_of(t.as_py())
                counts.append(len(words))
                shard.append(np.fromiter(map(number, words, repeat(0)), np.int64, len(words)))
                held += len(words)
                if held >= SHARD_WORDS:
                    out += known.search(shard)
                    shard, held = [], 0
            out += known.search(shard)
            yield pa.array([{"n_words": n, "matches": m} for n, m in zip(counts, out)], MATCHES)

    return run(text)


def verbatim_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """(row, n_words, matches): each document as a struct, its words, and where benchmark items occur in it.

    Each match has the word it starts at, its length in words and the item. An
    item shorter than a window matches as a whole; an item without words never
    does. Null or empty texts have no words. Items without an id appear under
    the empty string. Other columns of the benchmark are not read.

    Matches of all slices but the last are stored by the text they are in, so rows need
    no id, and copies of a text share them.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row")[text_col].cast("binary")
    key = F.sha2(text, 256)
    store, stored = Store.for_run(spark, "benchmark-matches"), []
    for items, last in _slices(benchmark, item_col, item_text_col, slice_bytes):
        part = spark.sparkContext.broadcast(BenchmarkSlice(items, window_words))
        if last:
            break
        found = rows.select(key.alias("key"), _search(text, part)["matches"].alias("matches"))
        stored.append(store.write(found.where(F.size("matches") > 0).dropDuplicates(["key"]), f"slice-{len(stored)}"))
        part.unpersist()
    found = rows.withColumn("found", _search(text, part))
    matches = F.col("found.matches")
    if stored:
        earlier = reduce(DataFrame.union, stored).groupBy("key").agg(F.flatten(F.collect_list("matches")).alias("earlier"))
        found = found.withColumn("key", key).join(earlier, "key", "left")
        matches = F.concat(matches, F.coalesce("earlier", F.slice(matches, 1, 0)))
    return found.select("row", "found.n_words", matches.alias("matches"))


def words_covered(matches: Column) -> Column:
    """Number of words inside at least one match."""
    return F.aggregate(
        F.array_sort(matches),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("covered")),
        lambda state, m: F.struct(
            F.greatest(state["end"], m["start"] + m["length"]).alias("end"),
            (
                state["covered"]
                + F.greatest(F.lit(0).cast("long"), m["start"] + m["length"] - F.greatest(state["end"], m["start"]))
            ).alias("covered"),
        ),
        lambda state: state["covered"],
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and the matches themselves."""
    found = verbatim_matches(docs.select(id_col, text_col), benchmark, text_col, **options)
    return found.select(
        F.col("row")[id_col].alias(id_col), "n_words", words_covered(F.col("matches")).alias("n_hit"), "matches"
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns."""
    return verbatim_matches(docs, benchmark, text_col, **options).where(F.size("matches") == 0).select("row.*")
