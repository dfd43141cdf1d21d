"""Packing documents into fixed training windows with lexically similar neighbours.

Documents are tokenized and put in an order in which those that share rare tokens
are close. Each task gets a stretch of the order and cuts it into shards of bounded
size, so a document's likes are in its own shard, however many shards there are. Each shard has a BM25 inverted
index over token ids, weighted by how rare tokens are in all documents. A window
starts with the longest document left; the index ranks the unused documents by
their likeness to it, and the best ones that fit fill the window. When none fits,
the best one is cut and its rest stays available, so only the last window of a
shard can have free room.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from reelrank.store import Store

WINDOW_TOKENS = 4096
#: Tokens in one shard, which bound a task's memory.
SHARD_TOKENS = 1 << 20
#: Token bytes that one task packs, shard by shard.
TASK_BYTES = 64 << 20
#: Words and parts of words whose ids a worker remembers, some 200 bytes each.
REMEMBERED_WORDS, REMEMBERED_PARTS = 100_000, 400_000
#: BM25 saturation of term counts and weight of document length.
K1, B = 1.2, 0.75

#: Marks that form a token of their own after a word.
MARKS = ".,;:!?*#$%&|"


class WordTokenizer(dict):
    """Token ids of single words as little-endian 32-bit integers.

    Remembers words as they are written and, as many words are rare, also their
    parts in clean form, which words in other cases or with other marks share.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        self.letters: dict[str, str | None] = {}
        # Plain words can skip the tokenizer's clean-up if it only lower-cases and parts marks from letters.
        probe = "Window?!"
        self.plain = self._plain_ids(probe) == self._full_ids(probe)

    def _letter(self, letter: str) -> str | None:
        """A Latin letter as the model gets it, or None if it isn't a single part."""
        clean = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(clean) if self.tokenizer.pre_tokenizer else []
        return parts[0][0] if len(parts) == 1 and len(clean) == 1 else None

    def _part_ids(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            found = array("I", [token.id for token in self.model.tokenize(part)]).tobytes()
            self.parts[part] = found
        return found

    def _plain_ids(self, word: str) -> bytes | None:
        """Ids of a word of Latin letters with marks after it; None for any other."""
        letters = word.rstrip(MARKS)
        if not letters.isalpha():
            return None
        if letters.isascii():
            clean = letters.lower()
        elif max(letters) >= "\u0300":
            return None
        else:
            for letter in set(letters).difference(self.letters):
                self.letters[letter] = self._letter(letter)
            each = [self.letters[letter] for letter in letters]
            if None in each:
                return None
            clean = "".join(each)
        found = self._part_ids(clean)
        return found + self._part_ids(word[len(letters) :]) if len(letters) < len(word) else found

    def _full_ids(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self._plain_ids(word) if self.plain else None
        self[word] = found = self._full_ids(word) if found is None else found
        return found

    def ids(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_tokenizers: dict[int, WordTokenizer] = {}


def token_ids(spark: SparkSession, tokenizer_file: str, end_id: int) -> tuple[Callable[[Column], Column], str]:
    """A function of a text column giving its ids and ``end_id`` as little-endian integers, and their NumPy type.

    The integers have 16 bits if all ids fit, else 32. The file must be one whose
    tokenizer splits at white space, so words can be tokenized one by one and
    remembered. It is read here and sent to executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    largest = max(end_id, *Tokenizer.from_str(definition.value).get_vocab().values())
    kind = "<u2" if largest < 1 << 16 else "<u4"
    key = hash(definition.value)
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(definition.value)
        for texts in batches:
            ids = (_tokenizers[key].ids(t.as_py() or "") + end for t in texts)
            yield pa.array([np.frombuffer(i, "<u4").astype(kind).tobytes() for i in ids], pa.binary())

    return run, kind


@dataclass
class TokenStatistics:
    """How tokens are spread over all documents."""

    documents: int
    mean_length: float
    #: For each token id, the number of documents that have it.
    found: np.ndarray

    def rarity(self) -> np.ndarray:
        """BM25 weight of each token id."""
        return np.log1p((self.documents - self.found + 0.5) / (self.found + 0.5))

    def grouping_ranks(self) -> np.ndarray:
        """For each token id, its place among those that documents are grouped by, below 2**16.

        Places are drawn at random, rare tokens mostly first. The first token of
        two documents is then the same with a chance equal to the share of their
        tokens, weighted by rarity, that both have. Tokens of a single document
        group nothing and come last.
        """
        drawn = -np.log1p(-np.random.default_rng(0).random(len(self.found))) / self.rarity()
        drawn[self.found < 2] = np.inf
        ranks = np.empty(len(drawn), np.int64)
        ranks[np.argsort(drawn, kind="stable")] = np.arange(len(drawn))
        return ranks * (1 << 16) // max(len(drawn), 1 << 16)


def token_statistics(rows: DataFrame, kind: str) -> TokenStatistics:
    """Statistics of the column ``ids``, whose integers are of NumPy type ``kind``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                own = np.frombuffer(ids.as_py(), kind)
                if (most := int(own.max())) >= len(found):
                    found = np.append(found, np.zeros(most + 1 - len(found), np.int64))
                found[own_tokens(own)] += 1
        tokens = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(found[tokens])], ["token", "found"])

    size = np.dtype(kind).itemsize
    documents, mean_length = rows.agg(F.count("*"), F.avg(F.octet_length("ids") / size)).first()
    # A row for each token of the vocabulary.
    counts = rows.select("ids").mapInArrow(count, "token long, found long").groupBy("token").agg(F.sum("found").alias("found"))
    counts = counts.toArrow()
    tokens = counts["token"].to_numpy()
    found = np.zeros(tokens.max(initial=0) + 1, np.int64)
    found[tokens] = counts["found"].to_numpy()
    return TokenStatistics(documents, mean_length or 0.0, found)


def own_tokens(ids: np.ndarray) -> np.ndarray:
    """The distinct ids of a document."""
    seen = np.zeros(int(ids.max()) + 1, bool)
    seen[ids] = True
    return np.flatnonzero(seen)


def grouping_key(ranks: np.ndarray) -> int:
    """The three smallest distinct ranks of a document's tokens in 48 bits, the smallest first."""
    key = 0
    for _ in range(3):
        least = int(ranks.min(initial=(1 << 16) - 1))
        key = key << 16 | least
        ranks = ranks[ranks > least]
    return key


def grouping_place(rows: DataFrame, kind: str, statistics: TokenStatistics) -> Column:
    """Where a document stands in the order that brings those with the same rare tokens together.

    Documents with equal keys go in order of a hash, so that a large group of copies
    is spread over several tasks as well.
    """
    ranks = rows.sparkSession.sparkContext.broadcast(statistics.grouping_ranks())

    @F.arrow_udf("long")
    def key(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _tokenizers.clear()
        for documents in batches:
            yield pa.array([grouping_key(ranks.value[np.frombuffer(d.as_py(), kind)]) for d in documents], pa.int64())

    return F.shiftleft(key("ids"), 15) + F.pmod(F.xxhash64("id", "row"), F.lit(1 << 15))


class Bm25Index:
    """Inverted index of a shard: for each token, the documents that have it and what it adds to their score."""

    def __init__(self, documents: list[np.ndarray], statistics: TokenStatistics):
        lengths = np.array([len(d) for d in documents])
        pairs = np.concatenate(documents).astype(np.int64) * len(documents)
        pairs += np.repeat(np.arange(len(documents)), lengths)
        pairs, counts = np.unique(pairs, return_counts=True)
        self.size = len(documents)
        self.document = pairs % self.size
        tokens = pairs // self.size
        self.tokens, self.start = np.unique(tokens, return_index=True)
        self.found = np.diff(np.append(self.start, len(tokens)))
        fullness = K1 * (1 - B + B * lengths / statistics.mean_length)
        self.weight = statistics.rarity()[tokens] * counts * (K1 + 1) / (counts + fullness[self.document])

    def scores(self, query: np.ndarray) -> np.ndarray:
        """BM25 score of every document for the distinct tokens of ``query``."""
        which = np.searchsorted(self.tokens, np.unique(query))
        found = self.found[which]
        steps = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        at = np.repeat(self.start[which], found) + steps
        return np.bincount(self.document[at], self.weight[at], minlength=self.size)


def fill_windows(
    documents: list[np.ndarray], window: int, statistics: TokenStatistics
) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, window number, offset) that hold every token once."""
    pieces, number = [], 0
    total = np.array([len(d) for d in documents])
    start = np.zeros(len(documents), np.int64)
    for k in np.flatnonzero(total >= window):
        for _ in range(total[k] // window):
            pieces.append((k, start[k], window, number, 0))
            start[k] += window
            number += 1
    left = total - start
    if not left.any():
        return pieces
    index = Bm25Index(documents, statistics)
    while left.any():
        chosen, offset = int(left.argmax()), 0
        scores = index.scores(documents[chosen])
        while True:
            length = min(int(left[chosen]), window - offset)
            pieces.append((chosen, start[chosen], length, number, offset))
            start[chosen] += length
            left[chosen] -= length
            offset += length
            if offset == window or not left.any():
                break
            fits = (left > 0) & (left <= window - offset)
            if not fits.any():
                fits = left > 0
            chosen = int(np.where(fits, scores, -1.0).argmax())
        number += 1
    return pieces


def shards(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The rows (id, ids) in runs of about ``SHARD_TOKENS`` tokens; a longer document ends its run."""
    ids, documents, size = [], [], 0
    for batch in batches:
        for one, tokens in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(one)
            documents.append(np.frombuffer(tokens.as_py(), kind))
            size += len(documents[-1])
            if size >= SHARD_TOKENS:
                yield ids, documents
                ids, documents, size = [], [], 0
    if documents:
        yield ids, documents


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_TOKENS,
) -> DataFrame:
    """Pieces of documents and where they stand in the training windows.

    Per piece: id, ``start`` (tokens of its document before it), ``length``,
    ``ids`` (its tokens, little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset``. Null texts are empty and give the end token alone. Repeated
    rows are packed once each. Equally similar documents go in order of id.
    """
    spark = docs.sparkSession
    tokenize, kind = token_ids(spark, tokenizer_file, end_id)
    tokens = docs.select(F.col(id_col).alias("id"), tokenize(F.col(text_col)).alias("ids"))
    store = Store.for_run(spark, "packing")
    rows = store.write(tokens.withColumn("row", F.monotonically_increasing_id()), "tokens")
    statistics = token_statistics(rows, kind)
    shared = spark.sparkContext.broadcast(statistics)
    total = rows.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    # As many tasks as shuffles have if each then fills a shard, more if they would get too large.
    full = min(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (SHARD_TOKENS * np.dtype(kind).itemsize))
    tasks = max(full, total // TASK_BYTES) + 1
    placed = rows.select("id", grouping_place(rows, kind, statistics).alias("place"), "ids")
    placed = placed.repartitionByRange(tasks, "place").sortWithinPartitions("place", "id", "ids").select("id", "ids")
    id_type = to_arrow_type(docs.schema[id_col].dataType)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_window = TaskContext.get().partitionId() << 32
        for ids, documents in shards(batches, kind):
            pieces = fill_windows(documents, window, shared.value)
            which, start, length, number, offset = np.array(pieces, np.int64).T
            columns = {
                "id": pa.array(ids, id_type).take(pa.array(which)),
                "start": start,
                "length": length,
                "ids": [documents[k][a : a + n].astype("<u4").tobytes() for k, a, n in zip(which, start, length)],
                "doc_tokens": np.array([len(d) for d in documents])[which],
                "sequence_id": first_window + number,
                "offset": offset,
            }
            first_window += int(number.max()) + 1
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, start long, length long, ids binary"
    packed = placed.mapInArrow(pack, f"{schema}, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
