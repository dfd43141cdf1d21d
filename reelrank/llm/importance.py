"""Drawing documents whose words are distributed like those of a target text.

A feature's gain is how much more frequent its hash bucket is in the target than
in the documents. A document weighs the mean gain of its features, and a document
is drawn by its weight plus Gumbel noise, which samples without replacement in
proportion to the exponentials of the weights.

The documents drawn are those ahead of an exact cutoff in the order of scores. It
is found by weighted medians of medians: every chunk of rows reports its median,
and the median of these, weighted by chunk sizes, has at least a quarter of the
rows on either side. The side without the cutoff is discarded, and so on, so the
rows are never sorted as a whole; only the winners are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.decontaminate import words_of
from reelrank.llm.ordering import with_places
from reelrank.store import Store

BUCKETS = 10_000
#: Longest run of words that is a feature.
LONGEST_FEATURE = 1
#: Gains and scores are whole thousandths.
PRECISION = 1000
SEED = 2024
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 10
#: Rows of a chunk that reports a median.
CHUNK_ROWS = 1 << 17
#: Rows left among which the cutoff is looked up by sorting them.
SORTED_ROWS = 10_000

#: Columns that put rows in order of the draw, the best first.
ORDER = ["behind", "no_id", "id", "row"]


def feature_buckets(text: bytes | None, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of up to ``longest`` words."""
    words = words_of(text)
    runs = [words] + [[b" ".join(words[k : k + n]) for k in range(len(words) - n + 1)] for n in range(2, longest + 1)]
    count = sum(map(len, runs))
    return len(words), np.fromiter((crc32(r) for run in runs for r in run), np.int64, count) % buckets


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of the only column of ``texts`` each bucket holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found += np.bincount(feature_buckets(text.as_py(), buckets, longest)[1], minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "found"])

    binary = texts.select(F.col(texts.columns[0]).cast("binary"))
    sums = binary.mapInArrow(count, "bucket long, found long").groupBy("bucket").agg(F.sum("found").alias("found"))
    sums = sums.toArrow()  # at most a row per bucket
    totals = np.zeros(buckets, np.int64)
    totals[sums["bucket"].to_numpy()] = sums["found"].to_numpy()
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the source, in thousandths."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([floor(PRECISION * log(r)) for r in ratios], np.int64)


def noise(row_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths from a hash of ``seed:id``; a null id counts as empty text."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit("")))
    hashed = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-PRECISION * F.log(-F.log((hashed + 0.5) / 2.0**32)))


def _key_of(row: dict) -> tuple:
    return tuple(row[c] for c in ORDER)


def chunk_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The middle row of every chunk of rows, with the chunk's size."""

    def median(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(chunk).sort_by([(c, "ascending") for c in ORDER])
        middle = rows.slice((len(rows) - 1) // 2, 1).append_column("size", pa.array([len(rows)], pa.int64()))
        return middle.combine_chunks().to_batches()[0]

    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            chunk.append(batch)
        if sum(b.num_rows for b in chunk) >= CHUNK_ROWS:
            yield median(chunk)
            chunk = []
    if chunk:
        yield median(chunk)


def cutoff(keys: DataFrame, wanted: int, store: Store) -> tuple | None:
    """The key of the row in place ``wanted`` (from 1) of the order of ``ORDER``, or None without such a row."""
    types = {c: keys.schema[c].dataType for c in ORDER}
    schema = ", ".join(f"{c} {t.simpleString()}" for c, t in types.items()) + ", size long"
    key = F.struct(*ORDER)

    def literal(found: tuple) -> Column:
        return F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(ORDER, found)])

    left = stored = keys.count()
    if not 0 < wanted <= left:
        return None
    rounds = 0
    while left > SORTED_ROWS:
        medians = [(_key_of(m), m["size"]) for m in keys.mapInArrow(chunk_medians, schema).toArrow().to_pylist()]
        medians.sort()
        reached = np.cumsum([size for _, size in medians])
        pivot = medians[int(np.searchsorted(reached, (reached[-1] + 1) // 2))][0]
        ahead = keys.where(key < literal(pivot)).count()
        if ahead == wanted - 1:
            return pivot
        if ahead >= wanted:
            keys, left = keys.where(key < literal(pivot)), ahead
        else:
            keys, left, wanted = keys.where(key > literal(pivot)), left - ahead - 1, wanted - ahead - 1
        if left * 4 < stored:  # what is discarded isn't read again
            rounds += 1
            keys, stored = store.write(keys, f"left-{rounds}"), left
    return _key_of(keys.toArrow().sort_by([(c, "ascending") for c in ORDER]).slice(wanted - 1, 1).to_pylist()[0])


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    buckets: int = BUCKETS,
    longest: int = LONGEST_FEATURE,
    least_words: int = LEAST_WORDS,
    percent: int = DRAWN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Weight and score of every document, and the ``rank`` of those drawn.

    ``percent`` of the documents with ``least_words`` or more are drawn, rounded
    down. Equal scores go by smaller id, null ids last; repeated rows are drawn
    each on their own. Null and empty texts have no features and weight 0. An
    empty target still gives weights, since all shares are smoothed.
    """
    spark = docs.sparkSession
    store = Store.for_run(spark, "importance")
    counts = [bucket_counts(d.select(c), buckets, longest) for d, c in ((docs, text_col), (target, target_text_col))]
    gains = spark.sparkContext.broadcast(bucket_gains(*counts))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                words, found = feature_buckets(text.as_py(), buckets, longest)
                total = int(gains.value[found].sum())
                rows.append((words, len(found), total // len(found) if len(found) else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    weighed = docs.select(F.col(id_col).alias("id"), weigh(F.col(text_col).cast("binary")).alias("of"))
    scored = weighed.select("id", "of.*").withColumn("score", F.col("weight") + noise(F.col("id"), seed))
    scored = store.write(
        scored.withColumns(
            {"behind": -F.col("score"), "no_id": F.col("id").isNull(), "row": F.monotonically_increasing_id()}
        ),
        "scored",
    )
    eligible = scored.where(F.col("n_words") >= least_words)
    last = cutoff(eligible.select(*ORDER), eligible.count() * percent // 100, store)
    if last is None:
        ranked = scored.withColumn("rank", F.lit(None).cast("long"))
    else:
        types = [scored.schema[c].dataType for c in ORDER]
        end = F.struct(*[F.lit(v).cast(t).alias(c) for v, t, c in zip(last, types, ORDER)])
        drawn = (F.col("n_words") >= least_words) & (F.struct(*ORDER) <= end)
        winners = with_places(scored.where(drawn).withColumn("all", F.lit(0)), "all", ORDER, store, "winners")
        ranked = reduce(
            DataFrame.unionByName,
            [
                winners.select(*scored.columns, (F.col("place") + 1).alias("rank")),
                scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")),
            ],
        )
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", "rank")
