"""Document fingerprints by winnowing, in DataFrame expressions only.

Every ``GRAM_WORDS`` words in a row are hashed, and of each ``WINDOW_GRAMS``
neighbouring hashes the smallest is kept, the rightmost if there are several. Two
texts that share ``GRAM_WORDS + WINDOW_GRAMS - 1`` words in a row therefore share
at least one kept hash, and its position says where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.store import Store

GRAM_WORDS = 5
WINDOW_GRAMS = 4
POSITION_BITS = 32
POSITIONS = (1 << POSITION_BITS) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def winnow(text: Column, gram_words: int = GRAM_WORDS, window_grams: int = WINDOW_GRAMS) -> Column:
    """Kept hashes of a text, as an array of longs in order of position.

    The upper 31 bits are a hash, the lower 32 the position of its first word.
    Words are runs of anything but white space, in lower case. A text of fewer
    words than a gram has one hash; null texts and those without words have none.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")

    def hashes(w: Column) -> Column:
        # Missing words at the end of a short text don't change the hash.
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - gram_words, F.lit(0))),
            lambda i: F.shiftleft(
                F.shiftrightunsigned(F.xxhash64(*[F.get(w, i + j) for j in range(gram_words)]), POSITION_BITS + 1),
                POSITION_BITS,
            )
            + (F.lit(POSITIONS) - i),
        )

    def kept(h: Column) -> Column:
        # Later positions have smaller values, so ties go to the right.
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(h) - window_grams, F.lit(0))),
            lambda i: F.least(*[F.get(h, i + j) for j in range(window_grams)]),
        )

    found = F.transform(F.array_distinct(_with(_with(words, hashes), kept)), lambda v: v.bitwiseXOR(F.lit(POSITIONS)))
    return F.when(F.trim(F.regexp_replace(text, r"\s+", " ")) != "", found).otherwise(F.array().cast("array<long>"))


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; 1 for two empty ones."""

    def hashes(kept: Column) -> Column:
        return F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, POSITION_BITS)))

    def share(sets: Column) -> Column:
        common = F.size(F.array_intersect(sets["a"], sets["b"]))
        every = F.size(sets["a"]) + F.size(sets["b"]) - common
        return F.when(every == 0, F.lit(1.0)).otherwise(common / every)

    return _with(F.struct(hashes(one).alias("a"), hashes(other).alias("b")), share)


def fingerprint_text(kept: Column) -> Column:
    """Kept hashes as text: for each, eight hex digits of hash and eight of position."""
    return F.lower(F.array_join(F.transform(kept, lambda v: F.lpad(F.hex(v), 16, "0")), ""))


def following_ids(ids: DataFrame, store: Store) -> DataFrame:
    """(id, next_id) for a column of distinct ids in descending order; the last is followed by the first.

    Ids are sorted over range partitions. Only the first id of each partition is
    brought together, to find what follows the last of the one before.
    """
    ranged = store.write(
        ids.repartitionByRange(F.desc("id")).select("id", F.spark_partition_id().alias("part")), "ordered-ids"
    )
    heads = ranged.groupBy("part").agg(F.max("id").alias("head"))
    order = Window.orderBy("part")
    heads = heads.select(
        "part",
        F.coalesce(F.lead("head").over(order), F.first("head").over(order)).alias("next_head"),
    )
    inside = F.lead("id").over(Window.partitionBy("part").orderBy(F.desc("id")))
    return (
        ranged.withColumn("inside", inside)
        .join(F.broadcast(heads), "part")  # a row for each partition
        .select("id", F.coalesce("inside", "next_head").alias("next_id"))
    )


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, next_text) of every row; null texts are empty.

    The next document is that of the next smaller id, and the first one's after
    the last. Rows without an id have an empty next text. Where rows repeat an id, the smallest of their texts counts as next.
    """
    store = Store.for_run(docs.sparkSession, "winnowing")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    follows = following_ids(rows.select("id").where("id IS NOT NULL").distinct(), store)
    unnamed = rows.where("id IS NULL")
    rows = rows.repartition("id")  # both sides of the last join read this one exchange
    texts = rows.groupBy(F.col("id").alias("next_id")).agg(F.min("text").alias("next_text"))
    pairs = rows.join(follows, "id").join(texts, "next_id").select("id", "text", "next_text")
    return pairs.union(unnamed.select("id", "text", F.lit("").alias("next_text")))
