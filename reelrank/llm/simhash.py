"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has one bit per position, set when more than half of
its word-shingle hashes have that bit. Two documents are linked when their
fingerprints differ in at most ``radius`` bits, and linked documents form
groups.

Links are searched without comparing all pairs. Two fingerprints within the
radius agree on all bits of at least one combination of blocks, so each
combination is a shard key, and each shard searches its own BK-trees (children
keyed by Hamming distance to the parent). A shard emits only the links that
join different groups, so a large group of copies costs one row per
fingerprint, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.store import Store

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Hashes summed at a time, which bounds memory for very long texts.
HASH_BLOCK = 1 << 16
#: Fingerprints expected in one shard before another block is added.
SHARD_TARGET = 64
#: A shard with more fingerprints than this is split into tiles.
SHARD_LIMIT = 50_000


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        starts, ends = [0], [len(joined)]
    else:
        after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        ends = (after[shingle_words - 1 :] - 1).tolist()
        starts = [0, *after[:-shingle_words].tolist()]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), HASH_BLOCK):
        spans = zip(starts[i : i + HASH_BLOCK], ends[i : i + HASH_BLOCK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    bits = np.packbits(counts * 2 > len(starts))
    return int(bits.view(">i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text, as a signed long.

    A to Z are lower-cased and words are runs of anything but ASCII white
    space. A text of fewer words than a shingle has one shingle; a null text or
    one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def shard_masks(fingerprints: int, radius: int) -> list[int]:
    """Bit masks of which two fingerprints within the radius share at least one.

    The 64 bits are cut into blocks, of which at most ``radius`` can differ;
    more blocks give finer shards. Masks are signed, as Spark's longs are.
    """
    blocks = radius + 1
    while fingerprints / 2 ** (64 * (blocks - radius) // blocks) > SHARD_TARGET and blocks < 2 * radius:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


class BKTree:
    """Unsigned integers by Hamming distance: each child hangs under its distance to its parent."""

    def __init__(self, value: int):
        self.root = (value, {})

    def add(self, value: int) -> None:
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Values within the radius; only edges that can lead to one are followed."""
        stack = [self.root]
        while stack:
            found, children = stack.pop()
            distance = (found ^ value).bit_count()
            if distance <= radius:
                yield found
            for edge, child in children.items():
                if distance - radius <= edge <= distance + radius:
                    stack.append(child)


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly the unsigned values connected by distances within the radius.

    One tree holds the values that matched nothing when they came; the others
    stand in trees of their group, which are searched only until the first
    match. So a dense group of near copies doesn't cost all its pairs.
    """
    links, parent = [], {}
    loners: BKTree | None = None
    groups: dict[int, list[BKTree]] = {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values:
        matches: dict[int, int] = {}
        for found in loners.near(value, radius) if loners else ():
            matches.setdefault(root(found), found)
        for group, trees in groups.items():
            if group not in matches:
                found = next((x for tree in trees for x in tree.near(value, radius)), None)
                if found is not None:
                    matches[group] = found
        parent[value] = value
        if not matches:
            if loners:
                loners.add(value)
            else:
                loners = BKTree(value)
            continue
        links += [(value, found) for found in matches.values()]
        home, *others = sorted(matches, key=lambda g: -len(groups.get(g, ())))
        parent[value] = home
        trees = groups.setdefault(home, [])
        if trees:
            trees[0].add(value)
        else:
            trees.append(BKTree(value))
        for other in others:
            parent[other] = home
            trees += groups.pop(other, [])
    return links


def _shard_links(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held = None, []

        def close() -> pd.DataFrame:
            links = np.array(spanning_links(held, radius), np.uint64).reshape(-1, 2).view(np.int64)
            return pd.DataFrame(links, columns=["a", "b"])

        for batch in batches:
            keys = batch[["mask", "key", "tile"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            values = batch["fingerprint"].to_numpy().astype(np.uint64)
            for lo, hi in zip([0, *cuts], [*cuts, len(batch)]):
                if hi == lo:
                    continue
                if shard != tuple(keys[lo]):
                    if len(held) > 1:
                        yield close()
                    shard, held = tuple(keys[lo]), []
                held += values[lo:hi].tolist()
        if len(held) > 1:
            yield close()

    return run


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of each other.

    ``fingerprints`` has one distinct long column, ``fingerprint``.
    """
    masks = shard_masks(fingerprints.count(), radius)
    bits = F.col("fingerprint")
    keyed = fingerprints.select(
        bits, F.posexplode(F.array(*[bits.bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key")
    )
    # A crowded shard is cut into parts, and every two parts meet in one tile.
    crowded = (
        keyed.groupBy("mask", "key")
        .count()
        .where(F.col("count") > SHARD_LIMIT)
        .withColumn("parts", F.ceil(F.col("count") / SHARD_LIMIT))
        .drop("count")
    )
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    tiled = (
        keyed.join(crowded, ["mask", "key"], "left")
        .select("mask", "key", "fingerprint", part.alias("part"), parts.alias("parts"), other.alias("other"))
        .select(
            "mask", "key", "fingerprint",
            (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("tile"),
        )
    )
    return (
        tiled.repartition("mask", "key", "tile")
        .sortWithinPartitions("mask", "key", "tile")
        .mapInPandas(_shard_links(radius), "a long, b long")
    )


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """(node, root) for every node of links (a, b); the root is the component's smallest node.

    Alternates two steps until nothing changes: hang each node's larger
    neighbours, then its smaller ones, under its smallest neighbour. Each round
    is written to ``store``, so a lost executor costs a re-read.
    """
    tree = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    tree = store.write(tree.distinct(), "links-0")
    before, rounds = None, 0
    while True:
        rounds += 1
        both = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        tree = both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        low = tree.groupBy("node").agg(F.min("root").alias("low"))
        tree = (
            tree.join(low, "node")
            .where("root <> low")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .unionByName(low.withColumnRenamed("low", "root"))
            .distinct()
        )
        tree = store.write(tree, f"links-{rounds}")
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return tree
        before = now


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Repeated rows give repeated results; an empty table gives none.
    Other columns are not read, so their names can't clash.
    """
    store = Store.for_run(docs.sparkSession, "simhash")
    rows = store.write(
        docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links = fingerprint_links(firsts.select("fingerprint"), radius)
    roots = connected_components(links, store).withColumnRenamed("node", "fingerprint")
    linked = roots.unionByName(roots.select(F.col("root").alias("fingerprint"), "root").distinct())
    members = firsts.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are the first of their group of near copies, with all their columns.

    First is the smallest id, null ids last, then the smallest hash of the text, so
    different texts that share an id or have none are told apart. Of rows that
    repeat both, one stays.
    """
    name = F.coalesce(F.lpad(F.col(id_col).cast("string"), 20, "0"), F.lit("~"))
    key = F.concat(name, F.lit(":"), F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    keyed = docs.withColumn("_key", key)
    groups = near_duplicate_groups(keyed, "_key", text_col, **options)
    first = groups.where("_key = component_id").select("_key").distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def fingerprint_hex(fingerprint: Column) -> Column:
    """A 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
