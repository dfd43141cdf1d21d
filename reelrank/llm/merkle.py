"""A Merkle tree over a dataset, to prove that a row is the one that was published.

Each group of rows has a binary tree of SHA-256 digests, and a top tree joins the
groups' roots. The built tree is stored as node rows that link to their parents.
To keep a climb short, a stored node's parent is the node ``HOP_LEVELS`` levels
up, and the row holds the siblings met on that way.

Checking rows is a recursive query over the node rows: it starts at every leaf,
folds the presented digest with the siblings of each hop and ends at the root. A
row is unchanged if it arrives at the published root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.ordering import with_places
from reelrank.store import Store

#: Tree levels between a stored node and its parent; 2**12 nodes are one task's group.
HOP_LEVELS = 12


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 in lower-case hex of all values: ``-`` for null, else their UTF-8 length, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def parent_digest(children: list[bytes]) -> bytes:
    return sha256("".join(c.hex() for c in children).encode()).digest()


def climb_block(digests: list[bytes], levels: int) -> tuple[list[list[bytes]], bytes]:
    """Each node's siblings on its way up ``levels`` levels (empty where it has none), and the digest at the top."""
    paths: list[list[bytes]] = [[] for _ in digests]
    for level in range(levels):
        for place, path in enumerate(paths):
            sibling = (place >> level) ^ 1
            path.append(digests[sibling] if sibling < len(digests) else b"")
        digests = [parent_digest(digests[k : k + 2]) for k in range(0, len(digests), 2)]
    return paths, digests[0]


@dataclass
class Manifest:
    """The stored tree: leaf rows, rows of inner nodes, the groups' roots and the root of all."""

    leaves: DataFrame
    nodes: DataFrame
    group_roots: DataFrame
    root: str | None


def _link_blocks(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes with their path through their block, its top digest and the parent's key."""
    block = F.shiftright("place", HOP_LEVELS)
    last = F.col("group_size") <= 1 << HOP_LEVELS
    above = F.when(last, F.lit("/root")).otherwise(F.concat(F.lit(f"/{level + 1}/"), block.cast("string")))
    parent = F.concat("tree", above)
    rows = nodes.withColumns({"parent": parent, "block": block})
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def link(part: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        size = part["group_size"][0].as_py()
        levels = HOP_LEVELS if size > 1 << HOP_LEVELS else (size - 1).bit_length()
        paths, top = climb_block(part["digest"].to_pylist(), levels)
        return part.append_column("path", pa.array(paths, pa.list_(pa.binary()))).append_column(
            "top", pa.array([top] * len(part), pa.binary())
        )

    return rows.groupBy("tree", "block").applyInArrow(link, f"{fields}, path array<binary>, top binary")


def _build_trees(leaves: DataFrame, store: Store, name: str) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Node rows of the lowest level and of all others, and each tree's root.

    ``leaves`` has ``tree``, ``place``, ``group_size``, ``digest`` and any others.
    """
    levels, roots = [], []
    largest = leaves.agg(F.max("group_size")).first()[0] or 0
    nodes = leaves
    while True:
        linked = store.write(_link_blocks(nodes, len(levels)), f"{name}-{len(levels)}")
        levels.append(linked)
        tops = linked.where(f"place % {1 << HOP_LEVELS} = 0")
        roots.append(tops.where(f"group_size <= {1 << HOP_LEVELS}").select("tree", F.col("top").alias("digest")))
        if largest <= 1 << HOP_LEVELS:
            break
        largest = -(-largest >> HOP_LEVELS)
        nodes = tops.where(f"group_size > {1 << HOP_LEVELS}").select(
            "tree",
            F.concat("tree", F.lit(f"/{len(levels)}/"), F.col("block").cast("string")).alias("node"),
            F.col("block").alias("place"),
            F.ceil(F.col("group_size") / (1 << HOP_LEVELS)).alias("group_size"),
            F.col("top").alias("digest"),
        )
    return levels[0], levels[1:], reduce(DataFrame.union, roots)


def build_manifest(
    docs: DataFrame, id_col: str, group_col: str, digest: Column, presented: Column, store: Store
) -> Manifest:
    """The tree over the hex ``digest`` of every row, in order of id within each group.

    Groups go in order of their names, the null group first. Null and repeated ids
    are leaves like any other; equal ids go by digest. ``presented`` is the digest
    that ``climb`` checks. Without rows the root is None.
    """
    leaves = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("tree"),
        F.unhex(digest).alias("digest"),
        F.unhex(presented).alias("presented"),
    )
    leaves = store.write(leaves.withColumn("row", F.monotonically_increasing_id()), "digests")
    placed = with_places(leaves, "tree", ["id", "digest", "row"], store, "leaves")
    lowest, upper, roots = _build_trees(placed, store, "level")

    # The groups' roots are the leaves of the top tree.
    roots = roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    roots = with_places(roots, "tree", ["of"], store, "group-roots")
    roots = roots.withColumn("node", F.concat("of", F.lit("/root")))
    top_lowest, top_upper, top_root = _build_trees(roots, store, "top")
    nodes = [level.select("node", "place", "path", "parent") for level in (*upper, top_lowest, *top_upper)]
    found = top_root.first()
    return Manifest(
        leaves=lowest,
        nodes=store.write(reduce(DataFrame.union, nodes), "nodes"),
        group_roots=roots.select(F.col("of").alias("tree"), F.col("digest").alias("group_root")),
        root=found and found["digest"].hex(),
    )


#: A digest after a hop: its siblings are joined to it from below, on the left where the place's lowest bit is 1.
FOLD_SQL = """aggregate({path}, named_struct('digest', {digest}, 'place', {place}), (at, sibling) -> named_struct(
    'digest', unhex(sha2(if(at.place % 2 = 1, concat(lower(hex(sibling)), lower(hex(at.digest))),
                                             concat(lower(hex(at.digest)), lower(hex(sibling)))), 256)),
    'place', shiftright(at.place, 1)), at -> at.digest)"""
SIBLINGS_SQL = "aggregate({path}, x'', (all, sibling) -> concat(all, sibling))"

#: The way of every leaf to the root, whose parent has no tree.
CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT id, tree, digest, {FOLD_SQL.format(path="path", digest="presented", place="place")} AS folded,
    {SIBLINGS_SQL.format(path="path")} AS siblings, parent
  FROM {{leaves}}
  UNION ALL
  SELECT c.id, c.tree, c.digest, {FOLD_SQL.format(path="n.path", digest="c.folded", place="n.place")},
    concat(c.siblings, {SIBLINGS_SQL.format(path="n.path")}), n.parent
  FROM climb AS c JOIN {{nodes}} AS n ON c.parent = n.node)
SELECT id, tree, digest, folded, siblings FROM climb WHERE parent = '/root'
"""
RECURSION_ROWS = "spark.sql.cteRecursionRowLimit"


def climb(manifest: Manifest, store: Store) -> DataFrame:
    """Where each leaf's presented digest leads: ``folded``, equal to the root if the row is unchanged.

    One row per leaf with ``id``, ``tree``, ``digest``, ``folded`` and ``siblings``
    (their digests in a row, from the leaf up), all binary.
    """
    spark = store.spark
    limit = spark.conf.get(RECURSION_ROWS)
    spark.conf.set(RECURSION_ROWS, "-1")  # every leaf takes part in every hop
    try:
        return store.write(spark.sql(CLIMB_SQL, leaves=manifest.leaves, nodes=manifest.nodes), "climbs")
    finally:
        spark.conf.set(RECURSION_ROWS, limit)
