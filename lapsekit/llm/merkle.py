"""Merkle manifest of a dataset, and the proof of each row against it.

Each tree has the digests of its rows as leaves, and every ``FANOUT``
consecutive nodes become one node above. The trees' roots, in order of their
names, are the leaves of one more tree, whose root stands for the dataset.

The nodes of a level are dealt out in aligned blocks, so a block is a whole
subtree, built inside one task, and its root is a leaf of the next pass. The
trees are persistent: a row that was changed makes a new version that shares
every node but the ancestors of its leaf. Inside the block these are copied
there; the version then goes on through the upper levels along the path that
its block was given, the nodes on both sides of each of its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.common import ascii_lower, stored
from lapsekit.operators.positions import with_positions
from lapsekit.sources.tables import read_table

#: Nodes below one node, and levels that one block spans.
FANOUT, LEVELS = 8, 4


class Node(NamedTuple):
    """A node that never changes; versions of a tree share nodes."""

    digest: str
    children: tuple[Node, ...]


def combined(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(combined("".join(c.digest for c in children)), children)


def grown(leaves: list[str], height: int) -> Node:
    """The subtree over ``leaves``; a last run of fewer nodes, even one, gets a parent too."""
    nodes = [Node(x, ()) for x in leaves]
    for _ in range(height):
        nodes = [parent(tuple(nodes[k : k + FANOUT])) for k in range(0, len(nodes), FANOUT)]
    return nodes[0]


def version(node: Node, place: int, height: int, digest: str) -> Node:
    """The tree with another leaf at ``place``, made by copying the leaf's ancestors."""
    if not height:
        return Node(digest, ())
    k, rest = divmod(place, FANOUT ** (height - 1))
    changed = version(node.children[k], rest, height - 1, digest)
    return parent((*node.children[:k], changed, *node.children[k + 1 :]))


def sides(node: Node, place: int, height: int) -> list[tuple[str, str]]:
    """From the leaf up, the digests left and right of it and of each of its ancestors below ``node``."""
    out = []
    for level in range(height - 1, -1, -1):
        k, place = divmod(place, FANOUT**level)
        digests = [c.digest for c in node.children]
        out.append(("".join(digests[:k]), "".join(digests[k + 1 :])))
        node = node.children[k]
    return out[::-1]


SIDES = "array<struct<left string, right string>>"


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per aligned block of ``levels`` levels, with its ``members`` in order.

    ``height`` counts the levels above them: fewer than ``levels`` where the tree ends, and ``above`` the blocks of the tree.
    """
    rest = [c for c in nodes.columns if c not in ("tree", "size", "place")]
    members = F.sort_array(F.collect_list(F.struct("place", *rest))).alias("members")
    height = sum((F.col("size") > FANOUT**k).cast("int") for k in range(levels))
    width = FANOUT**levels
    return (
        nodes.groupBy("tree", "size", F.floor(F.col("place") / width).alias("block"))
        .agg(members)
        .select("tree", "block", height.alias("height"), F.ceil(F.col("size") / width).alias("above"), "members")
    )


def _roots(blocks: DataFrame) -> DataFrame:
    """The root of each block, as a node of the next pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights, members = batch.column("height").to_pylist(), batch.column("digests").to_pylist()
            roots = [grown(m, height).digest for m, height in zip(members, heights)]
            yield batch.select(["tree", "size", "place"]).append_column("digest", pa.array(roots, pa.string()))

    rows = blocks.select("tree", F.col("above").alias("size"), F.col("block").alias("place"), "height", F.col("members.digest").alias("digests"))
    return rows.mapInArrow(run, "tree string, size long, place long, digest string")


def _member_paths(blocks: DataFrame) -> DataFrame:
    """(tree, block, path) for each member of blocks whose own ``path`` is known; ``block`` is the member's place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.struct([("left", pa.string()), ("right", pa.string())])
        for batch in batches:
            for row in batch.to_pylist():
                node, above = grown(row["digests"], row["height"]), [(p["left"], p["right"]) for p in row["path"]]
                paths = [[{"left": a, "right": b} for a, b in sides(node, k, row["height"]) + above] for k in range(len(row["digests"]))]
                columns = [pa.array([row["tree"]] * len(paths)), pa.array(row["places"]), pa.array(paths, pa.list_(pair))]
                yield pa.record_batch(columns, ["tree", "block", "path"])

    rows = blocks.select("tree", "height", F.col("members.place").alias("places"), F.col("members.digest").alias("digests"), "path")
    return rows.mapInArrow(run, f"tree string, block long, path {SIDES}")


def _climb(blocks: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every pass from the leaves up, and the root (tree, digest) of each tree."""
    passes = [blocks]
    while True:
        roots = stored(_roots(passes[-1]), "block-roots")
        if (roots.agg(F.max("size")).first()[0] or 1) == 1:
            return passes, roots.select("tree", "digest")
        passes.append(_blocks(roots, levels))


def _descend(passes: list[DataFrame], paths: DataFrame) -> DataFrame:
    """(tree, block, path) of the leaf blocks, from the paths (tree, path) of the trees' roots."""
    paths = paths.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(passes[1:]):
        paths = _member_paths(blocks.join(paths, ["tree", "block"]))
    return paths


PROVEN = "id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each leaf of a block the digest of its proof, and the root that its present digest leads to."""
    for batch in batches:
        for row in batch.to_pylist():
            height, out = row["height"], []
            node = grown([m["digest"] for m in row["members"]], height)
            above = "".join(p["left"] + p["right"] for p in row["path"])
            folded = {}
            for k, m in enumerate(row["members"]):
                proof = "".join(a + b for a, b in sides(node, k, height)) + above
                same = m["now"] is None or m["now"] == m["digest"]
                top = node.digest if same else version(node, k, height, m["now"]).digest
                if top not in folded:
                    found = top
                    for p in row["path"]:
                        found = combined(p["left"] + found + p["right"])
                    folded[top] = found
                out.append((m["id"], m["digest"], row["subroot"], combined(proof), folded[top]))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*out), [pa.int64()] + [pa.string()] * 4)]
            yield pa.record_batch(columns, [field.split()[0] for field in PROVEN.split(", ")])


def prove_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Builds the manifest of rows (tree, id, digest, now) and checks each row against it.

    ``digest`` is the row's digest when the manifest was made, ``now`` the one
    found today, null if it is the same. Trees hold their rows by id and
    digest, null first; rows that repeat are leaves of their own. Returns for
    each row id, leaf (its first digest), subroot (of its tree), root,
    proof_sha256 (over all digests beside its path to the root), folded_root
    (the root that follows from its present digest and that path) and
    verified. A null tree comes first. An empty table gives no rows. Blocks of
    ``levels`` levels are built in one task.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))
    leaves = with_positions(
        rows.select(name.alias("tree"), F.col("id").cast("long").alias("id"), "digest", "now"), ["tree"], ["id", "digest"], "place", "size"
    )
    blocks = stored(_blocks(leaves, levels), "leaf-blocks")
    passes, subroots = _climb(blocks, levels)

    # The trees' names tell their order, and their roots are the leaves of the last tree.
    trees = with_positions(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["tree"], ["name"], "place", "size")
    upper, top = _climb(_blocks(trees, levels), levels)
    root = top.first()
    root = root.digest if root else None
    nothing = F.array().cast(SIDES)
    own = upper[0].join(_descend(upper, top.select("tree", nothing.alias("path"))), ["tree", "block"])
    of_trees = (
        _member_paths(own).withColumnRenamed("block", "place")
        .join(trees, ["tree", "place"])
        .select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"))
    )
    of_trees = stored(of_trees, "tree-paths")
    known = blocks.join(_descend(passes, of_trees.drop("subroot")), ["tree", "block"]).join(of_trees.drop("path"), "tree")
    proven = known.select("height", "members", "path", "subroot").mapInArrow(_prove, PROVEN)
    return proven.select(
        "id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values as text, each after its number of bytes; ``-`` stands for null."""
    parts = [v.cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in parts]
    return F.sha2(F.concat(*sized), 256)


def check_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents by language, checked after every third text was lower-cased."""
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = read_table(spark, folder, "documents").select(
        F.col("lang").alias("tree"),
        F.col("doc_id").alias("id"),
        row_digest(*columns, F.col("text")).alias("digest"),
        F.when(changed, row_digest(*columns, ascii_lower(F.col("text")))).alias("now"),
    )
    return prove_rows(rows).withColumnRenamed("id", "doc_id")
