"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group form a binary tree in the order of
their ids, and the groups' roots form one more tree on top.  A digest covers the
hex digests of its one or two children.

No task sees a whole tree.  The nodes of a level are cut into superblocks, each
of which is reduced to its top node by one task; the tops are the next level, and
so on.  On the way back, each superblock is cogrouped with the few outer nodes
between its top and the root.  The same task then finishes the superblock's own
part of every proof, joins it with the outer part and folds a leaf up to the
root again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.tables import Scratch, ship_package
from spendcast.operators.ordering import with_position

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# A superblock spans this many levels and so has at most 2 ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 10
# The tree sizes are broadcast up to this many groups, and joined by group beyond it.
BROADCAST_GROUPS = 100_000

NODES = "tree string, position long, size long, node string"
PATHS = "tree string, position long, path array<string>, subroot string, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row's values, each written as its byte count, a colon and its text, or ``-`` for null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def reduce_block(nodes: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """The node ``levels`` above ``nodes``, and each node's siblings on the way.

    A sibling is its digest after ``L`` or ``R`` for its side; a node without one
    has an empty string.
    """
    paths = [[] for _ in nodes]
    for level in range(levels):
        for i, path in enumerate(paths):
            at = i >> level
            if at & 1:
                path.append("L" + nodes[at - 1])
            else:
                path.append("R" + nodes[at + 1] if at + 1 < len(nodes) else "")
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def fold(node: str, path: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for sibling in path:
        if sibling[:1] == "L":
            node = digest(sibling[1:] + node)
        else:
            node = digest(node + sibling[1:])
    return node


def _levels(size: int, span: int) -> int:
    """Levels that one superblock of a tree of ``size`` nodes is reduced by."""
    return min(span, (int(size) - 1).bit_length())


def _tops(nodes: DataFrame, span: int) -> DataFrame:
    """The top node of every superblock, as nodes of a tree that is so much smaller."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("position"), block["size"].iloc[0]
        top, _ = reduce_block(block["node"].tolist(), _levels(size, span))
        place = block["position"].iloc[0] >> span
        row = (block["tree"].iloc[0], place, ((size - 1) >> span) + 1, top)
        return pd.DataFrame([row], columns=["tree", "position", "size", "node"])

    return nodes.groupBy("tree", _block(span)).applyInPandas(reduce, NODES)


def _block(span: int) -> Column:
    return F.shiftright("position", span).alias("block")


def _exchange(
    nodes: DataFrame, outer: DataFrame, span: int, finish: Callable[[pd.DataFrame, list, str, str], pd.DataFrame], schema: str
) -> DataFrame:
    """Cogroup the superblocks of ``nodes`` with their outer nodes.

    ``finish(block, paths, subroot, root)`` gets a superblock in the order of its
    positions and the whole path of each of its nodes.
    """

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position").reset_index(drop=True)
        _, paths = reduce_block(block["node"].tolist(), _levels(block["size"].iloc[0], span))
        rest = list(above["path"].iloc[0])
        return finish(block, [path + rest for path in paths], above["subroot"].iloc[0], above["root"].iloc[0])

    blocks = nodes.groupBy("tree", _block(span))
    return blocks.cogroup(outer.groupBy("tree", F.col("position").alias("block"))).applyInPandas(join, schema)


def _outer_nodes(nodes: DataFrame, span: int, scratch: Scratch, step: int = 0, in_forest: bool = False) -> DataFrame:
    """The path of every node to the root of all trees: ``tree, position, path, subroot, root``."""
    nodes = scratch.store(nodes, f"level-{step}")
    most = nodes.agg(F.max("size")).first()[0] or 0
    if most > 1:
        above = _outer_nodes(_tops(nodes, span), span, scratch, step + 1, in_forest)

        def finish(block: pd.DataFrame, paths: list, subroot: str, root: str) -> pd.DataFrame:
            return block[["tree", "position"]].assign(path=paths, subroot=subroot, root=root)

        found = _exchange(nodes, above, span, finish, PATHS)
    elif in_forest:
        no_path, node = F.array().cast("array<string>"), F.col("node")
        found = nodes.select("tree", "position", no_path.alias("path"), node.alias("subroot"), node.alias("root"))
    else:
        # Every tree is down to its root; these roots are the leaves of the last tree.
        ranked = scratch.store(with_position(nodes.select("tree", "node"), ["tree"]), "roots")
        place = (F.col("position") - 1).alias("position")
        forest = ranked.select(F.lit("").alias("tree"), place, F.lit(ranked.count()).cast("long").alias("size"), "node")
        above = _outer_nodes(forest, span, scratch, step + 1, True)
        found = (
            ranked.withColumn("position", F.col("position") - 1)
            .join(above.select("position", "path", "root"), "position")
            .select("tree", F.lit(0).cast("long").alias("position"), "path", F.col("node").alias("subroot"), "root")
        )
    return scratch.store(found, f"paths-{step}")


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's position in its tree and the tree's size."""
    ranked = with_position(leaves, ["tree", "doc_id", "node"], "place")
    trees = ranked.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = trees.checkpoint()
    if trees.count() <= BROADCAST_GROUPS:
        trees = F.broadcast(trees)
    return ranked.join(trees, "tree").withColumn("position", F.col("place") - F.col("first")).drop("place", "first")


def manifest(
    docs: DataFrame, received: dict[str, Column] | None = None, group: str = "lang", span: int = BLOCK_LEVELS
) -> DataFrame:
    """Manifest of ``docs`` and the check of a received copy against it.

    Returns one row per row: ``doc_id, leaf, subroot, root``, ``proof_sha256``
    (digest of all siblings from the leaf up to the root), ``folded_root``
    (the root that the received row leads to with these siblings) and
    ``verified`` (whether it is the manifest's root).

    ``received`` has, for each column that may have changed since, an expression
    of its present value; without it every row verifies.  The leaf covers
    ``doc_id, source, lang, n_chars`` and ``text``; other columns are left out.
    Nulls have a digest of their own and form a group that comes first.  Rows
    that repeat an id are leaves of their own, in the order of their digests.  An
    empty table has no rows and no root.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "manifest")
    now = received or {}
    leaf = leaf_digest([F.col(c) for c in LEAF_COLUMNS])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    changed = F.lit(False)
    for name, value in now.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    # Only changed rows are hashed a second time.
    present = F.when(changed, leaf_digest([now.get(c, F.col(c)) for c in LEAF_COLUMNS]))
    leaves = docs.select("doc_id", tree.alias("tree"), leaf.alias("node"), present.alias("received"))
    leaves = scratch.store(_placed(leaves), "leaves")
    outer = _outer_nodes(_tops(leaves.select("tree", "position", "size", "node"), span), span, scratch)

    def finish(block: pd.DataFrame, paths: list, subroot: str, root: str) -> pd.DataFrame:
        present = block["received"].where(block["received"].notna(), block["node"])
        folded = [fold(node, path) for node, path in zip(present, paths)]
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"],
                "leaf": block["node"],
                "subroot": subroot,
                "root": root,
                "proof_sha256": [digest("".join(sibling[1:] for sibling in path)) for path in paths],
                "folded_root": folded,
                "verified": [node == root for node in folded],
            }
        )

    digests = ", ".join(f"{name} string" for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {digests}, verified boolean"
    return _exchange(leaves, outer, span, finish, schema)
