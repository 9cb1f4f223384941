"""Merkle manifest of a dataset: one root digest, and for each row the proof that it belongs to it.

Rows form one tree for each group (such as a language), and the groups' roots
form the tree above them.  A tree is cut into aligned blocks of 1,024 nodes.  A
task builds a block as a persistent tree: putting a row's present digest in
place copies only the row's ancestors and shares every other node, so each row
gets a version of its own.  The blocks' roots are the nodes of the next round,
and the versions go on along the path that it finds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored

_LEVELS = 10  # of a block, which has 2 ** _LEVELS nodes
_RANGE_BITS = 33  # monotonically_increasing_id() numbers rows below these bits, partitions above
_PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Node(NamedTuple):
    digest: str
    left: Node | None = None
    right: Node | None = None


def _above(left: Node, right: Node | None = None) -> Node:
    return Node(sha256((left.digest + (right.digest if right else "")).encode()).hexdigest(), left, right)


def build(digests: Sequence[str], height: int) -> Node:
    """The tree over ``digests`` after ``height`` levels of pairs; a last one without a partner goes up alone."""
    nodes = [Node(d) for d in digests]
    for _ in range(height):
        nodes = [_above(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def with_leaf(tree: Node, height: int, at: int, digest: str) -> Node:
    """A version of ``tree`` with another leaf: new ancestors, all other nodes shared."""
    if not height:
        return Node(digest)
    if at >> (height - 1) & 1:
        return _above(tree.left, with_leaf(tree.right, height - 1, at, digest))
    return _above(with_leaf(tree.left, height - 1, at, digest), tree.right)


def siblings(tree: Node, height: int, at: int) -> list[dict[str, str]]:
    """What stands before and after each node on the way from a leaf to the top."""
    path = []
    for level in reversed(range(height)):
        if at >> level & 1:
            path.append({"before": tree.left.digest, "after": ""})
            tree = tree.right
        else:
            path.append({"before": "", "after": tree.right.digest if tree.right else ""})
            tree = tree.left
    return path[::-1]


def fold(digest: str, path: Sequence[dict[str, str]]) -> str:
    """The top that a digest leads to along a path."""
    for step in path:
        digest = sha256((step["before"] + digest + step["after"]).encode()).hexdigest()
    return digest


def _versions(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each node of each block, with its way to the root."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].as_py() for name in ("height", "nodes", "path", "subroot", "root")}
            height, tree, rows = block["height"], build([n["digest"] for n in block["nodes"]], block["height"]), []
            for at, node in enumerate(block["nodes"]):
                version = with_leaf(tree, height, at, node["present"] or node["digest"])
                rows.append(
                    node
                    | {"subroot": block["subroot"], "root": block["root"]}
                    | {"path": siblings(tree, height, at) + block["path"], "folded_root": fold(version.digest, block["path"])}
                )
            columns = [batch.column("tree").take(pa.array([row] * len(rows)))]
            columns += [pa.array([r[f.name] for r in rows], f.type) for f in list(schema)[1:]]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``at``, each node's place in its ``tree`` by ``order`` (nulls first), and ``size``, the tree's number of nodes."""
    ordering = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    # Stored before, since ranges are chosen from a first pass, and after, since places must not change any more.
    ranges = stored(nodes, "leaves").repartitionByRange(*ordering).sortWithinPartitions(*ordering)
    ranges = stored(ranges.withColumn("_row", F.monotonically_increasing_id()), "sorted-leaves")
    ranges = ranges.withColumn("_range", F.shiftright("_row", _RANGE_BITS))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each tree in each range.
    parts = ranges.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    parts = parts.select(
        F.col("tree").alias("_tree"), F.col("_range").alias("_part"), F.sum("_n").over(tree).alias("size"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_part"))
    return ranges.join(parts, same).withColumn("at", F.col("_row") + F.col("_shift")).select(*nodes.columns, "at", "size")


def _blocks(nodes: DataFrame, order: str = "at") -> DataFrame:
    """``(tree, block, height, blocks, nodes)`` for each aligned block of placed nodes."""
    size = F.col("size")
    halvings = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)  # until one node is left
    inside = F.struct("at", *[c for c in nodes.columns if c not in ("tree", "at", "size")])
    grouped = nodes.groupBy("tree", F.shiftright("at", _LEVELS).alias("block"), "size").agg(F.sort_array(F.collect_list(inside)).alias("nodes"))
    return stored(
        grouped.select(
            "tree", "block", F.least(halvings, F.lit(_LEVELS)).alias("height"),
            F.shiftright(size + (2**_LEVELS - 1), _LEVELS).alias("blocks"), "nodes",
        ),
        "blocks",
    )


def _tops(blocks: DataFrame) -> DataFrame:
    """The blocks' roots as the nodes of the next round."""

    @F.arrow_udf("string")
    def top(nodes: pa.Array, heights: pa.Array) -> pa.Array:
        return pa.array([build(d.as_py(), h.as_py()).digest for d, h in zip(nodes, heights)], pa.string())

    return blocks.select(
        "tree", F.col("block").alias("at"), F.col("blocks").alias("size"), top("nodes.digest", "height").alias("digest"),
        F.lit(None).cast("string").alias("present"),
    )


def _joined(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Nodes of the blocks with the way to the root that their blocks have."""
    above = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "path", "subroot", "root")
    ready = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_at")))
    ready = ready.select("tree", "height", "nodes", "path", "subroot", "root")
    inside = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema["nodes"].dataType.elementType.fields)
    kind = f"tree {blocks.schema['tree'].dataType.simpleString()}, {inside}, subroot string, root string, path {_PATH}, folded_root string"
    # An empty frame of the result's form gives the types in Arrow's terms.
    schema = blocks.sparkSession.createDataFrame([], kind).toArrow().schema
    return ready.mapInArrow(lambda batches: _versions(batches, schema), kind)


def _climb(nodes: DataFrame) -> DataFrame:
    """``(tree, at, digest, path, subroot, root)`` for placed nodes; ``root`` is that of the node's own tree."""
    nodes = stored(nodes, "nodes")
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.select("tree", "at", "digest", F.array().cast(_PATH).alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    blocks = _blocks(nodes)
    return _joined(blocks, _climb(_tops(blocks))).select("tree", "at", "digest", "path", "subroot", "root")


def verify_rows(rows: DataFrame, id_column: str, group_column: str, digest: Column, present: Column | None = None) -> DataFrame:
    """``(id, digest, subroot, root, proof, folded_root)`` for each row, under the names ``id`` and so on.

    ``digest`` is what the manifest records for a row (see ``row_digest``);
    ``present`` is the digest of the row as it is now, null if it wasn't read
    again.  ``proof`` lists the digests before and after each node on the way to
    ``root``.  ``folded_root`` is the root that the row's present digest leads
    to: it differs from ``root`` exactly if the row was changed.

    Rows ascend by id in their group, null first; rows with equal ids by digest.
    A null group is a group of its own and comes first.  No rows give no rows.
    """
    leaves = rows.select(
        F.col(group_column).alias("tree"), F.col(id_column).alias("id"), digest.alias("digest"),
        (F.lit(None) if present is None else present).cast("string").alias("present"),
    )
    blocks = _blocks(_placed(leaves, ["id", "digest"]))
    within = stored(_climb(_tops(blocks)), "block-paths")

    trees = within.where("at = 0").select(F.lit(0).alias("tree"), F.struct(F.col("tree").alias("name")).alias("group"), F.col("root").alias("digest"))
    trees = _placed(trees.withColumn("present", F.lit(None).cast("string")), ["group"])
    trees = stored(trees, "groups")
    top = _climb(trees.drop("group")).select("at", F.col("path").alias("path_above"), F.col("root").alias("top"))
    top = trees.select("at", "group").join(top, "at")
    above = within.join(top, within["tree"].eqNullSafe(F.col("group.name"))).select(
        within["tree"], within["at"], F.concat("path", "path_above").alias("path"), within["root"].alias("subroot"), F.col("top").alias("root")
    )
    return _joined(blocks, above).select("id", "digest", "subroot", "root", F.col("path").alias("proof"), "folded_root")
