"""A manifest of a table: one digest that vouches for all rows, and a proof for each row.

Rows are leaves of a hash tree per group, and the groups' roots are leaves of
one more tree. Up to 16 neighbours share a parent, and a parent is the SHA-256
of its children's digests, written as hexadecimal text one after the other.

Trees are stored in blocks: aligned subtrees with up to 4096 leaves. A block is
one value that holds its nodes in van Emde Boas order: the upper half of its
levels first, then every subtree below it, each laid out in the same way. So a
node and its relatives lie close together, whatever is read at once. The roots
of blocks are the leaves of the next tier of blocks, until one block holds all.
No task needs more than one block and its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.scan import global_row_number
from eventide.session import stored

FANOUT = 16
LEVELS = 4
BLOCK = FANOUT ** (LEVELS - 1)
DIGEST = "S64"

PROOF = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))
_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_BLOCKS = "tree long, block long, size long, top string, nodes binary"
_PATHS = f"tree long, place long, above {PROOF.simpleString()}"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in order: ``-`` for null, else UTF-8 byte count, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where a complete subtree keeps its nodes: one array per level, from its root down."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    starts = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(FANOUT ** len(upper))
    return upper + [(starts[:, None] + level).ravel() for level in lower]


def levels_of(size: int) -> int:
    """Levels of a block in a tier of ``size`` nodes; a tier of several blocks fills all levels."""
    return next((k for k in range(1, LEVELS) if FANOUT ** (k - 1) >= size), LEVELS)


def _widths(leaves: int, levels: int) -> list[int]:
    """Nodes per level, from the root down."""
    return [-(-leaves // FANOUT ** k) for k in reversed(range(levels))]


def fill_block(leaves: list[str], levels: int) -> np.ndarray:
    """All nodes of a block, in the order of ``addresses``."""
    where, widths = addresses(levels), _widths(len(leaves), levels)
    nodes = np.zeros(sum(map(len, where)), dtype=DIGEST)
    nodes[where[-1][: len(leaves)]] = leaves
    for level in range(levels - 1, 0, -1):
        row = nodes[where[level][: widths[level]]]
        for parent, first in zip(where[level - 1], range(0, widths[level], FANOUT)):
            nodes[parent] = hashlib.sha256(row[first : first + FANOUT].tobytes()).hexdigest()
    return nodes


def block_proofs(nodes: np.ndarray, leaves: int, levels: int) -> list[list[dict]]:
    """For every leaf, its siblings to the left and right, then those of its parent, up to the block's root."""
    where, widths = addresses(levels), _widths(leaves, levels)
    proofs: list[list[dict]] = [[]]
    for level in range(1, levels):
        below = []
        for parent, upper in enumerate(proofs):
            run = where[level][parent * FANOUT : min((parent + 1) * FANOUT, widths[level])]
            text = nodes[run].tobytes().decode()
            below += [[{"left": text[: 64 * k], "right": text[64 * k + 64 :]}, *upper] for k in range(len(run))]
        proofs = below
    return proofs


def _fill(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    tree, block, size = (table[c][0].as_py() for c in ("tree", "block", "size"))
    nodes = fill_block(table["digest"].to_pylist(), levels_of(size))
    return pa.table({"tree": [tree], "block": [block], "size": [size], "top": [nodes[0].decode()], "nodes": [nodes.tobytes()]})


def _proofs(size: int, block: int, nodes: bytes, above: list[dict]) -> list[list[dict]]:
    leaves = min(size - block * BLOCK, BLOCK)
    return [[*steps, *above] for steps in block_proofs(np.frombuffer(nodes, dtype=DIGEST), leaves, levels_of(size))]


def _leaf_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            tree, block, size, nodes, above = (c[row].as_py() for c in batch.columns)
            proofs = _proofs(size, block, nodes, above)
            places = pa.array(range(block * BLOCK, block * BLOCK + len(proofs)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * len(proofs), pa.int64()), places, pa.array(proofs, _STEPS)], ["tree", "place", "above"])


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """Tiers of blocks, lowest first, for ``tree``, ``place`` (from 0, without gaps), ``digest`` and ``size`` (leaves of the tree)."""
    tiers = []
    while True:
        placed = leaves.withColumn("block", F.floor(F.col("place") / BLOCK))
        tiers.append(stored(placed.groupBy("tree", "block").applyInArrow(_fill, _BLOCKS), "manifest"))
        several = tiers[-1].where(F.col("size") > BLOCK)
        if several.isEmpty():
            return tiers
        leaves = several.select("tree", F.col("block").alias("place"), F.col("top").alias("digest"), F.ceil(F.col("size") / BLOCK).alias("size"))


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root``."""
    tops = [t.where(F.col("size") <= BLOCK).select("tree", F.col("top").alias("root")) for t in tiers]
    return reduce(DataFrame.unionByName, tops)


def blocks_with_paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with the siblings ``above`` their root, given those above each ``tree``'s root."""
    lower = None
    for blocks in reversed(tiers):
        paths = above.join(blocks.where(F.col("size") <= BLOCK).select("tree", "block"), "tree")
        if lower is not None:
            paths = paths.unionByName(lower.withColumnRenamed("place", "block"))
        found = blocks.join(paths, ["tree", "block"]).select("tree", "block", "size", "nodes", "above")
        lower = found.mapInArrow(_leaf_proofs, _PATHS)
    return found


def with_proofs(rows: DataFrame, group_col: str, id_col: str, digest_col: str) -> DataFrame:
    """The rows with ``subroot`` (their group's root), ``root`` and ``proof``, from digests of 64 hexadecimal digits.

    Groups stand in ascending order and rows by ascending id, nulls first. Rows
    with one id stand by digest, and repeated rows side by side, each with its
    own proof. A null group is a group; a null digest is an error. All columns
    are kept, but those of the three names are replaced. An empty table gives
    no rows. The rows are shuffled, so leave out long columns that only the digest needs.
    """
    held = rows.select(F.struct("*").alias("row"), F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                       F.col(digest_col).alias("digest"), F.monotonically_increasing_id().alias("tie"))
    order = [F.col(c) for c in ("group", "id", "digest", "tie")]
    numbered = global_row_number(stored(held, "manifest"), order, "number").drop("id", "tie")
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = global_row_number(groups, [F.col("group")], "tree").withColumnRenamed("group", "held")
    groups = stored(groups.withColumn("tree", F.col("tree") - 1), "manifest")
    leaves = numbered.join(groups, F.col("group").eqNullSafe(F.col("held"))).withColumn("place", F.col("number") - F.col("first"))

    tiers = build_trees(leaves.select("tree", "place", "digest", "size"))
    roots = stored(tree_roots(tiers), "manifest")
    size = roots.count()
    tops = build_trees(roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest"),
                                    F.lit(size).alias("size")))
    root = tree_roots(tops)
    start = root.select("tree", F.array().cast(PROOF).alias("above"))
    above = blocks_with_paths(tops, start).mapInArrow(_leaf_proofs, _PATHS)
    above = stored(above.select(F.col("place").alias("tree"), "above"), "manifest")
    blocks = blocks_with_paths(tiers, above).join(roots.withColumnRenamed("root", "subroot"), "tree")
    blocks = blocks.withColumn("root", F.lit(root.select("root").first()[0] if size else None).cast("string"))

    added = [("subroot", T.StringType()), ("root", T.StringType()), ("proof", PROOF)]
    schema = T.StructType([leaves.schema["row"], *(T.StructField(*field) for field in added)])

    def prove(left: pa.Table, right: pa.Table) -> pa.Table:
        block = right.to_pylist()[0]
        proofs = _proofs(block["size"], block["block"], block["nodes"], block["above"])
        first = block["block"] * BLOCK
        return pa.table({
            "row": left["row"], "subroot": pa.array([block["subroot"]] * len(left)), "root": pa.array([block["root"]] * len(left)),
            "proof": pa.array([proofs[p - first] for p in left["place"].to_pylist()], _STEPS),
        })

    key = ["tree", "block"]
    rows_of_blocks = leaves.select("tree", F.floor(F.col("place") / BLOCK).alias("block"), "place", "row").groupBy(*key)
    proven = rows_of_blocks.cogroup(blocks.groupBy(*key)).applyInArrow(prove, schema)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return proven.select(*kept, "subroot", "root", "proof")


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof; it equals ``root`` only if the row is unchanged."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the row's siblings up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
