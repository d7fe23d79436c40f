"""How far conversations begin alike: a trie over their turns.

A node stands for all conversations that begin with the same turns. The trie
grows as burst tries do. A container holds what follows a shared beginning, as
digests of turns. Containers with more than 256 different sequences burst: the
beginning that all of them share becomes a head, a chain of nodes, and the next
turn deals the rest to new containers. The others are small enough to be sorted
and swept into nodes in memory, all containers of a task one after the other.
Sums over subtrees then rise from containers to heads, latest burst first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import RANGE, in_even_ranges
from eventide.session import stored

CONTAINER = 256
ID_BYTES = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string")
_SWEPT = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in _NODES.split(", ")] + [("head", pa.string())])


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (an array of ``id`` and ``size``) from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A turn's id is a 128-bit digest of role and text, its size the bytes of the
    text; a null role or text is empty. Turns are in ascending order, null
    first; rows with one turn number are all kept, ordered by role, first 32
    characters and digest. Rows without ``conv_id`` belong to no conversation
    and are left out. Other columns are ignored. One task holds the digests of
    a conversation, but no texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * ID_BYTES)
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("lead"), digest.alias("id"), F.octet_length(text).cast("long").alias("size"))
    rows = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size"))).alias("turns"))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each sequence's numbers, from parts of their text in order; a part may be in a later batch than the one before."""
    last, digest = None, None
    for batch in batches:
        done: list[tuple] = []
        for key, part in zip(batch["sequence"].to_pylist(), batch["part"].to_pylist()):
            if key != last:
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["sequence", "ends"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["sequence", "ends"])


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Each different sequence once: its ``path`` (ids one after the other), ``sizes``, number ``n`` of conversations,
    the smallest ``conv_id``, and ``ends``, the digest of all their numbers.

    Copies may be a large part of all conversations, so their numbers are sorted and joined in many tasks.
    """
    path = F.unhex(F.array_join("turns.id", ""))
    rows = sequences.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes"), F.sha2(path, 256).alias("sequence"))
    rows = stored(rows, "trie")
    distinct = rows.groupBy("sequence").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), F.first("sizes").alias("sizes"))
    ranged = in_even_ranges(rows.select("sequence", "conv_id"), ["sequence"], ["conv_id"])
    parts = ranged.groupBy("sequence", RANGE).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("part"))
    ends = parts.repartition("sequence").sortWithinPartitions("sequence", RANGE).select("sequence", "part")
    return distinct.join(ends.mapInArrow(_hash_ends, "sequence string, ends string"), "sequence").drop("sequence")


def _shared_turns(one: Column, two: Column) -> Column:
    """How many turns two paths have in common from the start, the first being the smaller."""
    turns = F.least(F.octet_length(one), F.octet_length(two)) / ID_BYTES
    same = F.transform(F.sequence(F.lit(1), F.greatest(turns.cast("int"), F.lit(1))),
                       lambda k: _turn_id(one, k) == _turn_id(two, k))
    differs = F.array_position(same, F.lit(False))
    return F.when(turns == 0, 0).when(differs == 0, turns).otherwise(differs - 1).cast("int")


def _turn_id(path: Column, number: Column) -> Column:
    return F.substring(path, (number - 1) * ID_BYTES + 1, F.lit(ID_BYTES))


def _burst(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Heads of the containers that are too large, the rows dealt to new containers, and the rows that stay."""
    found = rows.groupBy("container", "at", "head", "parent").agg(
        F.count(F.lit(1)).alias("sequences"), F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"),
        F.min("path").alias("low"), F.max("path").alias("high"), F.min_by(F.struct("sizes", "ends"), "path").alias("first"))
    bottom = _shared_turns(F.col("low"), F.col("high"))
    heads = found.where(F.col("sequences") > CONTAINER).withColumn("bottom", bottom).select(
        "container", "at", "head", "parent", "n", "conv_id", "bottom",
        F.slice("first.sizes", 1, F.col("bottom")).alias("sizes"),
        F.when(F.octet_length("low") == F.col("bottom") * ID_BYTES, F.col("first.ends")).otherwise(NO_ENDS).alias("ends"))
    heads = stored(heads, "trie")
    above = heads.select("container", "bottom", F.col("conv_id").alias("above"))
    joined = rows.join(above, "container", "left")
    start = F.substring(F.col("path"), F.lit(1), (F.col("bottom") + 1) * ID_BYTES)
    dealt = joined.where(F.octet_length("path") > F.col("bottom") * ID_BYTES).select(
        "n", "conv_id", "path", "sizes", "ends", F.sha2(start, 256).alias("container"), (F.col("bottom") + 1).alias("at"),
        F.col("container").alias("head"), F.col("above").alias("parent"))
    return heads, dealt, joined.where("bottom is null").drop("bottom", "above")


def _sweep_container(rows: list[dict]) -> list[tuple]:
    """Nodes of one container from its rows in order of their paths."""
    at, top_parent, head = (rows[0][c] for c in ("at", "parent", "head"))
    nodes: list[list] = []  # parent's index, depth, size, n, conv_id, ends, children, leaves, saved
    way: list[int] = []  # indices of the nodes from the container's top to the last row's end
    before = None
    for row in rows:
        path, sizes = row["path"], row["sizes"]
        shared = at * ID_BYTES
        if before is not None:
            while shared < len(before) and before[shared : shared + ID_BYTES] == path[shared : shared + ID_BYTES]:
                shared += ID_BYTES
            del way[shared // ID_BYTES - at + 1 :]
        for depth in range(at + len(way), len(sizes) + 1):
            nodes.append([way[-1] if way else -1, depth, sizes[depth - 1] if depth else 0, 0, row["conv_id"], NO_ENDS, 0, 0, 0])
            way.append(len(nodes) - 1)
        nodes[way[-1]][3] = row["n"]
        nodes[way[-1]][4] = min(nodes[way[-1]][4], row["conv_id"])
        nodes[way[-1]][5] = row["ends"]
        before = path
    # Every node comes after its parent.
    for node in reversed(nodes):
        node[7] = node[7] or 1
        node[8] += (node[3] - 1) * node[2]
        if node[0] >= 0:
            parent = nodes[node[0]]
            parent[3] += node[3]
            parent[4] = min(parent[4], node[4])
            parent[6] += 1
            parent[7] += node[7]
            parent[8] += node[8]
    return [(conv, depth, top_parent if parent < 0 else nodes[parent][4], n, children, leaves, saved, ends, head if parent < 0 else None)
            for parent, depth, _, n, conv, ends, children, leaves, saved in nodes]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    found: list[tuple] = []
    for _, container in groupby(rows, itemgetter("container")):
        found += _sweep_container(list(container))
        if len(found) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _SWEPT.types)], schema=_SWEPT)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _SWEPT.types)], schema=_SWEPT)


def _chain(heads: DataFrame, below: DataFrame) -> DataFrame:
    """Nodes of the heads, given the top nodes ``below`` them."""
    sums = below.groupBy(F.col("head").alias("container")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    rows = heads.join(sums, "container").select("*", F.explode(F.sequence("at", "bottom")).alias("depth"))
    last, top = F.col("depth") == F.col("bottom"), F.col("depth") == F.col("at")
    own = F.slice("sizes", F.greatest("depth", F.lit(1)), F.col("bottom") - F.greatest("depth", F.lit(1)) + 1)
    bytes_below = F.aggregate(own, F.lit(0).cast("long"), lambda total, size: total + size)
    return rows.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.when(top, F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(last, F.col("children")).otherwise(1).cast("long").alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("saved") + (F.col("n") - 1) * bytes_below).alias("saved_tokens"),
        F.when(last, F.col("ends")).otherwise(NO_ENDS).alias("ends_sha256"), F.when(top, F.col("head")).alias("head"))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """All nodes of the trie over ``conv_id`` and ``turns`` (see ``turn_sequences``); ``conv_id`` must be unique.

    Per node: ``conv_id``, the smallest of its conversations; ``depth``, the
    number of shared turns; ``parent_conv_id`` (null for the root); ``n_convs``;
    ``n_children``; ``n_leaves``, the childless nodes of its subtree;
    ``saved_tokens``, the bytes of text that storing each shared turn of the
    subtree once would save; ``ends_sha256``, a digest of the conversations that
    end here (their numbers in order, joined by commas). Conversations without
    turns end at the root. An empty table has no nodes.
    """
    rows = distinct_sequences(sequences).select(
        "*", F.lit("").alias("container"), F.lit(0).alias("at"), F.lit(None).cast("string").alias("head"), F.lit(None).cast("long").alias("parent"))
    bursts, settled = [], []
    while True:
        heads, dealt, stay = _burst(stored(rows, "trie"))
        settled.append(stay)
        if heads.isEmpty():
            break
        bursts.append(heads)
        rows = dealt
    small = reduce(DataFrame.unionByName, settled)
    swept = small.repartition("container").sortWithinPartitions("container", "path").mapInArrow(_sweep, f"{_NODES}, head string")
    levels = [stored(swept, "trie")]
    for heads in reversed(bursts):
        levels.append(stored(_chain(heads, reduce(DataFrame.unionByName, levels)), "trie"))
    return reduce(DataFrame.unionByName, levels).drop("head")
