"""Roots, proofs and the order in which a subtree keeps its nodes."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.manifest import addresses, fold_proof, proof_digest, row_digest, with_proofs


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """Root, and for each leaf the digests beside its path, from the leaf up."""
    beside, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, gathered = [], []
        for first in range(0, len(nodes), 16):
            run = nodes[first : first + 16]
            for k in range(len(run)):
                for m in members[first + k]:
                    beside[m] += run[:k] + run[k + 1 :]
            parents.append(sha(*run))
            gathered.append(sum(members[first : first + 16], []))
        nodes, members = parents, gathered
    return nodes[0], beside


def test_addresses_keep_subtrees_together():
    where = addresses(4)
    assert sorted(np.concatenate(where)) == list(range(1 + 16 + 256 + 4096))
    assert where[0][0] == 0 and list(where[1]) == list(range(1, 17))
    # Each node of the third level is stored next to its 16 children.
    assert all(list(where[3][16 * k : 16 * k + 16]) == list(range(at + 1, at + 17)) for k, at in enumerate(where[2]))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, None: 1}, {"big": 4_100, "small": 3}, {f"s{k:02}": 2 for k in range(18)}])
def test_roots_and_proofs_as_in_a_plain_tree(spark, sizes):
    rows = [(source, k, sha(str(source), str(k))) for source, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "root string, id long, digest string").withColumnRenamed("root", "tree")
    got = with_proofs(df.repartition(3), "tree", "id", "digest").withColumn("again", fold_proof(F.col("digest"), F.col("proof")))
    got = {(r.tree, r.id): (r.subroot, r.root, r.again, r.beside) for r in got.withColumn("beside", proof_digest(F.col("proof"))).collect()}
    by_source = defaultdict(list)
    for source, _, digest in rows:
        by_source[source].append(digest)
    order = sorted(by_source, key=lambda s: (s is not None, s or ""))
    trees = {s: plain_tree(by_source[s]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    assert got == {(s, k): (trees[s][0], root, root, sha(*beside, *upper))
                   for s, upper in zip(order, above) for k, beside in enumerate(trees[s][1])}


def test_odd_rows(spark):
    schema = "id long, source string, proof string, row string"
    assert with_proofs(spark.createDataFrame([], schema), "source", "id", "row").collect() == []
    d0, d1, d2 = sha("0"), sha("1"), sha("2")
    rows = spark.createDataFrame([(1, None, "x", d1)] * 3 + [(None, None, None, d0), (None, "", "y", d2)], schema)
    got = with_proofs(rows, "source", "id", "row")
    assert got.columns == ["id", "source", "row", "subroot", "root", "proof"]
    found = got.withColumn("again", fold_proof(F.col("row"), F.col("proof"))).collect()
    root = sha(sha(d0, d1, d1, d1), d2)
    assert len(found) == 5 and {(r.root, r.again) for r in found} == {(root, root)}


def test_digest_tells_null_from_text_and_counts_bytes(spark):
    df = spark.createDataFrame([(7, "é"), (None, "-"), (None, None)], "n long, t string")
    got = [r[0] for r in df.select(row_digest(F.col("n"), F.col("t"))).collect()]
    assert got == [sha("1:72:é"), sha("-1:-"), sha("--")]
    changed = with_proofs(spark.createDataFrame([(1, sha("a")), (2, sha("b"))], "id long, d string"), "id", "id", "d")
    assert not any(r[0] for r in changed.select(fold_proof(F.lit("forged"), F.col("proof")) == F.col("root")).collect())
