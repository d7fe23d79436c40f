"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A document is the set of its runs of five words. Its sketch has one value per
coordinate. In the first rounds every element is thrown into one coordinate by
a hash; a coordinate keeps the least element of the first round that reached it.
Large sets fill all coordinates in a round or two. Rounds beyond the number of
coordinates fill one given coordinate each, so that all sets end up full, and
the share of equal coordinates estimates similarity with concentration bounds.

Sketches only propose candidates: documents that share a band. Every link is
confirmed on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.graph import connected_components
from eventide.llm.passages import gram_hashes, mix
from eventide.llm.texts import chunks, split_words, utf8_column
from eventide.session import shared_root
from eventide.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
BANDS, BAND_ROWS = 24, 4  # at 80 % a pair misses all bands once in 300,000 pairs, at 85 % once in 50 million
SHELF_BYTES = 8 << 20
CHUNK_BYTES = 1 << 18

SKETCHES = "doc_id long, n_bytes long, n_shingles long, set_hash long, bands array<long>"


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and the bounds of each set.

    A text with fewer words than a shingle is one shingle; without words, none.
    """
    words = split_words(data, bounds, lower=True)
    n_words = np.diff(words.bounds)
    text = np.repeat(np.arange(len(n_words)), n_words)
    grams = gram_hashes(words.codes, SHINGLE_WORDS)[0]
    at = np.flatnonzero(text[: len(grams)] == text[SHINGLE_WORDS - 1 :]) if len(grams) else np.zeros(0, dtype=np.int64)
    hashes, owner = [mix(grams[at])], [text[at]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n_words == size)
        if len(short):
            runs = gram_hashes(words.codes, size)[0][words.bounds[short]]
            hashes.append(mix(runs + np.uint64(size)))
            owner.append(short)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(n_words) + 1))


def sketch(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` values per set; rows of empty sets stay at the maximum."""
    sets = len(bounds) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(sets * size, empty, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    for round_ in range(2 * size):
        seeded = mix(hashes ^ np.uint64(0xD6E8FEB86659FD93 * (round_ + 1) % (1 << 64)))
        place = (seeded % np.uint64(size)).astype(np.int64) if round_ < size else round_ - size
        # The round comes first in the value, so that a later one never replaces an earlier one.
        np.minimum.at(out, owner * size + place, (seeded >> np.uint64(12)) | np.uint64(round_ << 52))
        open_ = (out.reshape(sets, size) == empty).any(axis=1)[owner]
        if not open_.any():
            break
        hashes, owner = hashes[open_], owner[open_]
    return out.reshape(sets, size)


def _sketches(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_column(batch.column(1))
            for i, j in chunks(bounds, CHUNK_BYTES):
                hashes, ends = shingle_sets(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                values = sketch(hashes, ends, BANDS * BAND_ROWS)
                bands = gram_hashes(mix(values.ravel()), BAND_ROWS)[0][::BAND_ROWS]
                bands = mix(bands + np.tile(np.arange(BANDS, dtype=np.uint64), j - i))
                sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(i, j - i),
                    "n_bytes": np.diff(bounds[i : j + 1]),
                    "n_shingles": np.diff(ends),
                    "set_hash": (sums[ends[1:]] - sums[ends[:-1]]).view(np.int64),
                    "bands": pa.ListArray.from_arrays(np.arange(j - i + 1, dtype=np.int32) * BANDS, bands.view(np.int64)),
                })

    return texts.mapInArrow(run, SKETCHES)


def _linked(ids: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all similar sets of one group: breadth first, each set against those not yet reached."""
    codes = np.unique(hashes, return_inverse=True)[1]
    sizes = np.diff(bounds)
    marked = np.zeros(len(hashes), dtype=bool)
    rest = np.arange(len(ids))
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            held = sizes[rest]
            ends = np.cumsum(held)
            at = np.repeat(bounds[rest] - ends + held, held) + np.arange(ends[-1])
            mine = codes[bounds[one] : bounds[one + 1]]
            marked[mine] = True
            before = np.concatenate([[0], np.cumsum(marked[codes[at]])])
            marked[mine] = False
            common = before[ends] - before[ends - held]
            similar = 100 * common >= percent * (sizes[one] + held - common)
            for other in rest[similar].tolist():
                yield ids[one], ids[other]
                reached.append(other)
            rest = rest[~similar]


def _links(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``a``, ``b`` among members (``doc_id``, ``grp``, ``shelf``) of one group on one shelf."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("grp", "ascending"), ("doc_id", "ascending")])
        groups, ids = table["grp"].to_numpy(), table["doc_id"].to_numpy()
        data, bounds = utf8_column(table["text"])
        parts = [shingle_sets(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]) for i, j in chunks(bounds, CHUNK_BYTES)]
        hashes = np.concatenate([p[0] for p in parts])
        ends = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]])
        found = [
            link for i, j in zip(cuts[:-1], cuts[1:])
            for link in _linked(ids[i:j], hashes[ends[i] : ends[j]], ends[i : j + 1] - ends[i], percent)
        ]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return members.join(texts, "doc_id").groupBy("shelf").applyInArrow(run, "a long, b long")


def _confirmed_links(texts: DataFrame, candidates: DataFrame, banded: DataFrame, percent: int, shelf_bytes: int) -> DataFrame:
    """Links that join all similar sets among candidates (``doc_id``, ``grp``, ``n_bytes``) with a common band.

    Small groups share shelves. A group larger than a shelf is spread over
    several. What is linked on one shelf is then represented by one document,
    and the representatives are compared. Whatever is still apart is compared
    within each band (``doc_id``, ``band``) by itself.
    """
    sizes = candidates.groupBy("grp").agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("docs")).where("docs > 1")
    total, largest = sizes.agg(F.sum("bytes"), F.max("bytes")).first()
    shelves = max(1, math.ceil((total or 0) / shelf_bytes))
    parts = F.ceil(F.col("bytes") / shelf_bytes).cast("long")
    spread = candidates.join(sizes, "grp").withColumns({"parts": parts, "part": F.pmod(F.xxhash64("doc_id"), parts)})

    def shelf(part: Column) -> Column:
        return F.when(F.col("parts") == 1, F.pmod(F.xxhash64("grp"), F.lit(shelves))).otherwise(F.xxhash64("grp", part))

    links = _links(texts, spread.select("doc_id", "grp", shelf(F.col("part")).alias("shelf")), percent)
    if (largest or 0) <= shelf_bytes:
        return links
    links = links.checkpoint()
    large = spread.where("parts > 1")

    def components(links: DataFrame) -> DataFrame:
        found = connected_components(links).withColumnRenamed("node", "doc_id")
        return large.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))

    tops = components(links).where("doc_id = component")
    tops = tops.withColumn("parts", F.ceil(F.sum("n_bytes").over(Window.partitionBy("grp")) / shelf_bytes).cast("long"))
    tops = tops.select("doc_id", "grp", F.xxhash64("grp", F.pmod(F.xxhash64("doc_id"), "parts")).alias("shelf"))
    links = links.unionByName(_links(texts, tops, percent)).checkpoint()

    placed = banded.join(components(links).select("doc_id", "n_bytes", "component"), "doc_id").checkpoint()
    return links.unionByName(_links(texts, _pairs_of_blocks(placed, shelf_bytes), percent))


def _pairs_of_blocks(placed: DataFrame, shelf_bytes: int) -> DataFrame:
    """Members for ``_links`` that bring together all documents of one ``band`` but different ``component``.

    The documents of a band lie in blocks of about ``shelf_bytes``, and so do
    those outside its largest component. Each block of the one kind meets each
    of the other in a group of its own, so a group holds two blocks at most.
    """
    counts = placed.groupBy("band", "component").agg(
        F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("ids"))
    bands = counts.groupBy("band").agg(
        F.max(F.struct("bytes", "component")).alias("main"), F.count(F.lit(1)).alias("apart"),
        F.sum("bytes").alias("bytes"), F.sum("n").alias("n"), F.bit_xor("ids").alias("ids"),
    ).where("apart > 1")
    # Near duplicates share many bands; those with the same documents are compared once.
    bands = bands.groupBy("n", "ids").agg(F.min_by(F.struct("band", "main", "bytes"), "band").alias("one")).select("one.*").withColumns({
        "parts": F.ceil(F.col("bytes") / shelf_bytes).cast("long"),
        "blocks": F.ceil((F.col("bytes") - F.col("main.bytes")) / shelf_bytes).cast("long"),
    }).checkpoint()
    small = bands.where("parts = 1").agg(F.sum("bytes")).first()[0]
    shelves = max(1, math.ceil((small or 0) / shelf_bytes))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    held = placed.join(bands.drop("bytes"), "band")
    lying = held.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).withColumn("block", every("blocks"))
    asking = held.where("component <> main.component").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")).withColumn("part", every("parts"))
    both = lying.unionByName(asking).withColumn("grp", F.xxhash64("band", "part", "block"))
    shelf = F.when(F.col("parts") == 1, F.pmod("grp", F.lit(shelves))).otherwise(F.col("grp"))
    return both.select("doc_id", "grp", shelf.alias("shelf")).distinct()


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY, shelf_bytes: int = SHELF_BYTES
) -> DataFrame:
    """Link documents whose shingle sets are similar by ``percent`` or more, and follow the links.

    A-Z count as a-z. Returns one row per input row: ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id that can be reached. Null and blank
    texts are linked with nothing; neither is a row with a null id, which gets a
    null component. An id stands for one document. Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = _sketches(texts).checkpoint()
    # Equal sets are one class, with its smallest id for all.
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_hash").agg(
        F.min("doc_id").alias("top"), F.min_by(F.struct("n_bytes", "bands"), "doc_id").alias("one")
    ).select("n_shingles", "set_hash", "top", "one.*").checkpoint()
    banded = classes.select("top", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("top").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = banded.join(least, "band").select(F.col("top").alias("a"), F.col("least").alias("b"))
    groups = connected_components(pairs).select(F.col("node").alias("top"), F.col("component").alias("grp"))
    candidates = groups.join(classes.select("top", "n_bytes"), "top").withColumnRenamed("top", "doc_id").checkpoint()
    links = _confirmed_links(texts, candidates, banded.withColumnRenamed("top", "doc_id"), percent, shelf_bytes)
    found = connected_components(links).withColumnRenamed("node", "top")
    labels = classes.join(found, "top", "left").select("n_shingles", "set_hash", F.coalesce("component", "top").alias("component_id"))
    out = rows.join(labels, ["n_shingles", "set_hash"], "left")
    return out.select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document, linked from 85 % similarity on, and whether it is the one to keep."""
    found = near_duplicate_components(read_table(spark, tables_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
