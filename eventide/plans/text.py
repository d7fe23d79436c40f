"""Text jobs over ``text_lines``: running word counts, word frequencies, a
lateral table function and integer parsing with a quarantine.

Words are lower-cased (full Unicode) and split on runs of characters other
than ASCII letters, digits and underscore. Common words are hot keys, so the
running count per word is split into even ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.operators import aggregates, running
from eventide.operators.scan import RANGE, in_even_ranges
from eventide.session import work_dir
from eventide.sources import text as text_io
from eventide.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per word at every occurrence, in (line_id, pos) order."""
    occ = aggregates.explode_words(_lines(spark, tables_dir), "value", keep=["line_id"])
    ranged = in_even_ranges(occ, ["word"], ["line_id", "pos"])
    counted = running.running_count(ranged, ["word"], [F.col("line_id"), F.col("pos")], bucket=F.col(RANGE))
    return counted.select("line_id", F.col("pos").cast("int"), "word", "count")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts written as text lines ``line_id,pos,word,count``
    (replacing earlier output) and read back."""
    out = work_dir(spark, "word_count_job")
    counts = word_occurrences(spark, tables_dir)
    line = F.concat_ws(",", F.col("line_id").cast("string"), F.col("pos").cast("string"), "word",
                       F.col("count").cast("string"))
    text_io.write_lines(counts.select(line.alias("value")), out)
    parts = F.split(F.col("value"), ",")
    return spark.read.text(out).select(
        parts[0].cast("bigint").alias("line_id"), parts[1].cast("int").alias("pos"), parts[2].alias("word"),
        parts[3].cast("bigint").alias("count"))


def combine_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences per word: per-task partial counts, then a final sum."""
    return aggregates.word_frequencies(_lines(spark, tables_dir), "value")


def lateral_udtf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user table function splits each line on spaces into (pos, word, length),
    joined left-lateral (an outer lateral view) so lines without pieces still
    appear, with nulls."""
    udfs.register(spark)
    view = "text_lines_view"
    _lines(spark, tables_dir).createOrReplaceTempView(view)
    try:
        return spark.sql(f"""
            SELECT t.line_id, s.pos, s.word, s.length
            FROM (SELECT line_id, split_words(value) AS pieces FROM {view}) t
            LATERAL VIEW OUTER inline(t.pieces) s AS pos, word, length""")
    finally:
        spark.catalog.dropTempView(view)


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse number files line by line; lines that are not integers go to a
    quarantine with their line_id and text."""
    lines = _lines(spark, tables_dir).where(F.col("doc").startswith("numbers-"))
    parsed, bad = text_io.parse_integers(lines, "value", "number")
    bad.select("line_id", "doc", "value").write.parquet(work_dir(spark, "text_scan_quarantine"))
    return parsed.select("line_id", "doc", "number")


# --- reference SQL ----------------------------------------------------------

_PIECES = """
WITH p AS (
  SELECT line_id, unnest(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+')) AS word,
         generate_subscripts(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+'), 1) AS raw
  FROM text_lines),
w AS (SELECT line_id, word, row_number() OVER (PARTITION BY line_id ORDER BY raw) AS pos FROM p WHERE word <> '')
"""

WORD_COUNT_JOB_SQL = _PIECES + """
SELECT line_id, pos::INT AS pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count FROM w
"""

COMBINE_REDUCE_SQL = _PIECES + "SELECT word, count(*) AS count FROM w GROUP BY word"

LATERAL_UDTF_SQL = """
WITH a AS (
  SELECT line_id, CASE WHEN value = '' THEN ['']
                       WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS pieces
  FROM text_lines),
e AS (SELECT line_id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS pos FROM a WHERE len(pieces) > 0)
SELECT line_id, pos::INT AS pos, word, length(word)::INT AS length FROM e
UNION ALL
SELECT line_id, NULL, NULL, NULL FROM a WHERE len(pieces) = 0
"""

TEXT_SCAN_SQL = """
SELECT line_id, doc, TRY_CAST(trim(value) AS BIGINT) AS number FROM text_lines
WHERE starts_with(doc, 'numbers-') AND regexp_full_match(trim(value), '-?[0-9]+')
  AND TRY_CAST(trim(value) AS BIGINT) IS NOT NULL
"""
