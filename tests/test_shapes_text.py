"""Shape matching and text jobs against their reference SQL, plus word-splitting edges."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir, duck
from eventide.functions import udfs
from eventide.plans import shapes, text

CASES = [
    (shapes.shape_rule_match_job, shapes.SHAPE_RULE_MATCH_JOB_SQL),
    (text.word_count_job, text.WORD_COUNT_JOB_SQL),
    (text.combine_reduce, text.COMBINE_REDUCE_SQL),
    (text.lateral_udtf, text.LATERAL_UDTF_SQL),
    (text.text_scan, text.TEXT_SCAN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, sf):
    d = data_dir(sf)
    assert_same(fn(spark, d), duck(d).execute(sql).df())


@pytest.mark.parametrize("value,pieces", [
    ("", [""]), ("   ", []), ("a b", ["a", "b"]), (" a  b  ", ["", "a", "", "b"]), ("x", ["x"]), (None, []),
])
def test_split_words_table_function(spark, value, pieces):
    udfs.register(spark)
    spark.createDataFrame([(value,)], "value string").createOrReplaceTempView("one_line")
    rows = spark.sql("SELECT s.* FROM (SELECT split_words(value) AS p FROM one_line) t "
                     "LATERAL VIEW OUTER inline(t.p) s AS pos, word, length").collect()
    got = sorted((r["pos"], r["word"], r["length"]) for r in rows if r["pos"] is not None)
    assert got == [(i + 1, w, len(w)) for i, w in enumerate(pieces)]


@pytest.mark.parametrize("value,begin,end,want", [
    ("FRANCE", 0, 2, "FR"), ("A", 0, 2, "A"), (" EAST", 0, 2, " E"), ("ab", 5, 7, ""), (None, 0, 2, None),
])
def test_sub_scalar_function(spark, value, begin, end, want):
    udfs.register(spark)
    spark.createDataFrame([(value,)], "s string").createOrReplaceTempView("one_value")
    assert spark.sql(f"SELECT sub(s, {begin}, {end}) AS c FROM one_value").first()["c"] == want
    pdf = spark.createDataFrame([(value, begin, end)], "s string, b int, e int").select(
        udfs.sub_vectorized()("s", "b", "e").alias("c")).first()["c"]
    assert pdf == want
