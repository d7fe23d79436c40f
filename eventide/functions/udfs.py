"""User-defined functions registered by name for SQL.

``sub(s, begin, end)`` is a scalar function: the characters of ``s`` at
0-based positions ``begin .. end - 1``, clamped to the string.
``split_words(value)`` is a table-generating function: the rows
``(pos, word, length)``, one per piece of ``value`` split at every single
space, keeping empty pieces between or before spaces but dropping trailing
ones; an empty value gives one empty piece, a value of only spaces gives none.
It returns its rows as an array, selected as a column and expanded with
``LATERAL VIEW [OUTER] inline(column)``, which Spark runs as a generator next
to the scan. (A SQL ``RETURNS TABLE`` function in a lateral
join is decorrelated into a join on the argument value, which would ship each
line's text with every one of its words.)

Both are SQL functions, so the optimizer inlines them and they run in the
JVM, with no Python worker per row. A
vectorised Python variant of ``sub`` is kept for callers that want a pandas
function.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

# Python workers receive this module's functions by value, so they run
# without the package being installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUB_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION sub(s STRING, begin INT, end INT)
RETURNS STRING
RETURN substring(s, greatest(begin, 0) + 1, greatest(end - greatest(begin, 0), 0))
"""

SPLIT_WORDS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION split_words(value STRING)
RETURNS ARRAY<STRUCT<pos: INT, word: STRING, length: INT>>
RETURN transform(
  CASE WHEN value = '' THEN array('')
       WHEN rtrim(' ', value) = '' THEN CAST(array() AS ARRAY<STRING>)
       ELSE split(rtrim(' ', value), ' ', -1) END,
  (w, i) -> named_struct('pos', i + 1, 'word', w, 'length', length(w)))
"""


def register(spark: SparkSession) -> None:
    """Register ``sub`` and ``split_words`` for SQL in this session."""
    spark.sql(SUB_SQL)
    spark.sql(SPLIT_WORDS_SQL)


def _sub(s: pd.Series, begin: pd.Series, end: pd.Series) -> pd.Series:
    out = []
    for v, b, e in zip(s, begin, end):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            out.append(None)
        else:
            b = max(int(b), 0)
            out.append(v[b:max(int(e), b)])
    return pd.Series(out, dtype=object)


def sub_vectorized():
    """``sub`` as a pandas (Arrow-batched) function, for DataFrame code."""
    return pandas_udf(_sub, "string")
