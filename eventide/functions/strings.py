"""String column expressions with the semantics event jobs expect.

Two differ from Spark's defaults: ``substring_0`` takes a 0-based, end-exclusive
range clamped to the string, and ``split_drop_trailing`` removes trailing
empty pieces the way a classic string split does.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens: runs of ASCII letters, ASCII digits and underscore. Anything else
# separates words, so accented letters split a word.
WORD_SEPARATOR = "[^A-Za-z0-9_]+"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def substring_0(s: Column | str, begin: int, end: int) -> Column:
    """Characters at 0-based positions begin..end-1, clamped to the string."""
    return F.substring(_c(s), begin + 1, max(end - begin, 0))


def split_drop_trailing(s: Column | str, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty pieces.

    An empty string gives one empty piece; a string made only of separators
    gives no pieces.
    """
    col = _c(s)
    sep_re = re.escape(sep)
    stripped = F.regexp_replace(col, f"({sep_re})+$", "")
    pieces = F.split(stripped, sep_re, -1)
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(pieces)
    )


def word_pieces(text: Column | str, separator: str = WORD_SEPARATOR) -> Column:
    """Raw pieces of the lower-cased text split on ``separator`` (may hold empties)."""
    return F.split(F.lower(_c(text)), separator, -1)


def parse_long_strict(s: Column | str) -> Column:
    """Parse an optional minus sign and decimal digits (spaces trimmed) as BIGINT.

    Anything else, or a value outside BIGINT range, gives null.
    """
    t = F.trim(_c(s))
    return F.when(t.rlike("^-?[0-9]+$"), t.try_cast("bigint"))
