"""Text sources and sinks: read files line by line, parse, write lines back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.strings import parse_long_strict


def parse_integers(lines: DataFrame, text: str = "value", out: str = "number") -> tuple[DataFrame, DataFrame]:
    """Split lines into parsed integers and a quarantine of lines that do not parse.

    A line parses when, with spaces trimmed, it is an optional minus sign and
    decimal digits within BIGINT range.
    """
    parsed = lines.withColumn(out, parse_long_strict(text))
    return parsed.where(F.col(out).isNotNull()), parsed.where(F.col(out).isNull()).drop(out)


def write_lines(df: DataFrame, path: str, line: str = "value", mode: str = "overwrite") -> None:
    """Write one text line per row, replacing earlier output by default."""
    df.select(F.col(line).alias("value")).write.mode(mode).text(path)
