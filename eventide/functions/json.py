"""JSON codec for rate records ``{"id": INT, "timestamp": BIGINT}``.

A record is valid when the value is a JSON object whose ``id`` is a JSON
integer within INT range and whose ``timestamp`` is a JSON integer. Strings,
fractions, missing fields and unparsable text are invalid. Extra fields are
ignored. Decoding uses ``from_json`` in permissive mode, where a field of the
wrong JSON type comes back null, so validity is a null test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_JSON_SCHEMA = "id: BIGINT, timestamp: BIGINT"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def decode_rate(text: Column | str) -> Column:
    """Struct ``(ok, id INT, timestamp BIGINT)``; id and timestamp are null unless ok."""
    t = F.col(text) if isinstance(text, str) else text
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    # A parser stops after the first value. Listed before its own digest, the text is one value only if the digest comes second and last.
    listed = F.from_json(F.concat(F.lit("["), t, F.lit(',"'), F.md5(t), F.lit('"]')), "array<string>", options)
    parsed = F.from_json(t, f"struct<{RATE_JSON_SCHEMA}>", options)
    ok = (
        (F.size(listed) == 2)
        & (F.get(listed, F.lit(1)) == F.md5(t))
        & F.ltrim(t).startswith("{")
        & parsed.isNotNull()
        & parsed["id"].isNotNull()
        & parsed["timestamp"].isNotNull()
        & parsed["id"].between(INT_MIN, INT_MAX)
    )
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, parsed["id"].cast("int")).alias("id"),
        F.when(ok, parsed["timestamp"]).alias("timestamp"),
    )


def encode_rate(id_col: Column | str, ts_col: Column | str) -> Column:
    """Compact JSON ``{"id":ID,"timestamp":TS}``."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    t = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.to_json(F.struct(i.alias("id"), t.alias("timestamp")))
