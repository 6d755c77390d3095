"""Column expressions for printing sizes and numbers, parsing heap settings and payloads.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1024-based units for printing byte counts, smallest first.
BYTE_UNITS = ["B", "KiB", "MiB", "GiB", "TiB"]
RESULT_MARKER = "RESULT_JSON="
# White space removed around a result payload: space, tab, carriage return, line feed.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def two_decimals(x: Column) -> Column:
    """``x`` printed with two decimals, rounding half to even on the exact binary value
    (as C's ``%.2f``), without thousands separators."""
    return F.regexp_replace(F.format_number(x.cast("double"), 2), ",", "")


def bytes_human(b: Column) -> Column:
    """Bytes in 1024-based units: divide by 1024 while the value is at least 1024 and the
    unit is not TiB, then print two decimals, a space and the unit (``1.12 KiB``).

    Dividing a double by a power of two is exact, so the ladder below equals the
    repeated division.
    """
    v = b.cast("double")
    expr = None
    for k in range(len(BYTE_UNITS) - 1, 0, -1):
        scale = float(1024 ** k)
        branch = F.concat(two_decimals(v / scale), F.lit(" " + BYTE_UNITS[k]))
        expr = F.when(v >= scale, branch) if expr is None else expr.when(v >= scale, branch)
    return expr.otherwise(F.concat(two_decimals(v), F.lit(" B")))


# Spark's JSON reader otherwise takes single quotes, and "NaN" for a number.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def heap_gib(setting: Column) -> Column:
    """Heap size in GiB from a setting like ``16g``, ``16G``, `` 8g`` or ``16384m``;
    null for anything else."""
    s = F.lower(F.trim(setting))
    num = F.regexp_extract(s, r"^([0-9]+(\.[0-9]+)?)([gm])$", 1)
    unit = F.regexp_extract(s, r"^([0-9]+(\.[0-9]+)?)([gm])$", 3)
    n = F.when(num != "", num.cast("double"))
    return F.when(unit == "g", n).when(unit == "m", n / 1024.0)


def strip_space(x: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(x, _EDGE_SPACE, "")


def json_object_or_null(text: Column) -> Column:
    """``text`` if all of it is one JSON object, else null.

    Spark's reader ignores what follows a value.  So the text is read twice, as the only element of
    an array and as a field that another one follows: only a whole object fits in both places.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"x":'), text, F.lit(',"end":1}')), "x map<string,string>, end int", STRICT_JSON)
    ok = text.startswith("{") & text.endswith("}") & (F.size(element) == 1) & (field["end"] == 1)
    return F.when(ok, text)


def payload_field(payload: Column, key: str, spark_type: str) -> Column:
    """Top-level ``key`` of a JSON object as ``spark_type``; null when absent, null or of
    another JSON type (an integer field rejects ``12.0`` and ``"12"``)."""
    return F.from_json(payload, f"`{key}` {spark_type}", STRICT_JSON).getField(key)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; exact for timestamps with or without a
    time zone, and independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)


def _epoch_wall() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_instant(wall: Column) -> Column:
    """A UTC wall-clock time (timestamp without time zone) as an instant (timestamp),
    exactly and whatever the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_wall(), wall))


def utc_wall(instant: Column) -> Column:
    """An instant as UTC wall-clock time (timestamp without time zone)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_wall())
