"""JSON helpers: payload text, schema-less object parsing and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT_AS_MAP = "map<string,string>"
# Follows a message when it is parsed, so that text after the message is noticed.
END = "end of message"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value: Column) -> Column:
    """Topic value bytes as UTF-8 text (invalid bytes are replaced, never raised)."""
    return value.cast("string")


def object_entries(text: Column) -> Column:
    """Every top-level member of a JSON object as ``array<struct<key,value>>``.

    Repeated keys are all kept, in message order.  Each value is its text: strings
    unquoted, numbers re-rendered by the parser, objects and arrays as compact JSON,
    JSON null as NULL.  NULL when the text is not a JSON object.
    """
    return F.map_entries(one_object(text, OBJECT_AS_MAP, END, STRICT))


def one_object(text: Column, object_type: str, end_member: str, options: dict[str, str]) -> Column:
    """The text's only JSON value read as ``object_type``, or NULL if it is not one object.

    The JSON parser stops after the first value, so the text is parsed as the first element of
    an array that ends with a known second one, in its text member ``end_member``.  Text that
    holds anything besides one object gives another array.
    """
    mark = F.lit(f',{{"{end_member}":"{END}"}}]')
    parsed = F.from_json(F.concat(F.lit("["), text, mark), f"array<{object_type}>", options)
    return F.get(F.transform(F.array(parsed), lambda a: F.when(
        (F.size(a) == F.lit(2)) & (F.get(a, F.lit(1))[end_member] == F.lit(END)), F.get(a, F.lit(0)))), F.lit(0))


def last_member(entries: Column, name: str) -> Column:
    """Text of the last member called exactly ``name``, or NULL."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(name)), F.lit(-1))["value"]


def is_json(text: Column) -> Column:
    """True when the text is one valid JSON value (object, array, string, number, ...)."""
    return F.try_parse_json(text).isNotNull() | F.from_json(text, "array<string>").isNotNull()


def to_json_text(fields: list[Column], timestamp_format: str) -> Column:
    """Compact JSON object of ``fields`` in order, NULL members omitted.

    Timestamps are written in UTC with ``timestamp_format``; non-finite doubles as the
    strings NaN, Infinity and -Infinity.
    """
    return F.to_json(F.struct(*fields), {
        "timestampFormat": timestamp_format,
        "timeZone": "UTC",
        "ignoreNullFields": "true",
    })


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` computed exactly once per row.

    The optimizer may copy a projected expression into every later filter that refers
    to it; for a JSON parse that means parsing each message again.  Producing the
    columns from a one-row generator makes them values that later filters and
    projections read instead of recomputing.
    """
    fields = [c.alias(name) for name, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
