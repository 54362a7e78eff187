"""JSON text helpers for satellite columns that hold JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_string_value(col: Column) -> Column:
    """Encode text once as a JSON string value; null becomes the JSON text ``null``.

    The change log carries JSON columns as strings, so the satellite stores that
    string encoded once, never re-encoded on top of an earlier encoding.
    """
    wrapped = F.to_json(F.array(col))  # '["..."]' or '[null]'
    return F.regexp_extract(wrapped, r"(?s)^\[(.*)\]$", 1)


def json_string_text(value: Column) -> Column:
    """The text that :func:`json_string_value` encoded."""
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(T.StringType()))[0]


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _one_value(col: Column, framed: Column) -> Column:
    """True when the text is exactly one JSON value.

    The parser stops after the first value, so the text is read with something behind it:
    as a field before another field (``framed``), and as an element before another element.
    Text that goes on after its first value can pass for one of the two, never for both.
    """
    return F.coalesce((framed["end"] == 1) & (F.json_array_length(F.concat(F.lit("["), col, F.lit(",1]"))) == 2), F.lit(False))


def _framed(col: Column, *fields: T.StructField) -> Column:
    return F.from_json(F.concat(F.lit('{"v":'), col, F.lit(',"end":1}')),
                       T.StructType([*fields, T.StructField("end", T.IntegerType())]), STRICT)


def whole_json(col: Column, schema: T.DataType) -> Column:
    """The text parsed as one JSON value of a type; null if it is no JSON or more text follows."""
    framed = _framed(col, T.StructField("v", schema))
    return F.when(_one_value(col, framed), framed["v"])


def is_json(col: Column) -> Column:
    """True when the whole text is one JSON value of any type."""
    return _one_value(col, _framed(col))


def is_json_object(col: Column) -> Column:
    """True when the whole text is a JSON object."""
    return whole_json(col, T.MapType(T.StringType(), T.StringType())).isNotNull()
