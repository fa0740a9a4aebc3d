"""Lenient JSON parsing of order-event lines, entirely with built-in expressions.

Every leaf is first read as text (``from_json`` with string leaves, comments,
single quotes and unquoted keys allowed, unknown keys ignored, last duplicate
key kept, text after the first object ignored). Integer fields are then
checked: integral numbers and their text ('7', '7.0') are accepted, fractional
or out-of-range values reject the line. A missing or null number becomes 0; a
missing or null struct stays null; a number, boolean or object in a text field
becomes its (compact JSON) text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, functions as F, types as T

from basketrank.schema import TRANSACTION_SCHEMA

CORRUPT = "_corrupt_record"
_INTEGRAL = {"int": (-(1 << 31), (1 << 31) - 1), "bigint": (-(1 << 63), (1 << 63) - 1)}
_JSON_OPTIONS = {
    "allowComments": "true",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def _as_text(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in dtype.fields])
    return T.StringType()


def text_leaf_schema(schema: T.StructType = TRANSACTION_SCHEMA) -> T.StructType:
    """``schema`` with every leaf as string, plus the corrupt-record column."""
    return T.StructType(_as_text(schema).fields + [T.StructField(CORRUPT, T.StringType())])


def parse_json_text(line: Column, schema: T.StructType = TRANSACTION_SCHEMA) -> Column:
    """A struct of text leaves (null for blank input); ``_corrupt_record`` marks bad JSON."""
    return F.from_json(line, text_leaf_schema(schema), _JSON_OPTIONS)


def _whole_number(text: Column, type_name: str) -> Column:
    """The integer that ``text`` holds, 0 for missing text, null for a present but unusable number."""
    plain = text.try_cast(type_name)
    exact = F.trim(text).try_cast("decimal(38,18)")
    lo, hi = _INTEGRAL[type_name]
    usable = (exact == F.floor(exact)) & (exact >= F.lit(lo)) & (exact <= F.lit(hi))
    return (F.when(text.isNull(), F.lit(0).cast(type_name))
            .when(plain.cast("string") == text, plain)  # nearly every number; decimals cost far more
            .when(usable, exact.cast(type_name)))


def _number_texts(parsed: Column, schema: T.StructType, type_name: str) -> list[Column]:
    """The text leaves of the schema's fields of one integer type, in schema order."""
    found = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            found.extend(_number_texts(parsed.getField(f.name), f.dataType, type_name))
        elif f.dataType.simpleString() == type_name:
            found.append(parsed.getField(f.name))
    return found


def whole_numbers(parsed: Column, schema: T.StructType = TRANSACTION_SCHEMA) -> Column:
    """The integer fields of a text-leaf struct: one array per type, null where a number is unusable.

    One expression over an array reads them all. Written out per field, the generated code
    is too long for the JVM to compile, and every line is then interpreted.
    """
    def read(name: str) -> Column:
        return F.transform(F.array(*_number_texts(parsed, schema, name)), lambda text: _whole_number(text, name))
    return F.struct(*[read(name).alias(name) for name in _INTEGRAL])


def _typed(text: Column, dtype: T.DataType, numbers: dict[str, Iterator[Column]]) -> Column:
    if isinstance(dtype, T.StructType):
        fields = [_typed(text.getField(f.name), f.dataType, numbers).alias(f.name) for f in dtype.fields]
        return F.when(text.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.StringType):
        return text
    return F.coalesce(next(numbers[dtype.simpleString()]), F.lit(0).cast(dtype))


def typed_record(parsed: Column, numbers: Column, schema: T.StructType = TRANSACTION_SCHEMA
                 ) -> tuple[list[Column], Column]:
    """Typed columns of ``schema`` from a text-leaf struct and its ``whole_numbers``, and a 'bad integer' flag."""
    each = {name: map(numbers.getField(name).getItem, count()) for name in _INTEGRAL}
    cols = [_typed(parsed.getField(f.name), f.dataType, each).alias(f.name) for f in schema.fields]
    bad = [F.exists(numbers.getField(name), lambda number: number.isNull()) for name in _INTEGRAL]
    return cols, bad[0] | bad[1]


def rejection_reason(line: Column, parsed: Column, bad_number: Column) -> Column:
    """Why a line cannot be read as an order event, or null when it can."""
    text = F.trim(line)
    return (F.when(line.isNull() | (text == ""), F.lit("blank"))
            .when(text == "null", F.lit("null"))
            .when(parsed.isNull() | parsed.getField(CORRUPT).isNotNull(),
                  F.when(text.startswith("["), F.lit("array"))
                  .when(text.startswith("{"), F.lit("malformed json"))
                  .otherwise(F.lit("not json")))
            .when(bad_number, F.lit("bad integer")))
