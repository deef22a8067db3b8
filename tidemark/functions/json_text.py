"""Strict JSON parsing.

``from_json`` is permissive: it accepts single quotes and NaN, ignores trailing content after the first value, and
coerces any value to a string when the schema asks for one. Validating API responses depends on these details, so these
helpers add the missing checks while still using Spark's parser.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process to avoid collisions with input data.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"
_TYPE_BY_FIRST_CHARACTER = {
    "[": "array",
    "{": "object",
    _STRING_TAG: "string",
    "t": "boolean",
    "f": "boolean",
}


def parse(text: Column, *field_ddls: str) -> Column:
    """Parse a JSON object using the given DDL field definitions. Inspect the result with ``fits`` and ``fields``.

    The input is wrapped in an array and followed by a sentinel. The sentinel is parsed as the second element only if
    the input is one complete value with no trailing content.
    """
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    item_schema = ", ".join([*field_ddls, f"{_END_SENTINEL} boolean"])
    return F.from_json(
        wrapped,
        f"items array<struct<{item_schema}>>, misfit string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )


def fields(parsed: Column) -> Column:
    """Extract the declared fields from a ``parse`` result as a struct."""
    return F.get(parsed["items"], 0).dropFields(_END_SENTINEL)


def fits(parsed: Column) -> Column:
    """Check whether a ``parse`` result came from exactly one object matching the declared schema. Never null."""
    is_single_object = F.get(parsed["items"], 0).isNotNull() & (
        F.array_position(parsed["items"][_END_SENTINEL], True) == 2
    )
    return (is_single_object & parsed["misfit"].isNull()).eqNullSafe(True)


def is_one_object(text: Column) -> Column:
    """Check whether the entire string is exactly one JSON object. Never null."""
    # Wrap the result in a single-element array so Spark does not reparse the JSON for each condition.
    return F.forall(F.array(parse(text)), fits)


def string_or_null(value: Column) -> Column:
    """Return a ``variant`` field's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _json_type(tagged_value: Column) -> Column:
    type_expr = F.when(tagged_value.isNull(), "null")
    for first_character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(tagged_value.startswith(first_character), type_name)
    return type_expr.otherwise("number")


def members(text: Column) -> Column:
    """Return the ``name`` and ``json_type`` of each top-level member in document order.

    The result is null unless the input is exactly one JSON object. String literals are prefixed with a tag before
    parsing to distinguish them from other values coerced to strings.
    """
    tagged_json = F.regexp_replace(
        F.when(is_one_object(text), text), _STRING_LITERAL, f'"{_STRING_TAG}$1"'
    )
    return F.transform(
        F.map_entries(
            F.from_json(tagged_json, "map<string,string>", _STRICT_JSON_OPTIONS)
        ),
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(len(_STRING_TAG) + 1)).alias("name"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Cast digits with an optional minus sign to ``data_type``. Return null for any other input or on overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text).try_cast(data_type)
