"""Parsers for JSON that may be truncated, have trailing content or not match the expected schema."""

import secrets
from collections.abc import Callable, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from casesift.schemas import TEXT, nullable_struct

LONG_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
STRICT_JSON_OPTIONS = {
    **LONG_STRING_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
SENTINEL_KEY = "__end_of_document"
# Randomly generated per process, so input data cannot spoof the sentinel.
SENTINEL_VALUE = secrets.token_hex(16)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text` as exactly one JSON object matching `schema`. Return null for any other input.

    `from_json` stops after the first value and ignores trailing content. To detect that, the input is wrapped in an
    array whose second and last element must be a sentinel. Spark's parser rejects nesting deeper than 1,000 levels
    and numbers longer than 1,000 digits, so those inputs also return null.
    """
    wrapped = concat(
        lit('{"items":['), text, lit(f',{{"{SENTINEL_KEY}":"{SENTINEL_VALUE}"}}]}}')
    )
    wrapper_schema = nullable_struct(
        items=ArrayType(StructType([*schema, StructField(SENTINEL_KEY, TEXT)])),
        error=TEXT,
    )

    def unwrap(wrapper: Column) -> Column:
        items = wrapper["items"]
        is_valid = (
            wrapper["error"].isNull()
            & (size(items) == 2)
            & (get(items, 1)[SENTINEL_KEY] == SENTINEL_VALUE)
        )
        return when(is_valid, get(items, 0))

    return _eval_once(
        from_json(
            wrapped,
            wrapper_schema,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
        ),
        unwrap,
    )


def parse_json_array_at(
    text: Column, keys: Sequence[str], entry_schema: StructType
) -> Column:
    """Parse the array at the nested path `keys` in a JSON document.

    Return null if the text is not one complete JSON object, or an empty array if there is no array at that path.
    Documents that match the schema are parsed once. Others fall back to per-entry parsing, so a malformed entry does
    not invalidate the rest.
    """

    def try_parse(
        element_type: DataType, convert: Callable[[Column], Column]
    ) -> Column:
        schema = reduce(
            lambda inner, key: nullable_struct(**{key: inner}),
            reversed(keys),
            ArrayType(element_type),
        )
        return _eval_once(
            parse_json_object(text, schema),
            lambda parsed: when(
                parsed.isNotNull(),
                array_or_empty(convert(reduce(getitem, keys, parsed))),
            ),
        )

    return coalesce(
        try_parse(entry_schema, lambda entries: entries),
        try_parse(TEXT, lambda entries: _parse_each(entries, entry_schema)),
        when(parse_json_object(text, nullable_struct()).isNotNull(), array()),
    )


def parse_json_array(text: Column, entry_schema: StructType) -> Column:
    """Parse a JSON array, treating a single object as a one-element array."""
    parsed = from_json(text, ArrayType(entry_schema), LONG_STRING_OPTIONS)
    return coalesce(
        parsed,
        _parse_each(
            from_json(text, ArrayType(TEXT), LONG_STRING_OPTIONS), entry_schema
        ),
    )


def array_or_empty(entries: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(entries, array())


def non_null_entries(entries: Column) -> Column:
    """Remove null entries from an array, treating a null array as empty."""
    return array_compact(array_or_empty(entries))


def _parse_each(texts: Column, entry_schema: StructType) -> Column:
    return transform(
        texts, lambda text: from_json(text, entry_schema, LONG_STRING_OPTIONS)
    )


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so Spark evaluates it only once."""
    return transform(array(value), func)[0]
