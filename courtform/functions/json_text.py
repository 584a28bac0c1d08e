"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, from_json, lit, map_keys, sha2, when

from courtform.functions.binding import let

_STANDARD_JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, value_type: str) -> Column:
    """Parse a JSON object into a map of ``value_type`` values; null for any other input."""
    return _parse_json_strict(text, f"map<string, {value_type}>")["content"]


def is_json(text: Column) -> Column:
    """Check whether the text is a single JSON value of any type, with no trailing content."""
    return _parse_json_strict(text, "string").isNotNull()


def _parse_json_strict(text: Column, content_type: str) -> Column:
    """Parse the entire text as ``content_type`` into a map under ``content``; null on failure.

    Spark stops parsing after the first value and would accept ``{} junk``. Wrapping the text in
    an outer object forces it to consume the whole input. The trailing sentinel key is the text's
    own hash, which the text cannot contain, so no input can close the wrapper early.
    """
    sentinel_key = sha2(text, 256)
    wrapped = concat(lit('{"content":'), text, lit(',"'), sentinel_key, lit('":null}'))
    parsed = from_json(wrapped, f"map<string, {content_type}>", _STANDARD_JSON_ONLY)
    expected_keys = array(lit("content"), sentinel_key)
    return let(
        parsed, lambda wrapper: when(map_keys(wrapper) == expected_keys, wrapper)
    )
