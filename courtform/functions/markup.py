"""HTML table parsing with Spark's built-in string and array functions.

Parsing runs entirely in the JVM. Pages are split into tables, tables into rows, and rows into
cells. Tag case, quote style and attribute order do not matter, and end tags may be missing, as on
a truncated page. A table nested in a cell is treated as part of that cell.
Comment markers are ignored, so commented-out tables are parsed unless `strip_comments` is applied.
Regex groups use possessive quantifiers to avoid backtracking and stack growth on long pages.
"""

import json
from collections.abc import Sequence
from html import entities, unescape

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    contains,
    conv,
    format_string,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from courtform.functions.binding import let

# Wildcard for id patterns that matches any text up to the end of the attribute value.
ANY_TEXT = "<any>"

# Tag patterns. A quote only opens a value after "=", and a quoted ">" does not end the tag.
_NAME_END = r"(?=[\s/>])"
_QUOTED = r""""[^"]*"|'[^']*'"""
_REST_OF_TAG = rf"[^>=]*(?:=\s*(?:{_QUOTED})?[^>=]*)*+>?"
_ANY_ATTRIBUTE = rf"[^\s/>=]+(?:\s*=\s*(?:{_QUOTED}|[^\s>]*))?[\s/]*"
# Captures a value without its quotes. Spark returns one group, so lookbehinds detect the quote.
_ANY_VALUE = r"""(?:\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*))?"""

# Elements to skip entirely, matched from just after the opening "<".
_INNER_TABLE = rf"table{_NAME_END}(?:[^<]+|<(?!/?table{_NAME_END}))*+</table"
_SCRIPT = rf"(?:script|style){_NAME_END}(?:[^<]+|<(?!/script|/style))*+"

# Tags, comments and character entities.
_ANY_TAG = rf"(?i)<[/!]?[a-z]{_REST_OF_TAG}|<!--|-->"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_ENTITY = r"^&((?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);?)"
# Legacy entities need no semicolon and may be followed directly by text, so use the longest match.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in entities.html5 if name[-1] != ";"), key=len, reverse=True
)
_LEGACY_ENTITY = f"^&({'|'.join(_LEGACY_ENTITY_NAMES)})"

# Named entities, most common (lowest code point) first, plus the numeric references that HTML
# interprets as Windows-1252.
_ENTITY_LOOKUP_JSON = json.dumps(
    dict(sorted(entities.html5.items(), key=lambda entity: entity[1]))
    | {str(number): unescape(f"&#{number};") for number in range(0x80, 0xA0)}
)
_REPLACEMENT_CHARACTER = 0xFFFD


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex matching from the end of a tag name through the given attribute name."""
    return rf"[\s/]++(?:(?!{name}[\s/>=]){_ANY_ATTRIBUTE})*+{name}"


def _attribute_value_pattern(name: str, value: str) -> str:
    double_quoted, single_quoted, unquoted = (
        f"(?-i:{value.replace(ANY_TEXT, f'[^{delimiters}]*')})"
        for delimiters in ('"', "'", r"\s>")
    )
    return rf"""{_attribute_prefix_pattern(name)}\s*=\s*(?:"{double_quoted}"|'{single_quoted}'|{unquoted}(?=[\s>]))"""


def _content_before_pattern(tags: str, inner_table: str = _INNER_TABLE) -> str:
    """Build a regex matching up to the next start or end tag in ``tags``, skipping inner tables."""
    return rf"[^<]*(?:<(?:{inner_table}|(?!/?{tags}{_NAME_END}))[^<]*)*+"


_CELL_CONTENT = _content_before_pattern("t[dh]")
_ROW = rf"<tr{_NAME_END}{_content_before_pattern('t(?:r|head|body|foot)')}"
_HEAD_OR_FOOT = (
    rf"<t(?:head|foot){_NAME_END}{_content_before_pattern('t(?:head|body|foot)')}"
)


def _extract_all(markup: Column, pattern: str, group: int = 1) -> Column:
    return regexp_extract_all(markup, lit(f"(?i){pattern}"), group)


def _extract_first(markup: Column, pattern: str) -> Column:
    return get(_extract_all(markup, pattern), 0)


def strip_comments(html: Column) -> Column:
    """Remove HTML comments from a page."""
    return regexp_replace(html, _COMMENT, "")


def extract_tables(html: Column, id_pattern: str) -> Column:
    """Extract tables whose id matches, in page order, as (decoded ``id``, ``markup``) structs."""
    table_pattern = f"table{_attribute_value_pattern('id', id_pattern)}"
    content_pattern = _content_before_pattern(
        "table", inner_table=f"(?!{table_pattern}){_INNER_TABLE}"
    )
    tables = array_remove(
        _extract_all(html, f"<(?:{_SCRIPT}|({table_pattern}{content_pattern}))"), ""
    )
    id_capture_pattern = f"(?i)^table{_attribute_prefix_pattern('id')}{_ANY_VALUE}"
    return transform(
        tables,
        lambda table: struct(
            let(regexp_extract(table, id_capture_pattern, 1), decode).alias("id"),
            table.alias("markup"),
        ),
    )


def extract_rows(table: Column) -> Column:
    """Extract all rows of a table, including headers."""
    return _extract_all(table, _ROW, 0)


def extract_body_rows(table: Column) -> Column:
    """Extract the rows of a table, excluding its header and footer."""
    return array_remove(_extract_all(table, f"{_HEAD_OR_FOOT}|({_ROW})"), "")


def extract_data_cells(row: Column) -> Column:
    """Extract the content of each ``td`` in a row."""
    return _extract_all(row, f"<td{_NAME_END}{_REST_OF_TAG}({_CELL_CONTENT})")


def extract_stat_cell(row: Column, tag: str, stat: str) -> Column:
    """Extract the first ``tag`` cell whose ``data-stat`` is ``stat``; null if absent.

    The result includes the cell's start tag.
    """
    pattern = f"(?i)<{tag}{_attribute_value_pattern('data-stat', stat)}{_REST_OF_TAG}{_CELL_CONTENT}"
    return let(regexp_extract(row, pattern, 0), lambda cell: when(cell != "", cell))


def extract_stat_contents(row: Column, stats: Sequence[str]) -> Column:
    """Extract the first ``td``'s content for each ``data-stat`` in ``stats``; null if absent."""
    cell_pattern = f"<td{_attribute_prefix_pattern('data-stat')}{_ANY_VALUE}{_REST_OF_TAG}({_CELL_CONTENT})"
    matches = struct(
        _extract_all(row, cell_pattern).alias("stats"),
        _extract_all(row, cell_pattern, 2).alias("contents"),
    )
    return let(
        matches,
        lambda cells: transform(
            lit(list(stats)),
            lambda stat: get(
                cells["contents"], array_position(cells["stats"], stat) - 1
            ),
        ),
    )


def extract_attribute(element: Column, name: str) -> Column:
    """Extract an undecoded attribute value from an element's start tag; null if absent."""
    return _extract_first(
        element, f"^<[a-z]++{_attribute_prefix_pattern(name)}{_ANY_VALUE}"
    )


def extract_first_link(markup: Column) -> Column:
    """Extract the undecoded ``href`` of the first link; null if there is no link."""
    return _extract_first(markup, f"<a{_attribute_prefix_pattern('href')}{_ANY_VALUE}")


def has_element(markup: Column, tag: str) -> Column:
    """Check whether the markup contains a ``tag`` element."""
    return markup.rlike(f"(?i)<{tag}{_NAME_END}")


def strip_tags(markup: Column) -> Column:
    """Remove tags and comment markers without decoding entities."""
    has_markup = contains(markup, lit("<")) | contains(markup, lit("-->"))
    return when(has_markup, regexp_replace(markup, _ANY_TAG, "")).otherwise(markup)


def decode(encoded: Column) -> Column:
    """Decode named and numeric HTML entities, leaving unknown names unchanged."""
    segments = transform(split(encoded, "(?=&)"), _decode_leading_entity)
    return when(contains(encoded, lit("&")), array_join(segments, "")).otherwise(
        encoded
    )


def text(markup: Column) -> Column:
    """Extract plain text by stripping tags and decoding entities. Whitespace is preserved."""
    return let(strip_tags(markup), decode)


def _decode_leading_entity(piece: Column) -> Column:
    def replace_entity(entity: Column) -> Column:
        # Seven significant hex digits already exceed the Unicode range, so ignore any more.
        hex_code_point = conv(
            regexp_extract(entity, "^#[xX]0*([0-9a-fA-F]{1,7})", 1), 16, 10
        )
        code_point = coalesce(hex_code_point, _extract_first(entity, "^#0*([0-9]+)"))
        entity_lookup = from_json(lit(_ENTITY_LOOKUP_JSON), "map<string, string>")
        character = coalesce(
            try_element_at(entity_lookup, coalesce(code_point, entity)),
            when(
                isnotnull(code_point),
                let(code_point.try_cast("int"), _code_point_to_char),
            ),
        )
        suffix = substr(piece, length(entity) + 2)
        return concat(character, suffix)

    candidates = array(
        *(regexp_extract(piece, pattern, 1) for pattern in (_ENTITY, _LEGACY_ENTITY))
    )
    return aggregate(
        candidates,
        lit(None).cast("string"),
        lambda acc, entity: coalesce(acc, replace_entity(entity)),
        lambda acc: coalesce(acc, piece),
    )


def _code_point_to_char(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    valid_code_point = when(is_valid, code_point).otherwise(_REPLACEMENT_CHARACTER)
    return F.decode(unhex(format_string("0000feff%08x", valid_code_point)), "UTF-32")
