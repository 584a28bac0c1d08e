"""Regex matching with offsets, and the strict rules whose matches are always treated as PII."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from courtform.functions.binding import let
from courtform.llm.arrays import prefix_scan

CONTEXT_CHARACTERS = 32

_IPV4_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def find_matches(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match has its ``value``, its ``start`` and exclusive ``end`` in code points, and the
    context ``before`` and ``after`` it, which never extends into a neighbouring match.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths), build_match)

    return let(
        regexp_extract_all(text, pattern, 0),
        lambda values: let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: locate_matches(values, gaps),
        ),
    )


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = extract_digits(value)
    terms = transform(split(reverse(digits), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


# Pattern and validator for each PII kind. The lookbehinds and possessive quantifiers do not affect
# what matches; they prevent quadratic backtracking and stack overflows on long runs of characters.
STRICT_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(
            rf"^{_IPV4_OCTET_PATTERN}(?:\.{_IPV4_OCTET_PATTERN}){{3}}$"
        ),
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
    ),
}


def make_span(kind: Column, match: Column, probability: Column) -> Column:
    return struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        probability.alias("probability"),
    )


def find_strict_spans(text: Column) -> Column:
    """Return the `STRICT_RULES` matches that pass validation. Failed matches are not rescanned."""

    def find_spans(kind: str) -> Column:
        pattern, is_valid = STRICT_RULES[kind]
        valid_matches = F.filter(
            find_matches(text, lit(pattern)), lambda match: is_valid(match["value"])
        )
        return transform(
            valid_matches, lambda match: make_span(lit(kind), match, lit(1.0))
        )

    return concat(*map(find_spans, STRICT_RULES))
