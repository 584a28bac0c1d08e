"""Detect licences by hashing their canonical text.

Canonicalization ignores differences in case, whitespace, punctuation, copyright statements and
equivalent spellings, broadly following the SPDX matching guidelines. Any other change in wording
changes the hash, so a modified licence never matches the original. Only built-in DataFrame
functions are used.
"""

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from courtform.functions.binding import let
from courtform.llm.arrays import prefix_scan
from courtform.llm.corpus import text_or_empty
from courtform.llm.license_texts import KNOWN_TEXTS
from courtform.operators.frames import create_local_df
from courtform.operators.lookup import LookupTable
from courtform.schemas import TEXT, build_typed_schema
from courtform.sources.scratch import materialize

# Spelling variants, matched as substrings, mapped to their canonical forms.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# A copyright statement consists of a marker, years and a holder. Requiring a symbol or year after
# "copyright" avoids matching wrapped licence text that happens to start a line with that word.
_COPYRIGHT_MARKER = (
    r"copyright:? *+(?:©|\(c\))|^[^\p{L}\p{N}\n©(]*+"
    r"(?:copyright:? *+(?=[0-9]{4}|[<\[{]y)|©|\(c\) *+(?=[0-9]{4}))"
)
_YEARS = r"[-–,0-9 \t]*+"
# The holder name runs to the end of the line or sentence (ignoring periods after initials), or to
# the start of the licence terms. If none occurs within twelve words, no holder is matched.
_TERMS_BEGIN = (
    r"all rights reserved|(?:distributed|licen[cs]ed|released) under"
    r"|permission|redistribution|see |spdx|this |use of"
)
_SENTENCE_END = r"\S++(?<=[.;!?])(?<![\s.]\p{L}\.)(?: *+<[^\s>]*+>)?"
_HOLDER = rf"(?:\S++[ \t]*+){{0,11}}?(?:(?=\r?$|{_TERMS_BEGIN})|{_SENTENCE_END})"
COPYRIGHT_STATEMENT = f"(?m)(?:{_COPYRIGHT_MARKER}){_YEARS}(?:{_HOLDER})?"

# A span of sentences is looked up only if its prefix matches that of a catalog text.
MAX_CATALOG_TEXTS = 20_000
_PREFIX_LENGTH = 16
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog of common licences and notices as ``license`` and ``text``."""
    rows = [(spdx_id, text) for spdx_id, texts in KNOWN_TEXTS.items() for text in texts]
    return create_local_df(spark, rows, build_typed_schema(license=TEXT, text=TEXT))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from a directory of text files, each named after its licence."""
    files_df = spark.read.text(directory, wholetext=True)
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(license_name.alias("license"), col("value").alias("text"))


def scan_licenses(documents: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Find the licences in ``catalog_df`` that each document matches or contains in full.

    Joins to the catalog on the hash of the whole document and of every span of complete lines or
    sentences with the same prefix and length as a catalog text. Matches nested in a longer match
    are dropped. Returns ``doc_id``, ``canonical_sha256`` (the hash of the whole canonical text),
    ``is_license_text`` (whether that hash is in the catalog), ``licenses`` (all matched licences,
    sorted) and ``license`` (the longest match, with ties going to the name that sorts last, or null
    if nothing matched).

    Rows are deduplicated by id and canonical text. Null and empty texts in either input never
    match. Texts are never truncated, other columns are ignored, and empty ``documents`` give an
    empty result. Raises ``ValueError`` if the catalog has more than `MAX_CATALOG_TEXTS` texts.
    """
    hashed_catalog_df = materialize(_hash_catalog(catalog_df))
    document_span = struct(
        lit(0).alias("start"),
        lit(2**31 - 1).alias("end"),
        col("entire").alias("digest"),
    )
    spans = _find_candidate_spans(
        array_remove(split("lines", "\n"), ""), _sizes_by_prefix(hashed_catalog_df)
    )
    spans_df = (
        documents.select("doc_id", _canonical_lines().alias("lines"))
        .select(
            "doc_id",
            _digest(_join_lines(col("lines"))).alias("entire"),
            spans.alias("runs"),
        )
        .select("doc_id", "entire", inline_outer(array_append("runs", document_span)))
    )
    is_match = col("license").isNotNull()
    is_full_text = col("digest") == col("entire")
    match = struct("start", (-col("end")).alias("longest_first"), "end", "license")
    matches = _drop_nested_matches(col("matches"))
    match_lengths = transform(
        matches, lambda m: struct(m["end"] - m["start"], m["license"].alias("license"))
    )
    return (
        LookupTable(hashed_catalog_df.select("license", "digest"), ["digest"])
        .join(spans_df)
        .filter(is_match | is_full_text)
        .groupBy("doc_id", col("entire").alias("canonical_sha256"))
        .agg(
            bool_or(is_match & is_full_text).alias("is_license_text"),
            sort_array(collect_set(when(is_match, match))).alias("matches"),
        )
        .withColumn("licenses", sort_array(array_distinct(matches["license"])))
        .withColumn("license", array_max(match_lengths)["license"])
        .drop("matches")
    )


def _hash_catalog(catalog_df: DataFrame) -> DataFrame:
    """Compute each text's digest, size and prefix, both with and without "all rights reserved"."""
    lines_df = catalog_df.select("license", _canonical_lines().alias("lines"))
    variants = explode(array(replace("lines", lit("\n")), _join_lines(col("lines"))))
    texts_df = lines_df.select("license", variants.alias("text")).filter(
        "license IS NOT NULL AND text != ''"
    )
    return texts_df.select(
        "license",
        _digest(col("text")).alias("digest"),
        length("text").alias("size"),
        substring("text", 1, _PREFIX_LENGTH).alias("opening"),
    ).distinct()


def _sizes_by_prefix(hashed_catalog_df: DataFrame) -> dict[str, set[int]]:
    """Group catalog text sizes by prefix, truncating all prefixes to the same length."""
    rows = hashed_catalog_df.select("opening", "size").take(MAX_CATALOG_TEXTS + 1)
    if len(rows) > MAX_CATALOG_TEXTS:
        raise ValueError(f"the catalog has more than {MAX_CATALOG_TEXTS} texts")
    sizes_by_prefix = {}
    min_size = min((row.size for row in rows), default=0)
    for prefix, size in rows:
        sizes_by_prefix.setdefault(prefix[:min_size], set()).add(size)
    return sizes_by_prefix


def _find_candidate_spans(
    lines: Column, sizes_by_prefix: dict[str, set[int]]
) -> Column:
    """Return the start, end and digest of each span matching a catalog text's prefix and size.

    Every element of ``lines`` must be non-empty.
    """
    prefix_length = max(map(len, sizes_by_prefix), default=0)
    size_lookup = from_json(
        lit(json.dumps(sizes_by_prefix, default=sorted)), "map<string, array<int>>"
    )

    def find_prefix_matches(line_prefixes: Column) -> Column:
        def lookup_prefix(_line_prefix: Column, index: Column) -> Column:
            prefix = substring(
                array_join(F.slice(line_prefixes, index + 1, prefix_length), ""),
                1,
                prefix_length,
            )
            return struct(index.alias("at"), size_lookup[prefix].alias("sizes"))

        return F.filter(
            transform(line_prefixes, lookup_prefix),
            lambda match: match["sizes"].isNotNull(),
        )

    def build_span(
        texts: Column, end_offsets: Column, index: Column, size: Column
    ) -> Column:
        start = coalesce(get(end_offsets, index - 1), lit(0))
        # Lines are non-empty, so a span of `size` characters covers at most `size` lines.
        line_count = array_position(
            F.slice(end_offsets, index + 1, size), start + size
        ).cast("int")
        digest = _digest(array_join(F.slice(texts, index + 1, line_count), "")).alias(
            "digest"
        )
        bounds = start.alias("start"), (start + size).alias("end")
        return when(line_count > 0, struct(*bounds, digest))

    def build_spans(texts: Column, prefix_matches: Column) -> Column:
        def expand_match(end_offsets: Column, match: Column) -> Column:
            return transform(
                match["sizes"],
                lambda size: build_span(texts, end_offsets, match["at"], size),
            )

        lengths = when(
            F.size(prefix_matches) > 0, transform(texts, lambda text: length(text))
        )
        candidates = let(
            prefix_scan(lengths),
            lambda end_offsets: transform(
                prefix_matches, partial(expand_match, end_offsets)
            ),
        )
        return array_compact(flatten(candidates))

    def find_spans(texts: Column) -> Column:
        line_prefixes = transform(texts, lambda text: substring(text, 1, prefix_length))
        return let(let(line_prefixes, find_prefix_matches), partial(build_spans, texts))

    return let(lines, find_spans)


def _drop_nested_matches(matches: Column) -> Column:
    """Drop matches contained in a longer match. Input must be sorted by start, longest first."""

    def span_key(match: Column) -> Column:
        return struct(match["end"].alias("end"), (-match["start"]).alias("earliness"))

    return let(
        prefix_scan(transform(matches, span_key), greatest),
        lambda running_max: F.filter(
            matches, lambda match, i: span_key(match) == get(running_max, i)
        ),
    )


def _canonical_lines() -> Column:
    """Normalize each line and sentence to lowercase letters and digits with canonical spellings."""

    def strip_copyrights(text: Column) -> Column:
        has_marker = (
            text.contains("copyright") | text.contains("©") | text.contains("(c)")
        )
        return when(
            has_marker, regexp_replace(text, COPYRIGHT_STATEMENT, "\n")
        ).otherwise(text)

    text = let(lower(text_or_empty()), strip_copyrights)
    for variant, canonical in {"&": "and", ". ": "\n", **EQUIVALENT_SPELLINGS}.items():
        text = replace(text, lit(variant), lit(canonical))
    normalized = regexp_replace(replace(text, lit(" ")), r"[^\p{L}\p{N}\n]+", "")
    return regexp_replace(normalized, r"copyright(\n*)owner", "copyright$1holder")


def _join_lines(lines: Column) -> Column:
    """Concatenate lines, removing "all rights reserved" unless it is the entire text.

    Alongside other text, the phrase is treated as part of the copyright statement.
    """
    return let(
        replace(lines, lit("\n")),
        lambda text: when(text == _ALL_RIGHTS_RESERVED, text).otherwise(
            replace(text, lit(_ALL_RIGHTS_RESERVED))
        ),
    )


def _digest(text: Column) -> Column:
    return sha2(text, 256)
