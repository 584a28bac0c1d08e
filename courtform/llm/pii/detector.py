"""Train the PII detector, detect PII spans and redact them."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    expr,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from courtform.functions.binding import let
from courtform.llm.arrays import prefix_scan
from courtform.llm.corpus import unused_column_name, text_or_empty
from courtform.llm.pii import boosting
from courtform.llm.pii.candidates import KINDS, candidates, may_contain_pii
from courtform.llm.pii.rules import STRICT_RULES, find_strict_spans

ALL_PII_KINDS = (*STRICT_RULES, *KINDS)


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_detector(
    labelled: DataFrame,
    max_candidates: int = 50_000,
    precision: float = 0.98,
    num_trees: int = 60,
    max_depth: int = 5,
    learning_rate: float = 0.4,
) -> PiiDetector:
    """Train a detector on rows of ``text`` and labelled PII ``spans`` (kind, start and end).

    A candidate is positive if it exactly matches a span. At most ``max_candidates`` are sampled by
    text hash. A quarter of the texts is held out to calibrate probabilities and choose per-kind
    thresholds that achieve ``precision``. Raises ValueError if there are no candidates.
    """
    candidates_df = labelled.select(
        xxhash64("text").alias("draw"), "spans", inline(candidates(text_or_empty()))
    )
    is_positive = exists(
        "spans",
        lambda span: (span["kind"] == col("kind"))
        & (span["start"] == col("start"))
        & (span["end"] == col("end")),
    )
    examples_df = candidates_df.select(
        "draw", "kind", "features", is_positive.eqNullSafe(True).alias("label")
    )
    sample = examples_df.orderBy(*examples_df.columns).take(max_candidates)
    if not sample:
        raise ValueError("the labelled texts hold nothing that a generator proposes")
    text_hashes, kinds, features, labels = map(np.array, zip(*sample))

    held_out = text_hashes % 4 == 0
    trees = boosting.fit_trees(
        features[~held_out], labels[~held_out], num_trees, max_depth, learning_rate
    )
    scores = boosting.predict_margins(trees, features[held_out])
    kinds, labels = kinds[held_out], labels[held_out]
    slope, intercept = boosting.fit_calibration(scores, labels)
    probs = boosting.sigmoid(slope * scores + intercept)
    thresholds = {
        kind: boosting.find_precision_threshold(
            precision, probs[kinds == kind], labels[kinds == kind]
        )
        for kind in KINDS
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def detect_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a ``spans`` column with kind, start, exclusive end (in code points) and probability.

    Spans are sorted by kind (in `ALL_PII_KINDS` order), then start. Strict rule matches are always
    kept. A candidate is kept if it meets its kind's threshold and is not nested in another accepted
    span; for identical ranges, the highest probability wins. Null or empty text has no spans. Rows
    are processed independently, regardless of length or duplicates. An existing ``spans`` column is
    overwritten, and empty input yields no rows.
    """
    text = text_or_empty()
    candidates_col = unused_column_name(documents, "found")
    margin = boosting.margin_sql(detector.trees, "candidate.features")
    scored = expr(f"""transform({candidates_col}, candidate -> struct(
            candidate.kind AS kind, candidate.start AS start, candidate.end AS end,
            1 / (1 + exp(-({detector.slope!r}D * {margin} + {detector.intercept!r}D)))
                AS probability))""")
    thresholds = map_from_arrays(
        lit(list(detector.thresholds)), lit(list(detector.thresholds.values()))
    )
    accepted = F.filter(
        scored, lambda span: span["probability"] >= thresholds[span["kind"]]
    )
    spans = _sort_by_kind(_drop_nested_spans(concat(find_strict_spans(text), accepted)))
    return (
        documents.withColumn(
            candidates_col, when(may_contain_pii(text), candidates(text))
        )
        .withColumn("spans", when(isnull(candidates_col), array()).otherwise(spans))
        .drop(candidates_col)
    )


def redact(documents: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with placeholders for their kinds, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """

    def replace_spans(spans: Column, max_ends: Column, characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            label = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), label),
            )

        suffix = slice_text(array_max(max_ends), size(characters))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    # Use a character array: a slice finds its start in constant time, whereas a substring does not.
    characters = split("text", "")
    redacted = _with_running_max_end(
        col("spans"),
        lambda spans, max_ends: let(
            characters, lambda chars: replace_spans(spans, max_ends, chars)
        ),
    )
    return documents.withColumn(
        "text", when(size("spans") > 0, redacted).otherwise(col("text"))
    )


def is_strict(span: Column) -> Column:
    return span["kind"].isin(*STRICT_RULES)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in an earlier span by position. Strict rule matches are always kept."""

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: is_strict(span)
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return _with_running_max_end(spans, drop_nested)


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with the spans sorted by position and the running maximum of their ends."""
    return let(
        _sort_by_position(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda ends: func(sorted_spans, ends),
        ),
    )


def _sort_by_position(spans: Column) -> Column:
    return _sort_spans(
        spans, lambda s: [s["start"], -s["end"], -s["probability"], _kind_rank(s)]
    )


def _sort_by_kind(spans: Column) -> Column:
    return _sort_spans(spans, lambda span: [_kind_rank(span), span["start"]])


def _kind_rank(span: Column) -> Column:
    return array_position(lit(list(ALL_PII_KINDS)), span["kind"])


def _sort_spans(spans: Column, order: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(spans, lambda span: struct(*order(span), span.alias("span")))
    return transform(sort_array(keyed), lambda entry: entry["span"])
