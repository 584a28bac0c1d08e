"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Each text is represented as a bag of hashed word n-grams. Separators are collapsed to single spaces,
so an n-gram is a span between two spaces. One regex per n-gram length finds these spans using
overlapping matches, and their bytes are hashed directly with CRC-32 without building a token list.

Feature extraction dominates the cost, so it runs once and the bucket indices are materialized.
Bucket counts and log ratios are fixed-size arrays; the only other data shuffled is one narrow row
per document.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    desc,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from courtform.llm.batches import python_values
from courtform.llm.corpus import (
    filter_by_row_keys,
    row_key,
    unused_column_name,
    text_or_empty,
)
from courtform.operators.ordering import with_global_row_number
from courtform.sources.scratch import materialize

NUM_BUCKETS = 10_000
MAX_NGRAM_LENGTH = 2
SAMPLE_PERCENT = 25
MIN_WORDS = 20
SEED = 7

# Log ratios, weights and scores are fixed-point natural logs (thousandths), so sums are exact.
SCALE = 1000

# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def compute_importance_weights(
    documents: DataFrame,
    target_df: DataFrame,
    buckets: int = NUM_BUCKETS,
    longest: int = MAX_NGRAM_LENGTH,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``row_key`` for each row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Features are all n-grams of 1 to ``longest`` words. Each hash bucket gets the log ratio of its
    relative frequency in ``target_df`` to that in ``documents``, with add-one smoothing. The weight
    is the mean log ratio of a document's features, rounded down, or 0 if it has no features.

    Null or empty texts in either input have no features, and an empty target is treated as a
    uniform distribution. All rows are counted, including duplicates and rows with a null id. Texts
    are never truncated, other columns are ignored, and empty ``documents`` give an empty result.
    """
    if buckets < 1 or longest < 1:
        raise ValueError("features need at least one bucket and one word")
    featurize = partial(_with_features, buckets=buckets, longest=longest)
    features_df = materialize(
        featurize(documents.select(row_key().alias("row_key"), "text"))
    )
    log_ratios = _log_ratios(
        _count_features_by_bucket(features_df, buckets),
        _count_features_by_bucket(featurize(target_df.select("text")), buckets),
    )

    @arrow_udf("long")
    def mean_log_ratio(features: pa.Array) -> pa.Array:
        bags = (
            np.frombuffer(bag, _bucket_dtype(buckets))
            for bag in python_values(features)
        )
        return pa.array(
            [log_ratios[bag].sum() // max(len(bag), 1) for bag in bags], pa.int64()
        )

    weight = mean_log_ratio("features").alias("weight")
    return features_df.select(
        "row_key.doc_id", "n_words", "n_features", weight, "row_key"
    )


def rank_for_sampling(
    weights_df: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add or replace ``score`` and ``rank`` on the output of `compute_importance_weights`.

    The score is the weight plus Gumbel noise derived only from the seed and id, so the top scores
    form a reproducible sample without replacement. Among rows with at least ``min_words`` words,
    the top ``percent`` percent (rounded down) are ranked from 1. All other rows get a null rank.

    Ties are broken by ascending id, then text hash. A null id gets the same noise as an empty id
    and sorts last in ties. Duplicate rows are ranked separately. Empty input gives an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"cannot draw {percent} percent of the documents")
    # A unique tiebreaker avoids skew by spreading heavily duplicated rows across ranking tasks.
    tiebreaker_col = unused_column_name(weights_df, "serial")
    scored_df = materialize(
        weights_df.drop("rank").withColumns(
            {
                "score": col("weight") + _gumbel_noise(seed),
                tiebreaker_col: monotonically_increasing_id(),
            }
        )
    )
    is_eligible = col("n_words") >= min_words
    sample_size = scored_df.filter(is_eligible).count() * percent // 100
    sort_keys = [
        desc("score"),
        asc_nulls_last("doc_id"),
        col("row_key.text_hash"),
        col(tiebreaker_col),
    ]
    ranked_df = with_global_row_number(scored_df.filter(is_eligible), sort_keys, "rank")
    eligible_df = ranked_df.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return eligible_df.union(
        scored_df.filter(~is_eligible).withColumn("rank", lit(None))
    ).drop(tiebreaker_col)


def filter_sampled_documents(documents: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Return the documents ranked by `rank_for_sampling`, unchanged.

    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_row_keys(documents, ranked_df.filter("rank IS NOT NULL"))


def ngram_patterns(longest: int) -> list["regex.Pattern"]:
    """Compile one regex per n-gram length, matching that many space-delimited words."""
    return [
        regex.compile(b"(?<= )%b(?= )" % b" ".join([b"[^ ]+"] * length))
        for length in range(1, longest + 1)
    ]


def ngram_checksums(
    text: bytes, patterns: list["regex.Pattern"]
) -> tuple[int, np.ndarray]:
    """Return the text's word count and the CRC-32 of each n-gram matched by `ngram_patterns`."""
    normalized = b" %b " % text.translate(_NORMALIZATION_TABLE)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    matches = chain.from_iterable(
        pattern.finditer(normalized, overlapped=True, concurrent=False)
        for pattern in patterns
    )
    checksums = np.fromiter(map(zlib.crc32, map(regex.Match.group, matches)), np.int64)
    return normalized.count(b" ") - 1, checksums


def _with_features(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """Replace ``text`` with ``n_words``, ``n_features`` and the binary-packed ``features``."""

    @arrow_udf("n_words long, n_features long, features binary")
    def extract_features(encoded_texts: pa.Array) -> pa.Array:
        patterns, rows = ngram_patterns(longest), []
        for text in python_values(encoded_texts):
            word_count, checksums = ngram_checksums(text, patterns)
            features = (checksums % buckets).astype(_bucket_dtype(buckets))
            rows.append((word_count, len(features), features.tobytes()))
        fields = {
            "n_words": pa.int64(),
            "n_features": pa.int64(),
            "features": pa.binary(),
        }
        return pa.array(rows, pa.struct(fields))

    features_df = texts.withColumn(
        "text", extract_features(text_or_empty().cast("binary"))
    )
    return features_df.select("*", "text.*").drop("text")


def _count_features_by_bucket(features_df: DataFrame, buckets: int) -> list[int]:
    """Count features per bucket, pre-aggregating so each task emits at most one row per bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            packed = b"".join(python_values(batch["features"]))
            counts += np.bincount(
                np.frombuffer(packed, _bucket_dtype(buckets)), minlength=buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "total": counts[counts > 0]}
        )

    partial_counts_df = features_df.select("features").mapInArrow(
        count_partition, "bucket long, total long"
    )
    bucket_counts = dict(partial_counts_df.groupBy("bucket").sum("total").collect())
    return [bucket_counts.get(bucket, 0) for bucket in range(buckets)]


def _log_ratios(source: list[int], target: list[int]) -> np.ndarray:
    source_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (source, target)
    )
    ratios = (
        (t + 1) * source_total / ((s + 1) * target_total)
        for s, t in zip(source, target)
    )
    return np.array([floor(SCALE * log(ratio)) for ratio in ratios], np.int64)


def _gumbel_noise(seed: int) -> Column:
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    hash_value = conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * ln(-ln((hash_value + 0.5) / 2**32)))


def _bucket_dtype(buckets: int) -> np.dtype:
    return np.min_scalar_type(buckets - 1).newbyteorder("<")
