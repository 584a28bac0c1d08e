"""Remove substrings that also occur in an earlier document, using level-wise doubling.

A window of words can only be a duplicate if every shorter window inside it is (Karp, Miller and
Rosenberg, 1972). The search therefore starts with short windows. Only the duplicated ones are
doubled in length and looked up again, until no candidates remain or they reach the full length.
Longer substrings are covered by overlapping full windows.

At each level, a full window is represented by one of its subwindows, called its core. The initial
core is the subwindow with the minimum hash (the minimizer). It is extended to the right if it fits,
and otherwise to the left. This depends only on the full window's words, so equal windows have equal
cores and no duplicate is missed. Adjacent windows usually share a core, which keeps all levels but
the last small.

Windows are compared by 128-bit digests of their words, so the lookups do not shuffle any text.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    lit,
    size,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from courtform.llm.batches import split_batches, get_utf8_buffers
from courtform.llm.characters import splitmix64
from courtform.llm.corpus import row_key, unused_column_name, text_or_empty
from courtform.llm.words import WordOffsets
from courtform.sources.scratch import materialize

WINDOW_WORDS = 50
INITIAL_CORE_LENGTH = 13
WHITE_SPACE = b" \t\n\v\f\r"

MAX_BROADCAST_BYTES = 64 << 20

# A document's marks form a bitmap: bit i of block b marks the window starting at word 64b + i.
_BLOCK_BITS = 64
_MARKED_DOCUMENT_BYTES, _BLOCK_BYTES = 128, 16
_MAX_CACHED_CORES = 1 << 14
_LOOKUP_SCHEMA = "doc_id long, text_hash long, block long, bits long, high long, low long, known boolean"
_REMOVAL_SCHEMA = "text binary, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    first_length: int = INITIAL_CORE_LENGTH,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words found in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, so the first document containing a substring keeps all its
    occurrences. A substring is removed with its trailing whitespace, and all other bytes are
    preserved. Also adds ``n_words``, ``n_removed`` and ``removed`` (word spans, end exclusive),
    overwriting existing columns with those names.

    Null and empty texts are unchanged and have no words. Null ids sort last, and different texts
    with the same id are ordered by hash. Duplicate rows count as one document and get the same
    result. Texts are never truncated, other columns are preserved, and empty input produces empty
    output. The result does not depend on ``first_length``.
    """

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_windows(texts: pa.Array, marks: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "marks": marks})
        return pa.concat_arrays(
            [_remove_marked_windows(chunk, window) for chunk in split_batches([batch])]
        )

    temp_col = unused_column_name(documents, "marks")
    key = _choose_document_key(documents)
    marks = _find_duplicate_windows(documents, key, window, first_length)
    marked = _join_marks(documents, key, marks, temp_col, "left")
    result = col(temp_col)
    output_cols = {
        field: result[field] for field in ("n_words", "n_removed", "removed")
    }
    text = coalesce(result["text"].cast("string"), "text")
    cleaned = marked.withColumn(temp_col, remove_windows(text_or_empty(), result))
    return cleaned.withColumns({"text": text, **output_cols}).drop(temp_col)


def get_core_lengths(first_length: int, window: int) -> list[int]:
    """Return the core length in words at each level, doubling up to a maximum of ``window``."""
    if min(first_length, window) < 1:
        raise ValueError("a window needs at least one word")
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _choose_document_key(documents: DataFrame) -> Column:
    """Return `row_key`, with the text hash zeroed if ``doc_id`` is already unique.

    Every lookup row includes its document's key, and hashes do not compress.
    """
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return row_key().withField("text_hash", lit(0).cast("long"))
    return row_key()


def _find_duplicate_windows(
    documents: DataFrame, key: Column, window: int, first: int
) -> DataFrame:
    """Return the ``key`` and marks of each document that shares windows with an earlier one.

    After the first level, only documents that still have candidate windows are read.
    """
    lengths = get_core_lengths(first, window)
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    marks = _survivors(texts, key, lengths[:1], window)
    for level in range(2, len(lengths) + 1):
        if marks.isEmpty():
            break
        texts = _join_marks(texts.drop("marks"), key, marks, "marks", "inner")
        if level < len(lengths):
            texts = materialize(texts)
        marks = _survivors(texts, key, lengths[:level], window)
    return marks


def _survivors(
    texts: DataFrame, key: Column, lengths: Sequence[int], window: int
) -> DataFrame:
    """Mark the windows whose core, extended to ``lengths[-1]`` words, occurs in another document.

    At full length, the match must be in an earlier document. At shorter lengths, the first document
    containing the core also remains a candidate.
    """
    keyed = texts.withColumn("key", key).drop("doc_id").select("key.*", "*").drop("key")
    document_order = asc_nulls_last("doc_id"), "text_hash"
    # The emitted lookups depend on the batching, so a retried task must produce the same batches.
    sorted_texts = keyed.sortWithinPartitions(*document_order)
    lookups = sorted_texts.mapInArrow(
        partial(_generate_lookups, lengths=lengths, window=window), _LOOKUP_SCHEMA
    )
    by_core = Window.partitionBy("high", "low")
    document_rank = dense_rank().over(by_core.orderBy(*document_order))
    ranked = lookups.withColumn("holder", document_rank)
    if lengths[-1] < window:
        ranked = ranked.withColumn("holder", F.max("holder").over(by_core))
    blocks = (
        ranked.filter("known OR holder > 1")
        .groupBy("doc_id", "text_hash", "block")
        .agg(bit_or("bits").alias("bits"))
    )
    # A document has at most one block for every 64 of its words.
    bitmaps = blocks.groupBy(struct("doc_id", "text_hash").alias("row_key")).agg(
        sort_array(collect_list(struct("block", "bits"))).alias("marks")
    )
    return materialize(
        bitmaps.selectExpr("row_key", "struct(marks.block, marks.bits) AS marks")
    )


def _join_marks(
    rows: DataFrame, key: Column, marks: DataFrame, name: str, how: str
) -> DataFrame:
    """Join the marks as column ``name``, broadcasting them if they fit to avoid shuffling texts.

    The marks are materialized, so adaptive query execution can split skewed keys in a shuffle join.
    """
    join_key = unused_column_name(rows, "row_key")
    estimated_bytes = F.sum(
        _MARKED_DOCUMENT_BYTES + _BLOCK_BYTES * size("marks.bits").cast("long")
    )
    renamed_marks = marks.toDF(join_key, name)
    if (marks.agg(estimated_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        renamed_marks = broadcast(renamed_marks)
    return (
        rows.withColumn(join_key, key).join(renamed_marks, join_key, how).drop(join_key)
    )


def _generate_lookups(
    batches: Iterable[pa.RecordBatch], lengths: Sequence[int], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each core's digest and the windows it represents. Input must be sorted earliest first.

    Only the first document in a batch to contain a core emits a lookup for it, once per block
    regardless of how often it occurs. Windows in later documents are ``known`` matches and are keyed
    by their own document instead. The most frequent shared cores are cached across batches, so a
    task emits roughly one lookup for a substring that occurs in most documents.
    """
    cached_digests = np.empty((0, 2), np.int64)
    for batch in _deduplicate_sorted_batches(split_batches(batches)):
        words = WordOffsets.of(*get_utf8_buffers(batch["text"]), WHITE_SPACE)
        is_first_level = len(lengths) == 1
        starts = (
            words.run_starts(window)
            if is_first_level
            else _get_marked_starts(batch["marks"], words)
        )
        if not len(starts):
            continue
        core_starts = _find_core_starts(words, starts, lengths, window)
        is_new = np.diff(core_starts, prepend=-1) != 0
        digests = _compute_digests(words, core_starts[is_new], lengths[-1])
        core_idx = np.cumsum(is_new) - 1
        digest_ids, first_rows, is_shared = _find_first_occurrences(
            digests, words.texts[starts[is_new]], cached_digests
        )
        cached_digests = _most_frequent_digests(
            digests[is_shared], digest_ids[is_shared]
        )
        lookup_ids = np.where(
            first_rows[core_idx] < words.texts[starts], -1, digest_ids[core_idx]
        )
        order = np.argsort(lookup_ids, kind="stable")
        starts = starts[order]
        core_idx = core_idx[order]
        lookup_ids = lookup_ids[order]

        rows = words.texts[starts]
        block, bit = np.divmod(starts - words.borders[rows], _BLOCK_BITS)
        group_starts = np.flatnonzero(
            np.diff([rows, block, lookup_ids], prepend=-1).any(axis=0)
        )
        is_duplicate = lookup_ids[group_starts] < 0
        core_idx = core_idx[group_starts]
        doc_id, text_hash = (
            batch.select(["doc_id", "text_hash"]).take(rows[group_starts]).columns
        )
        block_key = np.stack(
            [text_hash.to_numpy() ^ doc_id.fill_null(0).to_numpy(), block[group_starts]]
        )
        high, low = np.where(is_duplicate, block_key, digests[core_idx].T)
        yield pa.record_batch(
            {
                "doc_id": doc_id,
                "text_hash": text_hash,
                "block": block[group_starts],
                "bits": np.bitwise_or.reduceat(1 << bit, group_starts),
                "high": high,
                "low": low,
                "known": is_shared[core_idx] if lengths[-1] < window else is_duplicate,
            }
        )


def _deduplicate_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted batches by ``doc_id`` and ``text_hash``."""
    keys = [None]
    for batch in batches:
        keys = [
            keys[-1],
            *zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist()),
        ]
        if len(
            deduplicated := batch.filter(
                [key != previous for previous, key in pairwise(keys)]
            )
        ):
            yield deduplicated


def _find_core_starts(
    words: WordOffsets, starts: np.ndarray, lengths: Sequence[int], window: int
) -> np.ndarray:
    """Return the core start of each window in ``starts``, after extending through ``lengths``."""
    prefix_sums = np.cumsum(np.r_[np.uint64(0), words.hashes()])
    hashes = splitmix64(prefix_sums[lengths[0] :] - prefix_sums[: -lengths[0]])
    # Pack the position into the low bits so the minimum also gives the argmin (leftmost on ties).
    min_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for prev_len, next_len in pairwise(get_core_lengths(1, window - lengths[0] + 1)):
        min_hashes = np.minimum(
            min_hashes[: prev_len - next_len], min_hashes[next_len - prev_len :]
        )
    core_starts = (min_hashes[starts] & 0xFFFFFFFF).view(np.int64)
    for prev_len, next_len in pairwise(lengths):
        fits_right = core_starts + next_len <= starts + window
        core_starts = np.where(
            fits_right,
            core_starts,
            np.maximum(core_starts + prev_len - next_len, starts),
        )
    return core_starts


def _compute_digests(words: WordOffsets, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` words at each of ``starts``, returning each digest as two int64s."""
    content, offsets = words.spaced
    spans = zip(offsets[starts].tolist(), offsets[starts + length].tolist())
    digest_bytes = b"".join(
        [xxh3_128_digest(content[begin:end]) for begin, end in spans]
    )
    return np.frombuffer(digest_bytes, "<i8").reshape(-1, 2)


def _find_first_occurrences(
    digests: np.ndarray, rows: np.ndarray, cached_digests: np.ndarray
) -> list[np.ndarray]:
    """Return each digest's id, the first row containing it, and whether multiple rows share it.

    ``rows`` must be in ascending order. The ``cached_digests`` are assigned to row -1.
    """
    digests = np.r_[cached_digests, digests]
    rows = np.r_[np.full(len(cached_digests), -1), rows]
    packed = pa.Array.from_buffers(
        pa.binary(16), len(digests), [None, pa.py_buffer(digests)]
    )
    digest_ids = packed.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(digest_ids, return_index=True)
    first_rows = rows[first_indices][digest_ids]
    is_shared = np.bincount(digest_ids, first_rows < rows)[digest_ids] > 0
    return [
        values[len(cached_digests) :] for values in (digest_ids, first_rows, is_shared)
    ]


def _most_frequent_digests(digests: np.ndarray, digest_ids: np.ndarray) -> np.ndarray:
    _, first_indices, counts = np.unique(
        digest_ids, return_index=True, return_counts=True
    )
    return digests[
        first_indices[np.argsort(-counts, kind="stable")[:_MAX_CACHED_CORES]]
    ]


def _get_marked_starts(marks: pa.StructArray, words: WordOffsets) -> np.ndarray:
    """Return the starting word index of each marked window, in ascending order."""
    blocks, bits = marks.flatten()
    rows = np.repeat(np.arange(len(marks)), pc.list_value_length(blocks).fill_null(0))
    is_set = np.unpackbits(bits.flatten().to_numpy().view(np.uint8), bitorder="little")
    block_idx, bit = np.divmod(np.flatnonzero(is_set), _BLOCK_BITS)
    return (words.borders[rows] + _BLOCK_BITS * blocks.flatten().to_numpy())[
        block_idx
    ] + bit


def _remove_marked_windows(batch: pa.RecordBatch, window: int) -> pa.StructArray:
    """Return each cleaned text (null if unchanged), with its word counts and removed spans."""
    utf8, text_offsets = get_utf8_buffers(batch["text"])
    words = WordOffsets.of(utf8, text_offsets, WHITE_SPACE)
    starts = _get_marked_starts(batch["marks"], words)
    rows = words.texts[starts]
    is_span_start = (np.diff(starts, prepend=0) > window) | (
        np.diff(rows, prepend=-1) != 0
    )
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window
    rows = rows[is_span_start]

    next_word_offsets = np.r_[words.begins, len(utf8)][span_ends]
    removed_ranges = np.stack(
        [
            words.begins[span_starts],
            np.minimum(next_word_offsets, text_offsets[rows + 1]),
        ],
        axis=1,
    )
    run_lengths = np.diff(np.r_[0, removed_ranges.ravel(), len(utf8)])
    cleaned_utf8 = utf8[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(rows, np.arange(len(text_offsets)))
    cleaned_offsets = (
        text_offsets - np.r_[0, np.cumsum(run_lengths[1::2])][span_offsets]
    )
    texts = [
        cleaned_utf8[begin:stop].tobytes() if num_spans else None
        for (begin, stop), num_spans in zip(
            pairwise(cleaned_offsets), np.diff(span_offsets)
        )
    ]

    spans = [span_starts - words.borders[rows], span_ends - words.borders[rows]]
    columns = {
        "text": pa.array(texts, pa.binary()),
        "n_words": np.diff(words.borders),
        "n_removed": np.diff(
            np.r_[0, np.cumsum(span_ends - span_starts)][span_offsets]
        ),
        "removed": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
