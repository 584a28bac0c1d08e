"""Pack tokenized documents into training sequences using minimum bin slack.

Each document is split into full-window chunks and one remainder. Planning only needs a histogram of
chunk lengths, so the plan stays small regardless of corpus size. A subset-sum search finds the
pattern that best fills one window, and that pattern is repeated while enough chunks remain (Gupta
and Ho, 1999). Each chunk is then assigned a position by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from courtform.llm.corpus import valid_utf8_text, unused_column_name
from courtform.llm.groups import salt_hot_keys, with_exclusive_cumsum
from courtform.llm.tokenizer import Encoder
from courtform.operators.frames import create_local_df
from courtform.schemas import LONG, build_typed_schema

CAPACITY = 1024

_ID_TYPE = np.dtype("<u4")


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    special_tokens_as_text: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split into chunks of up to ``capacity`` ids.

    Each chunk has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian uint32). Null or empty text yields only the EOS token. Every row is
    tokenized, including duplicates and rows with a null id. Other columns are ignored, and empty
    input yields no chunks. ``special_tokens_as_text`` encodes special token strings as plain text.
    """
    encoder = Encoder(tokenizer_path, special_tokens_as_text)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_chunk_batch(
                batch["doc_id"], encoder.encode(batch["text"]), capacity, eos_id
            )
        pa.default_memory_pool().release_unused()

    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Placement depends only on ``doc_id``, ``start`` and ``length``; other columns pass through.
    Chunks that tie on all three get distinct positions, and hot keys (such as a null id) are salted
    across tasks by input order. Raises ValueError for a length outside 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and empty input yields no rows.
    """
    salt_col = unused_column_name(chunks, "serial")
    chunks = salt_hot_keys(chunks, ["doc_id", "start"], salt_col)
    is_valid_length = col("length").between(1, capacity)
    counts = dict(
        chunks.groupBy(when(is_valid_length, col("length"))).count().collect()
    )
    if None in counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    rank_col = unused_column_name(chunks, "rank")
    assignment_col = unused_column_name(chunks, "run")
    fields = (
        "length",
        "first_rank",
        "pieces",
        "per_window",
        "first_window",
        "first_offset",
    )
    schema = build_typed_schema(**dict.fromkeys(fields, LONG))
    # Safe to broadcast: each pattern (nearly) exhausts a length, so capacity bounds the plan size.
    assignments = create_local_df(
        chunks.sparkSession,
        _iter_rank_assignments(plan_windows(counts, capacity)),
        schema,
    )
    assignments = broadcast(
        assignments.select("length", struct(*fields).alias(assignment_col))
    )

    plan = col(assignment_col)
    index = col(rank_col) - plan["first_rank"]
    window_index = call_function("div", index, plan["per_window"])
    return (
        with_exclusive_cumsum(
            chunks, "length", ["doc_id", "start", salt_col], lit(1), rank_col
        )
        .join(assignments, "length")
        .filter((index >= 0) & (index < plan["pieces"]))
        .withColumn("sequence_id", plan["first_window"] + window_index)
        .withColumn(
            "offset", plan["first_offset"] + index % plan["per_window"] * plan["length"]
        )
        .drop(rank_col, assignment_col, salt_col)
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``tokens`` count, ordered ``pieces`` and concatenated ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two. Other columns are
    ignored, and empty input yields no rows.
    """
    chunk = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sort_array(collect_list(chunk)).alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded = rpad(
        ids, capacity * _ID_TYPE.itemsize, lit(np.array(pad_id, _ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def plan_windows(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (chunks per length) and window counts that cover ``counts`` exactly.

    Each window starts with the longest remaining chunk, which saves short chunks for filling gaps.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = find_best_packing(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_windows = min(
            remaining[length] // num_chunks for length, num_chunks in pattern.items()
        )
        for length, num_chunks in pattern.items():
            remaining[length] -= num_windows * num_chunks
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_windows


def find_best_packing(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths that best fills ``capacity``, preferring earlier lengths."""
    # Subset-sum bitset: bit n is set if some subset of the lengths seen so far sums to n.
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in counts.items():
        if reachable >> capacity:
            break
        history.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= reachable << length & capacity_mask

    total = reachable.bit_length() - 1
    pattern = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            pattern[length] += 1
    return pattern


def _iter_rank_assignments(
    plan: Iterable[tuple[Counter, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first window and first offset for each length in each pattern."""
    next_rank, first_window = Counter(), 0
    for pattern, num_windows in plan:
        offset = 0
        for length, per_window in sorted(pattern.items(), reverse=True):
            yield length, next_rank[
                length
            ], per_window * num_windows, per_window, first_window, offset
            next_rank[length] += per_window * num_windows
            offset += per_window * length
        first_window += num_windows


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, eos_id: int
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id).astype(
        _ID_TYPE, copy=False
    )
    doc_tokens = np.diff(doc_offsets) + 1
    num_chunks = -(-doc_tokens // capacity)
    doc_index = np.repeat(np.arange(len(num_chunks)), num_chunks)
    start = (
        np.arange(len(doc_index)) - (num_chunks.cumsum() - num_chunks)[doc_index]
    ) * capacity
    length = np.minimum(doc_tokens[doc_index] - start, capacity)
    byte_offsets = (np.r_[0, length.cumsum()] * _ID_TYPE.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(length), buffers).cast(
                pa.binary()
            ),
        }
    )
