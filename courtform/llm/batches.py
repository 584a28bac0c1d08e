"""Utilities for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 2 << 20

# UTF-8 bytes that can never start a whitespace character.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES` for the rest of the session.

    Spark's default of 10,000 rows is tens of megabytes of text. The JVM holds that off-heap, each
    worker holds several copies, and neither releases the memory between stages. The operators do
    not modify the session config, so a job that uses them should call this first.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges, each of weight at most ``limit`` excluding its last row."""
    chunk_ids = (np.cumsum(weights) - weights) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(weights)]
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into about `BATCH_BYTES` of ``text`` each, regardless of the session config."""
    for batch in batches:
        for start, end in split_ranges_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            yield batch[start:end]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group spans batches. Group size must be bounded."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def python_values(values: pa.Array) -> list:
    """Convert an array without nulls to a list, much faster than `pyarrow.Array.to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, including the end."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_boundary_mask(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that precede a word-start byte, plus one entry for the end."""
    mask = np.zeros(len(utf8) + 1, bool)
    spaces = np.flatnonzero(utf8[:-1] == 0x20)
    mask[spaces] = _IS_WORD_START[utf8[1:][spaces]]
    return mask


def map_words(
    texts: pa.Array, convert: Callable[[pa.Array], pa.Array]
) -> pa.LargeListArray:
    """Map each word to a list with ``convert`` and concatenate each text's lists in order.

    Texts are split before the spaces in `word_boundary_mask`, so every byte belongs to one word
    and a word may contain punctuation or line breaks. Each distinct word is converted only once,
    which avoids most of the work.
    """
    utf8, text_offsets = get_utf8_buffers(texts)
    is_boundary = word_boundary_mask(utf8)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(utf8)
    )
    encoded = words.dictionary_encode()
    converted = convert(encoded.dictionary).take(encoded.indices)
    offsets = converted.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
    return pa.LargeListArray.from_arrays(offsets, converted.values)
