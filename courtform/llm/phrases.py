"""Exact frequent phrase counts using the two-pass SON algorithm (Savasere, Omiecinski, Navathe).

Documents are hash-partitioned into shards. A globally frequent phrase must reach a proportional
share of the minimum count in at least one shard. The first pass therefore mines each shard fully at
its local support threshold, and the second counts the union of those candidates over all documents.

The shard count is kept low, or local support would drop to one and prune nothing. A shard is thus
much larger than a task, so it is mined in slices by phrase hash, shuffling four bytes per hash. The
candidates are broadcast to the second pass as a bounded-size Bloom filter. Hash collisions and
false positives only add candidates, which are counted by their actual words, so results stay exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from courtform.llm.batches import python_values, split_batches, get_utf8_buffers
from courtform.llm.characters import splitmix64
from courtform.llm.corpus import row_key, text_or_empty
from courtform.llm.groups import shuffle_partitions
from courtform.llm.words import WordOffsets, make_byte_mask
from courtform.sources.scratch import materialize, scratch_scope

MIN_COUNT = 30
MAX_WORDS = 4
NUM_SHARDS = 4
UNKNOWN_LANGUAGE = "und"

# Phrases never span punctuation or line breaks. Spaces and tabs only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

# Each slice is sized to hold the hashes produced by this many bytes of text.
SLICE_TEXT_BYTES = 8 << 20
MAX_FILTER_BYTES = 64 << 20

_HASH_TYPE = np.dtype("<u4")
_HASH_BITS = 8 * _HASH_TYPE.itemsize
_HELD_HASHES = 1 << 23
# Each candidate sets three bits in one 64-bit filter cell, each indexed by six fingerprint bits.
_PROBE_SHIFTS = (0, 6, 12)
_CANDIDATES_PER_CELL = 2


def find_frequent_phrases(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Find phrases of up to ``max_words`` words with at least ``min_count`` occurrences per lang.

    Returns ``lang``, ``phrase`` (joined by single spaces), ``words`` (word count) and
    ``occurrences`` (including overlaps). The empty phrase is always included and holds the total
    word count for its language. Only ASCII letters are lowercased; other characters are unchanged.

    A null lang becomes ``und``, and null or empty text has no words. Every row is counted,
    including duplicates and rows with a null id. Text is never truncated, other columns are
    ignored, and input with no words yields no rows. The result does not depend on ``shards``.
    """
    if min(min_count, max_words, shards) < 1:
        raise ValueError(
            "the count, the words of a phrase and the shards must be at least 1"
        )
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(
        lang.alias("lang"),
        xxhash64(lang).alias("lang_hash"),
        text_or_empty().alias("text"),
        pmod(xxhash64(row_key()), shards).alias("shard"),
    )
    shard_sizes = dict(
        texts.groupBy("shard").agg(F.sum(octet_length("text"))).collect()
    )
    num_slices = max(
        sum(shard_sizes.values()) // (shards * SLICE_TEXT_BYTES) + 1,
        shuffle_partitions(texts),
    )
    miner = _PhraseMiner(
        max_words, num_slices, local_support_thresholds(min_count, shard_sizes)
    )

    with scratch_scope():
        bloom = _bloom_filter(
            materialize(_find_local_candidates(texts, miner).distinct())
        )
    count_fn = partial(
        miner.count, candidates=documents.sparkSession.sparkContext.broadcast(bloom)
    )
    partial_counts = texts.drop("shard").mapInArrow(
        count_fn, "lang string, phrase binary, words int, occurrences long"
    )
    totals = partial_counts.groupBy(
        "lang", col("phrase").cast("string").alias("phrase"), "words"
    ).agg(F.sum("occurrences").alias("occurrences"))
    return totals.filter((col("occurrences") >= min_count) | (col("words") == 0))


def local_support_thresholds(
    min_count: int, shard_sizes: dict[int, int]
) -> dict[int, int]:
    """Return each shard's support threshold, proportional to its size.

    A phrase below the threshold in every shard cannot reach ``min_count`` overall.
    """
    total = max(sum(shard_sizes.values()), 1)
    return {
        shard: max(-(-min_count * size // total), 1)
        for shard, size in shard_sizes.items()
    }


@dataclass(frozen=True)
class _PhraseMiner:
    """Map functions for both SON passes. A fingerprint is ``(slice_id << 32) | hash32``."""

    max_words: int
    slices: int
    supports: dict[int, int]

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash all phrases and pack the hashes into one row per batch, shard and slice."""
        for batch in split_batches(batches):
            words, rows = _tokenize_batch(batch)
            shard_offsets = batch["shard"].to_numpy()[rows] * self.slices << _HASH_BITS
            keys = [
                shard_offsets[starts] + fingerprints
                for starts, fingerprints in self._phrases(batch, words, rows)
            ]
            sorted_keys = _cap_duplicates(max(self.supports.values()), keys)
            boundaries = np.flatnonzero(np.diff(sorted_keys >> _HASH_BITS, prepend=-1))
            shard, slice_id = np.divmod(
                sorted_keys[boundaries] >> _HASH_BITS, self.slices
            )
            buffers = [
                part.tobytes()
                for part in np.split(sorted_keys.astype(_HASH_TYPE), boundaries)[1:]
            ]
            yield pa.record_batch(
                {
                    "shard": shard,
                    "slice": slice_id,
                    "hashes": pa.array(buffers, pa.binary()),
                }
            )

    def count(
        self, batches: Iterable[pa.RecordBatch], candidates: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-batch counts for each candidate phrase and for the empty phrase."""
        for batch in split_batches(batches):
            words, rows = _tokenize_batch(batch)
            langs = batch["lang"].dictionary_encode().take(rows)
            yield from _count_phrases(words, langs, np.arange(len(words)), 0)
            for length, (starts, fingerprints) in enumerate(
                self._phrases(batch, words, rows), 1
            ):
                yield from _count_phrases(
                    words,
                    langs,
                    starts[_might_contain(candidates.value, fingerprints)],
                    length,
                )

    def _phrases(
        self, batch: pa.RecordBatch, words: WordOffsets, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield phrase start indices and fingerprints for each length from 1 to ``max_words``."""
        hashes = words.hashes()
        rolling_hashes = batch["lang_hash"].to_numpy().view(np.uint64)[rows]
        for offset in range(self.max_words):
            rolling_hashes = splitmix64(
                rolling_hashes[: len(hashes[offset:])] + hashes[offset:]
            )
            starts = words.run_starts(offset + 1)
            yield starts, (rolling_hashes[starts] % (self.slices << _HASH_BITS)).view(
                np.int64
            )


def _find_local_candidates(texts: DataFrame, miner: _PhraseMiner) -> DataFrame:
    """Return locally frequent fingerprints, once per shard whose support threshold they meet."""

    def mine_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard, slice_id = (part.as_py() for part in key)
        support = miner.supports[shard]
        buffered = []
        free_slots = _HELD_HASHES
        for batch in batches:
            buffered.append(
                np.frombuffer(b"".join(python_values(batch["hashes"])), _HASH_TYPE)
            )
            free_slots -= len(buffered[-1])
            if free_slots < 0:
                buffered = [_cap_duplicates(support, buffered)]
                free_slots = _HELD_HASHES
        hashes = _cap_duplicates(support, buffered)
        shifted_hashes = hashes[support - 1 :]
        frequent = shifted_hashes[
            shifted_hashes == hashes[: len(shifted_hashes)]
        ].astype(np.int64)
        yield pa.record_batch({"fingerprint": frequent + (slice_id << _HASH_BITS)})

    phrase_hashes = texts.drop("lang").mapInArrow(
        miner.deal, "shard long, slice long, hashes binary"
    )
    return phrase_hashes.groupBy("shard", "slice").applyInArrow(
        mine_slice, "fingerprint long"
    )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[WordOffsets, np.ndarray]:
    """Tokenize the segments between `PHRASE_DELIMITERS`, returning words and their row indices."""
    utf8, row_offsets = get_utf8_buffers(pc.ascii_lower(batch["text"]))
    segment_offsets = np.sort(
        np.r_[row_offsets, np.flatnonzero(make_byte_mask(PHRASE_DELIMITERS)[utf8])]
    )
    words = WordOffsets.of(utf8, segment_offsets, PHRASE_DELIMITERS + WORD_DELIMITERS)
    return words, np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(words.begins, row_offsets))
    )


def _cap_duplicates(copies: int, arrays: list[np.ndarray]) -> np.ndarray:
    """Merge and sort, keeping at most ``copies`` of each value (enough to prove it frequent)."""
    values = np.concatenate(arrays)
    values.sort()
    keep_mask = np.ones(len(values), bool)
    keep_mask[copies:] = values[copies:] != values[:-copies]
    return values[keep_mask]


def _count_phrases(
    words: WordOffsets, langs: pa.DictionaryArray, starts: np.ndarray, length: int
) -> list[pa.RecordBatch]:
    """Count phrases by word ids, decoding only the distinct phrases back to text."""
    vocab, word_ids = words.vocabulary
    id_columns = {f"word{i}": word_ids[starts + i] for i in range(length)}
    ngrams = pa.table({"lang": langs.indices.take(starts), **id_columns})
    counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    empty_strings = pa.repeat(pa.scalar(b"", vocab.type), len(counts))
    decoded_words = [vocab.take(counts[name]) for name in id_columns] or [empty_strings]
    phrases = pc.binary_slice(
        pc.binary_join_element_wise(*decoded_words, empty_strings), 0, -1
    )
    return pa.table(
        {
            "lang": langs.dictionary.take(counts["lang"]),
            "phrase": phrases.cast(pa.binary()),
            "words": np.full(len(counts), length, np.int32),
            "occurrences": counts["count_all"],
        }
    ).to_batches()


def _bloom_filter(candidates: DataFrame) -> np.ndarray:
    """Build a bounded-size Bloom filter of the fingerprints, merging cells on the executors."""
    num_cells = (
        min(candidates.count() // _CANDIDATES_PER_CELL, MAX_FILTER_BYTES // 8 - 1) | 1
    )
    probes = (f"(1L << int((fingerprint >> {shift}) & 63))" for shift in _PROBE_SHIFTS)
    merged = candidates.groupBy((col("fingerprint") % num_cells).alias("cell")).agg(
        bit_or(expr(" | ".join(probes))).alias("bits")
    )
    cells = np.zeros(num_cells, np.int64)
    nonzero_cells = merged.toArrow()
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _might_contain(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bits = cells[fingerprints % len(cells)]
    probes = (bits >> (fingerprints >> shift & 63) for shift in _PROBE_SHIFTS)
    return reduce(np.bitwise_and, probes, 1).astype(bool)
