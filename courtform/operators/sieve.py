"""Bloom filtering of a wide table by a key set too large to broadcast, without a table shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

from courtform.operators.frames import with_keys, without_keys

# Maximum number of 64-bit words to broadcast, and the number of bits each key sets in its word.
MAX_WORDS = 2_000_000
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of keys, stored as a table of bounded size and applied by broadcast join.

    There are no false negatives, and null is treated like any other key. The false positive rate
    grows as the filter fills up, but rows with the same key always pass or fail together.
    """

    key: tuple[str, ...]
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Build a filter for rows whose key columns match ``keys`` in name and type."""
        return cls.of_hashes(tuple(keys.columns), keys.select(xxhash64(*keys.columns)))

    @classmethod
    def of_hashes(cls, key: tuple[str, ...], hashes: DataFrame) -> Self:
        """Build a filter from a single-column DataFrame of ``xxhash64`` key hashes."""
        word_index, bitmask = _place("_hash")
        by_word = hashes.toDF("_hash").groupBy(word_index.alias("_word"))
        return cls(key, by_word.agg(bit_or(bitmask).alias("_bits")))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._join(rows, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, bitmask = _place(f"xxhash64({', '.join(self.key)})")
        might_contain = (col("_word") == word_index) & (
            col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return rows.join(broadcast(self.words), might_contain, how)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `with_keys` keeps, plus any false positives, without shuffling them."""
    return _build_bloom_filter(rows, keys).passing(rows)


def with_many_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `with_keys`, shuffling only the Bloom filter matches. Scans ``keys`` twice."""
    return with_keys(prefilter_by_keys(rows, keys), keys)


def without_many_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `without_keys`, shuffling only the Bloom filter matches. Scans both inputs twice."""
    bloom_filter = _build_bloom_filter(rows, keys)
    return bloom_filter.ruled_out(rows).unionByName(
        without_keys(bloom_filter.passing(rows), keys)
    )


def transform_flagged_keys(
    rows: DataFrame,
    key: Sequence[str],
    is_flagged: Column,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``transform(rows)`` for a per-key transform that leaves most keys unchanged.

    The aggregate ``is_flagged`` is evaluated per key hash, so only hashes and candidate rows are
    shuffled. It must be true for every key that ``transform`` would change, even when key hashes
    collide. ``rows`` is scanned three times.
    """
    by_hash = rows.groupBy(xxhash64(*key).alias("_hash"))
    flagged_df = by_hash.agg(is_flagged.alias("_is_in_doubt")).filter("_is_in_doubt")
    bloom_filter = BloomFilter.of_hashes(tuple(key), flagged_df.select("_hash"))
    return bloom_filter.ruled_out(rows).unionByName(
        transform(bloom_filter.passing(rows))
    )


def _build_bloom_filter(rows: DataFrame, keys: DataFrame) -> BloomFilter:
    """Build a filter from ``keys`` cast to the types in ``rows``, since hashes depend on type."""
    casts = {
        name: col(name).try_cast(rows.schema[name].dataType) for name in keys.columns
    }
    return BloomFilter.of(keys.withColumns(casts))


def _place(key_hash: str) -> tuple[Column, Column]:
    """Return a key's word index (from high hash bits) and bitmask (six low bits per position)."""
    *low_bits, high_bits = (
        f"shiftrightunsigned({key_hash}, {6 * i})" for i in range(_BITS_PER_KEY + 1)
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int({position} & 63))" for position in low_bits
    )
    return expr(f"{high_bits} % {MAX_WORDS}"), expr(bitmask_sql)
