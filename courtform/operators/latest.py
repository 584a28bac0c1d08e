"""Deduplicate tables by keeping the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, row_number, xxhash64

from courtform.operators.sieve import BloomFilter
from courtform.sources.scratch import materialize

# Maximum number of key hashes (8 bytes each) to broadcast.
MAX_BROADCAST_HASHES = 2_000_000


def keep_latest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows per key by descending ``order``, with nulls last.

    Spark also applies the limit within each task before the shuffle, so a hot key shuffles only
    ``count`` rows per task.
    """
    window = Window.partitionBy(*key).orderBy(*(desc(name) for name in order))
    ranked_df = rows.withColumn("_rank", row_number().over(window))
    return ranked_df.filter(f"_rank <= {count}").drop("_rank")


def get_load_order_columns(
    rows: DataFrame, key: Sequence[str], load_time_col: str = "load_datetime"
) -> list[str]:
    """Return the load time column, then the other non-key columns as deterministic tiebreakers."""
    return [
        load_time_col,
        *(name for name in rows.columns if name != load_time_col and name not in key),
    ]


@dataclass(frozen=True)
class DuplicateKeys:
    """The hashes of a table's duplicate keys.

    Most keys in a raw table are unique. Finding duplicates shuffles eight bytes per key, after
    which only their rows need to be shuffled and sorted. Hash collisions only cause extra work,
    so the result is exact. If there are too many hashes to broadcast, the Bloom filter in
    ``sieve`` is used instead.
    """

    key: tuple[str, ...]
    hashes: DataFrame
    row_count: int
    hash_count: int
    sieve: BloomFilter | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> Self:
        """Find duplicates by counting rows per key hash, reading only the key columns."""
        observation = Observation()
        counts_df = rows.groupBy(xxhash64(*key).alias("_key_hash")).count()
        observed_df = counts_df.observe(
            observation,
            expr("coalesce(sum(count), 0) AS row_count"),
            expr("count_if(count > 1) AS hash_count"),
        )
        hashes_df = materialize(observed_df.filter("count > 1").drop("count"))
        duplicates = cls(tuple(key), hashes_df, **observation.get)
        if duplicates.hash_count <= MAX_BROADCAST_HASHES:
            return duplicates
        return replace(
            duplicates, sieve=BloomFilter.of_hashes(duplicates.key, hashes_df)
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be duplicated."""
        return self.sieve.passing(rows) if self.sieve else self._join(rows, "left_semi")

    def confirmed(self, rows: DataFrame) -> DataFrame:
        """Return the `candidates` whose key is actually duplicated, excluding false positives."""
        key_window = Window.partitionBy(*self.key).orderBy(*self.key).rowsBetween(-1, 1)
        counted_df = self.candidates(rows).withColumn(
            "_neighbours", F.count("*").over(key_window)
        )
        return counted_df.filter("_neighbours > 1").drop("_neighbours")

    def resolve(self, rows: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
        """Deduplicate by key, keeping the last row by ``order`` (the latest load by default)."""
        if not self.hash_count:
            return rows
        latest_df = keep_latest(
            self.candidates(rows),
            self.key,
            order or get_load_order_columns(rows, self.key),
        )
        unique_df = (
            self.sieve.ruled_out(rows) if self.sieve else self._join(rows, "left_anti")
        )
        return unique_df.unionByName(latest_df)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            broadcast(self.hashes), xxhash64(*self.key) == col("_key_hash"), how
        )
