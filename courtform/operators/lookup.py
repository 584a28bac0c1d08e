"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

# Lookup rows are at most a few hundred bytes each, so this many can safely be broadcast.
MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 1_000_000


class LookupTable:
    """A narrow table with one row per ``key``, counted once to choose a join strategy.

    Small tables are broadcast. Large tables use a shuffle join, with each hot key salted in
    proportion to its row count. Both sides may be scanned twice, so they should be cheap to read.
    """

    def __init__(self, lookup_df: DataFrame, key: Sequence[str]):
        self._table = lookup_df
        self._key = key
        self._is_small = lookup_df.count() <= MAX_BROADCAST_ROWS

    def join(self, rows: DataFrame, how: str = "left", **renames: str) -> DataFrame:
        """Apply ``renames`` to the lookup table's columns, including keys, then join ``rows``."""
        lookup_df = self._table.withColumnsRenamed(renames)
        join_keys = [renames.get(name, name) for name in self._key]
        if self._is_small:
            return rows.join(broadcast(lookup_df), join_keys, how)
        if rows.isStreaming:
            # Streams cannot be counted up front. Adaptive query execution splits skewed batches.
            return rows.join(lookup_df, join_keys, how)
        return _salted_join(rows, lookup_df, join_keys, how)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join to a table too wide or expensive to count and broadcast, salting any hot keys.

    The table is scanned once, and keeps its partitioning unless ``rows`` contains a hot key.
    """
    if _find_hot_keys(rows, key).isEmpty():
        return rows.join(lookup_df, list(key), how)
    return _salted_join(rows, lookup_df, key, how)


def _find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that needs more than one salt."""
    # The limit caps the broadcast size. Keys beyond it are still joined, just without salting.
    return (
        rows.groupBy(xxhash64(*key).alias("_popular"))
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_popular")
        .limit(MAX_BROADCAST_ROWS)
    )


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    hot_keys_df = broadcast(_find_hot_keys(rows, key))
    left_df, right_df = (
        df.join(hot_keys_df, xxhash64(*key) == col("_popular"), "left")
        for df in (rows, lookup_df)
    )
    num_salts = coalesce("_salts", lit(1))
    # The partition ID spreads out identical rows. Unlike a random salt, it is stable on task retry.
    row_salt = pmod(xxhash64(*rows.columns, spark_partition_id()), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df = left_df.select(*rows.columns, row_salt.alias("_salt"))
    replicated_df = right_df.select(*lookup_df.columns, all_salts.alias("_salt"))
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")
