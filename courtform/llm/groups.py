"""Skew-tolerant alternatives to window aggregates. No group has to fit in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from courtform.llm.corpus import join_by_key, row_key, unused_column_name
from courtform.sources.scratch import materialize

Aggregation = tuple[Callable[[Column | str], Column], Column | str]

MAX_HOT_KEYS = 500_000


def with_group_totals(
    df: DataFrame, group_col: str, salt_by: str, **aggregations: Aggregation
) -> DataFrame:
    """Add aggregates over the non-null ``group_col`` to each row, e.g. ``bytes=(F.sum, "size")``.

    Groups are salted on ``salt_by``, and only one partial aggregate per salt is merged. Each
    function must therefore be able to merge its own results, as sum, min and max do. ``df`` is
    scanned twice.
    """
    salt_col = unused_column_name(df, "salt")
    salted = df.withColumn(salt_col, pmod(xxhash64(salt_by), shuffle_partitions(df)))
    subtotals = salted.groupBy(group_col, salt_col).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    group_window = Window.partitionBy(group_col)
    merged = subtotals.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(merged, [group_col, salt_col]).drop(salt_col)


def with_exclusive_cumsum(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive cumulative sum of ``weight`` within each non-null ``group_col``.

    A weight of 1 numbers the rows from 0. Rows are ordered by a hash of ``key_cols``, whose leading
    bits split each group into blocks; the result does not depend on the number of blocks. ``df``
    is scanned twice, but its other columns are shuffled only once.
    """
    block_col = unused_column_name(df, "block")
    offset_col = unused_column_name(df, "block_start")
    key_hash = xxhash64(*key_cols)
    blocked = df.withColumn(
        block_col, shiftright(key_hash, 64 - shuffle_partitions(df).bit_length())
    )
    block_weights = blocked.groupBy(group_col, block_col).agg(
        F.sum(weight).alias(offset_col)
    )
    block_cumsum = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(block_col)
    )
    block_offsets = block_weights.withColumn(offset_col, block_cumsum - col(offset_col))

    block_window = Window.partitionBy(group_col, block_col).orderBy(key_hash, *key_cols)
    row_cumsum = F.sum(weight).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = blocked.join(block_offsets, [group_col, block_col])
    return with_offsets.withColumn(
        output_col, col(offset_col) + row_cumsum - weight
    ).drop(block_col, offset_col)


def with_duplicate_index(
    documents: DataFrame, duplicate_keys: DataFrame, output_col: str
) -> DataFrame:
    """Number the rows of each ``row_key`` in ``duplicate_keys`` from 0. All other rows get 0.

    Identical rows have no column that can distribute them across tasks, so only the duplicates
    are materialized with unique row ids.
    """
    key_col = unused_column_name(documents, "row_key")
    row_id_col = unused_column_name(documents, "serial")
    duplicates = materialize(
        join_by_key(documents, duplicate_keys, "left_semi").withColumns(
            {key_col: row_key(), row_id_col: monotonically_increasing_id()}
        )
    )
    numbered = with_exclusive_cumsum(
        duplicates, key_col, [row_id_col], lit(1), output_col
    ).drop(key_col, row_id_col)
    unique_docs = join_by_key(documents, duplicate_keys, "left_anti")
    return unique_docs.withColumn(output_col, lit(0)).union(numbered)


def salt_hot_keys(df: DataFrame, key_cols: Sequence[str], salt_col: str) -> DataFrame:
    """Materialize ``df`` and add a unique salt to each row whose ``key_cols`` form a hot key.

    A hot key has at least two rows and more than 1 / `MAX_HOT_KEYS` of all rows, which bounds the
    number of hashes broadcast. Other rows get a null salt, so they do not depend on input order.
    """
    salted = materialize(df.withColumn(salt_col, monotonically_increasing_id()))
    hot_key_col = unused_column_name(salted, "crowd")
    key_hash = xxhash64(*key_cols)
    is_hot_key = col("count") > max(salted.count() // MAX_HOT_KEYS, 1)
    hot_keys = materialize(
        salted.groupBy(key_hash.alias(hot_key_col))
        .count()
        .filter(is_hot_key)
        .select(hot_key_col)
    )
    if hot_keys.isEmpty():
        return salted.withColumn(salt_col, lit(None).cast("long"))
    flagged = salted.join(broadcast(hot_keys), key_hash == col(hot_key_col), "left")
    return flagged.withColumn(
        salt_col, when(isnotnull(hot_key_col), col(salt_col))
    ).drop(hot_key_col)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
