"""Compute exact quartiles without buffering a whole column in one task as ``percentile`` does."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    lit,
    percentile_approx,
    when,
    width_bucket,
)

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# The sketch's relative rank error is at most 1 / _ACCURACY. Brackets extend several times that
# far on each side of a quartile, so they always contain the two values used to interpolate it.
_ACCURACY = 20_000
_MARGIN = 4 / _ACCURACY
_BLOCKS_PER_BRACKET = 1024


def compute_quartiles_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute count, min, max and interpolated quartiles per group of (``value``, ``count``) rows.

    Each group is processed in a single task, so use this only for low-cardinality values such as
    scores. For continuous columns, use `compute_exact_quartiles`.
    """
    return _interpolate_quartiles(
        _with_running_counts(counts_df, group_cols, "value"), group_cols
    )


def _with_running_counts(
    counts_df: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    running_count = F.sum("count").over(window.orderBy(order))
    total = F.sum("count").over(window)
    return counts_df.withColumns({"_through": running_count, "value_count": total})


def _interpolate_quartiles(
    ranked_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute min, max and interpolated quartiles per group from cumulative value counts."""
    ranked_df = ranked_df.withColumn("value", col("value").cast("double"))

    def value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col("value")))

    def interpolate(quantile: float) -> Column:
        position = (col("value_count") - 1) * quantile
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return ranked_df.groupBy(*group_cols, "value_count").agg(
        F.min("value").alias("min_value"),
        *(interpolate(quantile).alias(name) for name, quantile in QUARTILES.items()),
        F.max("value").alias("max_value"),
    )


def quartile_brackets(value_col: str) -> Column:
    """Build an aggregate of tight lower and upper bounds per quartile; null for small groups."""
    quantiles = [
        quantile + sign * _MARGIN for quantile in QUARTILES.values() for sign in (-1, 1)
    ]
    return when(
        count(value_col) > _ACCURACY, percentile_approx(value_col, quantiles, _ACCURACY)
    )


def compute_exact_quartiles(
    df: DataFrame, group_cols: Sequence[str], brackets_col: str
) -> DataFrame:
    """Compute exact quartiles of ``value``, given a column of each group's `quartile_brackets`.

    Values outside the brackets only affect ranks, so each is clamped to the next higher bracket
    bound (or the last bound, if it exceeds them all). This preserves order, and partial
    aggregation then leaves about a thousandth of the distinct values to shuffle. Those are ranked
    within equal-width blocks of each bracket, so only the block counts go to a single task.
    """
    value = col("value")
    clamped = get(brackets_col, 2 * len(QUARTILES) - 1)
    block_id = lit(0)
    for i in reversed(range(len(QUARTILES))):
        lower = get(brackets_col, 2 * i)
        upper = get(brackets_col, 2 * i + 1)
        clamped = when(value <= upper, greatest(value, lower)).otherwise(clamped)
        bucket = width_bucket(value, lower, upper, lit(_BLOCKS_PER_BRACKET))
        block_id += coalesce(bucket, lit(0))
    blocks_df = df.withColumn("value", coalesce(clamped, value)).withColumn(
        "_block", block_id
    )
    counts_df = blocks_df.groupBy(*group_cols, "_block", "value").count()

    block_sizes_df = counts_df.groupBy(*group_cols, "_block").agg(
        F.sum("count").alias("count")
    )
    offsets_df = _with_running_counts(block_sizes_df, group_cols, "_block").selectExpr(
        *group_cols, "_block", "_through - count AS _before", "value_count"
    )
    local_ranks_df = _with_running_counts(
        counts_df, [*group_cols, "_block"], "value"
    ).drop("value_count")
    ranked_df = local_ranks_df.join(offsets_df, [*group_cols, "_block"]).withColumn(
        "_through", expr("_before + _through")
    )
    return _interpolate_quartiles(ranked_df, group_cols).select(*group_cols, *QUARTILES)
