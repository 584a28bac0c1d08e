"""Aggregations for histograms, violin plots and scatter plots."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    sqrt,
)

from courtform.operators.frames import create_local_df
from courtform.operators.lookup import LookupTable
from courtform.operators.moments import explode_value_pairs
from courtform.schemas import DOUBLE, INT, build_typed_schema
from courtform.sources.scratch import materialize

# Prevents floating-point error from pushing a value on a bin edge into the bin below.
_EDGE_TOLERANCE = 1e-9


def value_counts(df: DataFrame, columns: Sequence[str], count_col: str) -> DataFrame:
    """Count the rows for each distinct combination of values in ``columns``."""
    return df.groupBy(*columns).agg(F.count("*").alias(count_col))


def with_frequency(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Add the frequency of each row's value (null for nulls). Scans ``df`` more than once.

    Uses a join instead of a window, which would send all rows for a skewed value to one task.
    """
    counts_lookup = LookupTable(value_counts(df, [column], count_col), [column])
    return counts_lookup.join(df).select(*df.columns, count_col)


def histogram(df: DataFrame, column: str, bins: int, count_col: str) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant column
    gets a unit-width range centered on its value. With no non-null values, the result is empty.
    """
    values_df = df.select(col(column).cast("double").alias("value")).dropna()
    counts_df = materialize(values_df.groupBy("value").count())
    low, high = counts_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, bins = 0.0, 1.0, 0
    elif low == high:
        low, high = low - 0.5, high + 0.5

    def get_bin_edge(index: int) -> float:
        return low + (high - low) * index / bins

    edges_df = create_local_df(
        df.sparkSession,
        [(i, get_bin_edge(i - 1), get_bin_edge(i)) for i in range(1, bins + 1)],
        build_typed_schema(bin_no=INT, bin_low=DOUBLE, bin_high=DOUBLE),
    )
    # Multiply before dividing so that integer values are binned exactly.
    bin_no = least(floor((col("value") - low) * bins / (high - low)) + 1, lit(bins))
    bin_counts_df = counts_df.groupBy(bin_no.cast("int").alias("bin_no")).agg(
        F.sum("count").alias(count_col)
    )
    return edges_df.join(broadcast(bin_counts_df), "bin_no", "left").fillna(
        0, [count_col]
    )


def kernel_density(
    df: DataFrame, column: str, group_col: str, num_points: int = 100
) -> DataFrame:
    """Compute a Gaussian KDE of an integer column on an evenly spaced grid, per group.

    The bandwidth follows Scott's rule, and the grid extends two bandwidths past the min and max.
    Rows are pre-aggregated by value, so kernel evaluation cost is independent of the row count.
    Groups with only one distinct value are dropped.
    """
    group_window = Window.partitionBy(group_col)
    value = col("value")
    count = col("count")
    group_size = col("size")
    counts_df = (
        df.groupBy(group_col, col(column).cast("double").alias("value"))
        .count()
        .dropna()
    )
    stats_df = counts_df.withColumns(
        {
            "size": F.sum(count).over(group_window),
            "mean": F.sum(value * count).over(group_window)
            / F.sum(count).over(group_window),
            "low": F.min(value).over(group_window),
            "high": F.max(value).over(group_window),
        }
    ).filter("high > low")
    variance = F.sum(count * F.pow(value - col("mean"), 2)).over(group_window) / (
        group_size - 1
    )

    bandwidth = col("bandwidth")
    point = col("point")
    grid_min = col("low") - 2 * bandwidth
    grid_max = col("high") + 2 * bandwidth
    kernel = (
        exp(-F.pow((point - value) / bandwidth, 2) / 2)
        / bandwidth
        / math.sqrt(math.tau)
    )
    return (
        stats_df.withColumn("bandwidth", sqrt(variance) * F.pow(group_size, -0.2))
        .withColumn("point_no", explode(sequence(lit(1), lit(num_points))))
        .withColumn(
            "point",
            grid_min + (grid_max - grid_min) * (col("point_no") - 1) / (num_points - 1),
        )
        .groupBy(group_col, "point_no", "point")
        .agg(F.sum(kernel * count / group_size).alias("density"))
    )


def pair_grid(
    df: DataFrame, columns: Sequence[str], bins: int, count_col: str
) -> DataFrame:
    """Compute a 2D histogram for each pair of columns, omitting empty cells.

    Each column uses equal-width bins over its own range. A null excludes a row only from the
    pairs that involve that column.
    """
    columns = sorted(columns)
    numeric_df = materialize(
        df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    )
    ranges_df = numeric_df.selectExpr(
        *(f"array(min(`{name}`), max(`{name}`))" for name in columns)
    )

    def build_bin_expr(column: str, low: float | None, high: float | None) -> str:
        bin_index = f"floor({bins} * (`{column}` - {low}D) / ({high}D - {low}D) + {_EDGE_TOLERANCE}D)"
        bin_no = "1" if low == high else f"least({bin_index} + 1, {bins})"
        return f"if(`{column}` IS NULL, NULL, {bin_no}) AS `{column}`"

    binned_df = numeric_df.selectExpr(
        *(
            build_bin_expr(column, *bounds)
            for column, bounds in zip(columns, ranges_df.first())
        )
    )
    pairs_df = explode_value_pairs(
        binned_df, columns, list(combinations(range(len(columns)), 2))
    )
    return value_counts(pairs_df, ["i", "j", "x", "y"], count_col).select(
        get(lit(columns), "i").alias("x_name"),
        get(lit(columns), "j").alias("y_name"),
        col("x").cast("int").alias("x_bin"),
        col("y").cast("int").alias("y_bin"),
        count_col,
    )
