"""Compute means, covariances and correlations of many columns in a single pass."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    covar_pop,
    regr_sxy,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from courtform.operators.frames import create_local_df
from courtform.schemas import INT, TEXT, build_typed_schema


def explode_value_pairs(
    df: DataFrame,
    columns: Sequence[str],
    pairs: Sequence[tuple[int, int]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into non-null values ``x`` and ``y`` per column index pair ``i``, ``j``.

    Aggregate the result immediately, so that the exploded rows never leave the task that reads
    the input. A few aggregate expressions then replace hundreds of generated ones.
    """
    values_sql = ", ".join(f"double(`{column}`)" for column in columns)
    pairs_sql = ", ".join(f"struct({i}, {j})" for i, j in pairs)
    return (
        df.selectExpr(*group_cols, f"array({values_sql}) AS _values")
        .selectExpr("*", f"inline(array({pairs_sql})) AS (i, j)")
        .selectExpr(*group_cols, "i", "j", "_values[i] AS x", "_values[j] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )


def compute_pair_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute count, means, co-moment and correlation of columns ``i <= j``, ignoring nulls."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    return (
        explode_value_pairs(df, columns, pairs, group_cols)
        .groupBy(*group_cols, "i", "j")
        .agg(
            count("*").alias("pair_count"),
            avg("x").alias("x_mean"),
            avg("y").alias("y_mean"),
            F.min("x").alias("x_min"),
            F.max("x").alias("x_max"),
            regr_sxy("y", "x").alias("co_moment"),
            correlation("x", "y"),
        )
    )


def correlation(x: str, y: str) -> Column:
    """Build the ``correlation`` aggregate of two non-null columns; null if either is constant."""
    both_vary = (F.max(x) > F.min(x)) & (F.max(y) > F.min(y))
    pearson_r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(both_vary, pearson_r).alias("correlation")


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every ordered column pair over rows where both are non-null."""
    pairs_df = create_local_df(
        df.sparkSession,
        [
            (x_name, y_name, min(i, j), max(i, j))
            for i, x_name in enumerate(columns)
            for j, y_name in enumerate(columns)
        ],
        build_typed_schema(x_name=TEXT, y_name=TEXT, i=INT, j=INT),
    )
    return pairs_df.join(
        broadcast(compute_pair_moments(df, columns)), ["i", "j"], "left"
    ).selectExpr(
        "x_name", "y_name", "coalesce(pair_count, 0) AS pair_count", "correlation"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot `correlation_pairs` into a square matrix with one row and one column per variable."""
    pairs_df = correlation_pairs(df, columns).withColumnRenamed("x_name", "column_name")
    return (
        pairs_df.groupBy("column_name")
        .pivot("y_name", list(columns))
        .agg(F.max("correlation"))
    )
