"""Helpers for creating, aligning, filtering and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers on the executors."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to ``schema`` by name. Missing columns become null; extras raise an error."""
    extra_cols = sorted(set(rows.columns) - set(schema.names))
    if extra_cols:
        raise ValueError(
            f"columns that the table does not have: {', '.join(extra_cols)}"
        )
    return rows.to(schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Semi join ``rows`` on all columns of ``keys``. Return all rows if ``keys`` is None."""
    return rows if keys is None else _filter_by_keys(rows, keys, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` on all columns of ``keys``. This is the complement of `with_keys`."""
    return _filter_by_keys(rows, keys, "left_anti")


def repartition_for_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan of few files across all cores before expensive per-row work.

    Text compresses so well that a single split can take minutes to parse. A scan with at least
    one partition per core is returned unchanged, so large inputs incur no extra shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *partition_cols)


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``."""
    prefixed_df = keys.toDF(*(f"_key_{name}" for name in keys.columns))
    return rows.join(
        prefixed_df, [expr(f"{name} <=> _key_{name}") for name in keys.columns], how
    )
