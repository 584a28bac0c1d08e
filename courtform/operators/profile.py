"""Data profiling with per-column summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    inline,
    stddev_samp,
    struct,
)
from pyspark.sql.types import DataType, NumericType, StringType

from courtform.operators.frames import create_local_df
from courtform.operators.quantiles import (
    QUARTILES,
    compute_exact_quartiles,
    quartile_brackets,
)
from courtform.schemas import build_schema
from courtform.sources.scratch import materialize


def columns_of_type(rows: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns whose type is ``data_type`` or a subclass of it."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, data_type)
    ]


def describe_numbers(rows: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    columns = columns_of_type(rows, NumericType)
    numeric_df = materialize(
        rows.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    )
    values_df = _unpivot_values(numeric_df, columns)
    summary_df = materialize(
        values_df.groupBy("column_name").agg(
            count("*").alias("value_count"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            quartile_brackets("value").alias("brackets"),
        )
    )
    bracketed_df = values_df.join(
        broadcast(summary_df.select("column_name", "brackets")), "column_name"
    )
    quartiles_df = compute_exact_quartiles(bracketed_df, ["column_name"], "brackets")
    profile_df = summary_df.join(quartiles_df, "column_name")
    return _fill_missing_columns(columns, profile_df, ["value_count"]).select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_text(rows: DataFrame) -> DataFrame:
    """Compute count, distinct count and mode (the smallest value on ties) per string column."""
    columns = columns_of_type(rows, StringType)
    counts_df = _unpivot_values(rows, columns).groupBy("column_name", "value").count()
    summary_df = counts_df.groupBy("column_name").agg(
        F.sum("count").alias("value_count"),
        count("*").alias("distinct_values"),
        F.min(struct(-col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    return _fill_missing_columns(
        columns, summary_df, ["value_count", "distinct_values", "top_count"]
    )


def null_profile(rows: DataFrame) -> DataFrame:
    """Return each column's type and non-null, null and empty-string counts in a single pass."""
    string_cols = columns_of_type(rows, StringType)

    def build_stats_sql(name: str, data_type: DataType) -> str:
        empty_count_sql = f"count_if(`{name}` = '')" if name in string_cols else "0L"
        type_name = data_type.typeName().removesuffix("_ntz")
        return (
            f"struct('{name}' AS column_name, '{type_name}' AS data_type,"
            f" count(`{name}`) AS non_null_rows, count(*) - count(`{name}`) AS null_rows,"
            f" {empty_count_sql} AS empty_rows)"
        )

    stats_sql = ", ".join(
        build_stats_sql(field.name, field.dataType) for field in rows.schema
    )
    return rows.selectExpr(f"array({stats_sql}) AS entries").select(inline("entries"))


def audit_keys(rows: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return one row with duplicate key statistics and the day after the latest ``date_col``."""
    per_key_df = rows.groupBy(key).agg(
        count("*").alias("copies"), F.max(date_col).alias("last_day")
    )
    return per_key_df.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS distinct_keys",
        "coalesce(sum(copies - 1), 0) AS surplus_rows",
        "count_if(copies > 1) > 0 AS has_duplicates",
        "date_add(max(last_day), 1) AS next_load_date",
    )


def _unpivot_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )


def _fill_missing_columns(
    columns: Sequence[str], summary_df: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Add a summary row for each column with no non-null values, with ``count_cols`` set to 0."""
    names_df = create_local_df(
        summary_df.sparkSession, zip(columns), build_schema(["column_name"])
    )
    return names_df.join(broadcast(summary_df), "column_name", "left").fillna(
        0, count_cols
    )
