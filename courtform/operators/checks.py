"""Data quality checks that keep incomplete rows out of stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


class DataQualityError(ValueError):
    """Raised when data fails an enforced quality check."""


def null_counts(columns: Sequence[str]) -> list[Column]:
    """Return a null-count aggregate for each column, aliased to the column's name."""
    return [expr(f"count_if(`{column}` IS NULL) AS `{column}`") for column in columns]


def build_null_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per required column with its null count and pass/fail status."""
    counts_df = df.agg(F.count("*").alias("rows_checked"), *null_counts(columns))
    return counts_df.unpivot(
        "rows_checked", list(columns), "column_name", "null_rows"
    ).selectExpr("column_name", "rows_checked", "null_rows", "null_rows = 0 AS passed")


def fail_on_nulls(dataset_name: str, nulls_by_column: Mapping[str, int]) -> None:
    """Raise `DataQualityError` if any column has a nonzero null count."""
    failures = [
        f"{column} ({count})" for column, count in nulls_by_column.items() if count
    ]
    if failures:
        raise DataQualityError(
            f"{dataset_name} has nulls in required columns: {', '.join(failures)}"
        )


def require_non_null(df: DataFrame, columns: Sequence[str], dataset_name: str) -> None:
    """Raise `DataQualityError` if any of ``columns`` contains a null."""
    fail_on_nulls(dataset_name, df.agg(*null_counts(columns)).first().asDict())


def fail_on_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with a sample row if ``violations_df`` is not empty."""
    sample_row = violations_df.first()
    if sample_row:
        raise DataQualityError(f"{message}, for example {sample_row.asDict()}")
