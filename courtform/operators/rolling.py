"""Run lengths and weighted moving averages over an ordered window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, row_number, struct, when

from courtform.schemas import average_columns, incoming_columns

# Optional column holding the precomputed run length of rows whose history precedes the window.
KNOWN_RUN_LENGTH_COL = "_known_run"


def with_run_length(
    df: DataFrame, window: WindowSpec, column: str, output_col: str
) -> DataFrame:
    """Add each row's 1-based position in its run of consecutive equal values of ``column``.

    Rows with a value in `KNOWN_RUN_LENGTH_COL` keep it, and later rows continue counting from it.
    """
    known_length = (
        col(KNOWN_RUN_LENGTH_COL) if KNOWN_RUN_LENGTH_COL in df.columns else lit(None)
    )
    position = col("_run_position")
    continues_run = (position > 1) & col(column).eqNullSafe(col("_run_previous"))
    run_offset = coalesce(position - known_length, when(~continues_run, position - 1))
    numbered_df = df.withColumns(
        {
            "_run_position": row_number().over(window),
            "_run_previous": F.lag(column).over(window),
        }
    )
    run_length = position - last(run_offset, ignorenulls=True).over(window)
    return numbered_df.withColumn(output_col, run_length.cast("int")).drop(
        "_run_position", "_run_previous"
    )


def with_weighted_averages(
    df: DataFrame, window: WindowSpec, columns: Sequence[str], size: int
) -> DataFrame:
    """Add ``wma_<size>_<column>`` and the previous row's value as ``incoming_wma_<size>_<column>``.

    The last ``size`` values are weighted from 1 (oldest) to ``size``. The average is null if any
    is missing. Columns are packed into one struct, so only ``size`` lags are needed regardless of
    the column count. Terms are summed oldest first, so results do not depend on where a history
    is split.
    """
    if size < 1:
        raise ValueError(f"an average needs at least one game, not {size}")
    lags = {
        f"_lag{offset}": F.lag("_values", offset).over(window)
        for offset in reversed(range(size))
    }
    total_weight = size * (size + 1) // 2

    def build_wma_sql(column: str) -> str:
        terms = (
            f"{weight}D * {lag}.`{column}`" for weight, lag in enumerate(lags, start=1)
        )
        return f"({' + '.join(terms)}) / {total_weight}D"

    wma_cols = average_columns(size, columns)
    lagged_df = df.withColumn("_values", struct(*columns)).withColumns(lags)
    wma_df = lagged_df.selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(
            f"{build_wma_sql(column)} AS `{name}`"
            for column, name in zip(columns, wma_cols)
        ),
    )
    col_pairs = zip(incoming_columns(size, columns), wma_cols)
    return wma_df.withColumns(
        {
            incoming_col: F.lag(wma_col).over(window)
            for incoming_col, wma_col in col_pairs
        }
    )
