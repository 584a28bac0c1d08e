"""Point-in-time (as-of) lookups by key and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, last

from courtform.operators.frames import union_by_name
from courtform.operators.latest import keep_latest


def lookup_as_of(
    history_df: DataFrame,
    requests_df: DataFrame,
    key: str,
    date_col: str,
    tiebreakers: Sequence[str],
    value_col: str,
) -> DataFrame:
    """For each distinct key and date requested, return the latest value strictly before that date.

    ``tiebreakers`` orders history rows with the same date. ``value_col`` must be non-null in
    ``history_df``. Requests with no earlier value are dropped. Both sides are first deduplicated
    by key and date, so even a skewed key adds at most two rows per date to the window.
    """
    daily_df = keep_latest(history_df, [key, date_col], tiebreakers).select(
        key, date_col, value_col
    )
    lookup_keys_df = requests_df.select(key, date_col).filter(isnotnull(key)).distinct()
    events_df = union_by_name([daily_df, lookup_keys_df]).withColumn(
        "_is_answer", isnotnull(value_col)
    )
    requests_first = Window.partitionBy(key).orderBy(date_col, "_is_answer")
    filled_df = events_df.withColumn(
        value_col, last(value_col, ignorenulls=True).over(requests_first)
    )
    return filled_df.filter(~col("_is_answer") & isnotnull(value_col)).drop(
        "_is_answer"
    )
