"""Build pushdown predicates from small key sets to enable Parquet data skipping.

A join is not pushed down to the scan, but an IN list is. The reader checks it against the
statistics, dictionaries and Bloom filters of each row group and page before reading any rows.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit, octet_length, when

# Longer IN lists would skip little data and slow down query planning.
MAX_LISTED_VALUES = 1_000
_MAX_VALUE_BYTES = 1_000


def build_in_filter(values_df: DataFrame, *columns: str) -> Column | None:
    """Build an IN predicate matching any string column in ``columns`` against ``values_df``.

    ``values_df`` has a single column. Return None if it has too many distinct values, or if any
    is null or too long.
    """
    # A SQL string passes the list to Spark in one call. Hex encoding avoids escaping the values.
    hex_value = when(
        octet_length(values_df[0]) <= _MAX_VALUE_BYTES, F.hex(values_df[0])
    )
    in_list = [
        value
        for (value,) in values_df.select(hex_value)
        .distinct()
        .take(MAX_LISTED_VALUES + 1)
    ]
    if len(in_list) > MAX_LISTED_VALUES or None in in_list:
        return None
    if not in_list:
        return lit(False)
    literals = ", ".join(f"string(X'{value}')" for value in sorted(in_list))
    return expr(" OR ".join(f"{column} IN ({literals})" for column in columns))


def build_in_filter_or_true(values_df: DataFrame, *columns: str) -> Column:
    """Build a prefilter for an exact join using `build_in_filter`, falling back to literal true."""
    condition = build_in_filter(values_df, *columns)
    return lit(True) if condition is None else condition


def find_sparse_groups(rows: DataFrame, group: Column, column: str) -> list:
    """Return the groups with the fewest distinct ``column`` values that all fit in one IN list."""
    sizes_df = rows.groupBy(group.alias("group")).agg(
        count_distinct(column).alias("size")
    )
    smallest = sizes_df.sort("size", "group").take(MAX_LISTED_VALUES)
    running_totals = accumulate(row.size for row in smallest)
    return [
        row.group
        for row, total in zip(smallest, running_totals)
        if total <= MAX_LISTED_VALUES
    ]
