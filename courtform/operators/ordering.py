"""Global row numbering and top-N ranking without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from courtform.operators.frames import create_local_df
from courtform.schemas import INT, LONG, build_typed_schema
from courtform.sources.scratch import materialize


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by ``order``, which must be a total ordering.

    Rows are range-partitioned, then materialized because the range boundaries are sampled. Each
    partition is numbered independently and offset by the row count of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    # Collects only one row per shuffle partition.
    partition_sizes = dict(sorted(partitioned_df.groupBy("_range").count().collect()))
    offsets_df = create_local_df(
        df.sparkSession,
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)),
        build_typed_schema(_range=INT, _offset=LONG),
    )
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(*order))
    joined_df = partitioned_df.join(broadcast(offsets_df), "_range")
    return joined_df.select(
        *df.columns, (col("_offset") + local_row_number).alias(output_col)
    )


def rank_top_n(
    df: DataFrame, order: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with a 1-based rank."""
    other_cols = [column for column in df.columns if column not in order]
    ranking = sort_array(collect_list(struct(*order, *other_cols)))
    top_n_df = df.orderBy(*order).limit(n).agg(ranking.alias("_ranking"))
    ranked_df = top_n_df.select(posexplode("_ranking")).selectExpr(
        "col.*", f"pos + 1 AS `{output_col}`"
    )
    return ranked_df.select(*df.columns, output_col)
