"""Partition documents into size-balanced shards, the leaves of a k-d tree over their metadata.

A node covering n shards is split along its widest dimension at the byte-weighted median (for odd n,
the nearest quantile that gives whole shards). All nodes of a level are split together by
iteratively refining histograms around each median, so only a few values per node are collected to
the driver. Similar documents are co-located, so readers filtering by language or source can skip
most shards.

Duplicate texts form a single point. If a large point falls on a median, it is assigned intact to
the nearer side, and the split boundary for small points shifts to compensate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from courtform.llm.corpus import row_key, unused_column_name, text_or_empty
from courtform.llm.groups import (
    with_group_totals,
    with_duplicate_index,
    with_exclusive_cumsum,
)
from courtform.operators.frames import create_local_df
from courtform.schemas import INT, LONG, build_typed_schema
from courtform.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 8
TARGET_BYTES = 1 << 30

# A position along a dimension has a cell index in its high bits and a tie-breaker in its low bits.
_CELLS, _TIE_BITS = 1 << 29, 32
_HISTOGRAM_BINS = 1024
# Points above this fraction of a shard are large (the `bulky` column). Oversized groups are salted
# into points of this size.
_SMALL_DOC_FRACTION = 0.05


class _SearchRange(NamedTuple):
    """Positions ``low`` to ``high``, of which ``wanted`` bytes belong left of a node's split."""

    shard: int
    dimension: int
    low: int
    high: int
    wanted: int


def shard_documents(
    documents: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Add ``size``, ``shard``, ``slot`` (consecutive from 0 within a shard) and ``oversized``.

    If ``shards`` is given, the target size is the total bytes divided by that count. ``size`` is
    the text's UTF-8 length (0 if null) plus 8 bytes. Numeric dimensions are ordered by value, with
    null and non-finite values first. Other dimensions are categorical, with null as a category.

    Duplicate texts are assigned to the shard of their first row, so a duplicate group that fits in
    a shard is never split. Rows of a group larger than both a shard and twice the largest document
    are flagged ``oversized`` and may span shards. Metadata ties are broken by hash. Duplicate rows
    are treated like any other duplicate texts, and each gets its own slot. Shards can be empty if
    there are few or very large rows. Existing columns with the four output names are overwritten.
    Empty input produces empty output.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive target or number of shards"
        )
    size = (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    coordinates = array(*(_coordinate(documents, name) for name in dimensions)).alias(
        "values"
    )
    key = unused_column_name(documents, "row_key")
    keyed, metadata = _assign_unique_keys(documents, key, size, coordinates)

    stats = (
        metadata.agg(
            F.max("size").alias("largest"),
            *_bounding_box_aggs("values", len(dimensions)),
        )
        .fillna(0)
        .first()
    )
    shards = shards or max(-(-stats.bytes // target_bytes), 1)
    shard_bytes = -(-stats.bytes // shards)
    max_group_bytes = max(shard_bytes, 2 * stats.largest)
    max_small_bytes = _SMALL_DOC_FRACTION * shard_bytes
    points = materialize(
        _to_scaled_points(
            metadata, stats.lows, stats.highs, max_group_bytes, max_small_bytes
        )
    )

    # Map each node, identified by its first shard, to its shard count.
    nodes = {0: shards}
    while nodes := {node: count for node, count in nodes.items() if count > 1}:
        points = materialize(
            _split_nodes(points, nodes, len(dimensions), max_small_bytes)
        )
        left = {node: count // 2 for node, count in nodes.items()}
        nodes = left | {
            node + left[node]: count - left[node] for node, count in nodes.items()
        }

    assignments = with_exclusive_cumsum(points, "shard", ["row_key"], lit(1), "slot")
    return (
        keyed.withColumn("size", size)
        .drop("shard", "slot", "oversized")
        .join(
            assignments.select(col("row_key").alias(key), "shard", "slot", "oversized"),
            key,
        )
        .drop(key)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with files and rows ordered by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_unique_keys(
    documents: DataFrame, key: str, *metadata_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with a unique ``key``, and a table of that key and ``metadata_cols``."""

    def with_metadata(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
        return keyed, materialize(
            keyed.select(col(key).alias("row_key"), *metadata_cols)
        )

    keyed, metadata = with_metadata(documents.withColumn(key, row_key()))
    duplicate_keys = materialize(
        metadata.groupBy("row_key").count().filter("count > 1").drop("count")
    )
    if duplicate_keys.isEmpty():
        return keyed, metadata
    index_col = unused_column_name(documents, "repeat")
    indexed = with_duplicate_index(documents, duplicate_keys, index_col)
    unique_key = row_key().withField("repeat", col(index_col))
    return with_metadata(indexed.withColumn(key, unique_key).drop(index_col))


def _coordinate(documents: DataFrame, name: str) -> Column:
    if not isinstance(documents.schema[name].dataType, NumericType):
        return xxhash64(name).cast("double")
    value = col(name).cast("double")
    return when(F.abs(value) < float("inf"), value)


def _bounding_box_aggs(column: str, num_dimensions: int) -> list[Column]:
    """Return aggregate expressions for the total bytes and each dimension's min and max."""
    axes = [col(column)[axis] for axis in range(num_dimensions)]
    return [
        F.sum("size").alias("bytes"),
        array(*map(F.min, axes)).alias("lows"),
        array(*map(F.max, axes)).alias("highs"),
    ]


def _to_scaled_points(
    metadata: DataFrame,
    lows: list,
    highs: list,
    max_group_bytes: int,
    max_small_bytes: float,
) -> DataFrame:
    """Compute each row's position per dimension, min-max scaled so that widths are comparable."""
    grouped = with_group_totals(
        metadata.withColumn("text_hash", col("row_key.text_hash")),
        "text_hash",
        "row_key",
        group_bytes=(F.sum, "size"),
        first=(F.min, struct("row_key", "values")),
    )
    group_bytes = col("group_bytes")
    num_salts = when(
        group_bytes > max_group_bytes, ceil(group_bytes / max_small_bytes)
    ).otherwise(1)
    salt = pmod(xxhash64("row_key"), num_salts)
    tie_breaker = shiftrightunsigned("text_hash", 65 - _TIE_BITS) + salt

    def scale_position(axis: int) -> Column:
        low = (lows[axis] or 0) / 2
        high = (highs[axis] or 0) / 2
        fraction = (col("first.values")[axis] / 2 - low) / (high - low or 1)
        return (
            shiftleft(coalesce(floor(fraction * _CELLS) + 1, lit(0)), _TIE_BITS)
            + tie_breaker
        )

    positions = array(*map(scale_position, range(len(lows)))).alias("positions")
    return grouped.select(
        *["row_key", "size", positions, lit(0).alias("shard")],
        (group_bytes > max_group_bytes).alias("oversized"),
        ((group_bytes > max_small_bytes) & (group_bytes <= max_group_bytes)).alias(
            "bulky"
        ),
    )


def _split_nodes(
    points: DataFrame,
    nodes: dict[int, int],
    num_dimensions: int,
    max_small_bytes: float,
) -> DataFrame:
    """Reassign the points above each node's weighted median to its right child.

    Every DataFrame collected or broadcast here has at most one row per node.
    """
    ranges = []
    for box in (
        points.groupBy("shard")
        .agg(*_bounding_box_aggs("positions", num_dimensions))
        .collect()
    ):
        if count := nodes.get(box.shard):
            widths = [
                (b >> _TIE_BITS) - (a >> _TIE_BITS) for a, b in zip(box.lows, box.highs)
            ]
            axis, left_bytes = (
                widths.index(max(widths)),
                box.bytes * (count // 2) // count,
            )
            ranges.append(
                _SearchRange(
                    box.shard, axis, box.lows[axis], box.highs[axis], left_bytes
                )
            )
    boundaries, boundary_bytes = _find_weighted_medians(points, ranges)

    def assign_sides(small_boundaries: dict[int, int]) -> DataFrame:
        splits = [
            (
                node,
                axis,
                boundaries[node],
                small_boundaries[node],
                node + nodes[node] // 2,
            )
            for node, axis, *_ in ranges
        ]
        schema = build_typed_schema(
            shard=INT, dimension=INT, border=LONG, light_border=LONG, right=INT
        )
        splits_df = broadcast(create_local_df(points.sparkSession, splits, schema))
        is_right = expr("get(positions, dimension) > if(bulky, border, light_border)")
        return points.join(splits_df, "shard", "left").withColumn("is_right", is_right)

    assigned = assign_sides(boundaries)
    if skewed := [
        search_range
        for search_range in ranges
        if boundary_bytes[search_range.shard] > max_small_bytes
    ]:
        adjusted_boundaries, _ = _find_weighted_medians(
            points.filter("NOT bulky"), _get_small_point_ranges(assigned, skewed)
        )
        assigned = assign_sides(boundaries | adjusted_boundaries)
    child = when(col("is_right"), col("right")).otherwise(col("shard"))
    return assigned.withColumn("shard", child).select(*points.columns)


def _find_weighted_medians(
    points: DataFrame, ranges: list[_SearchRange]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each node's last position left of the split and the byte size of its median point."""
    boundaries, boundary_bytes = {}, {}
    while ranges:
        narrowed = _narrow_search_ranges(points, ranges)
        ranges = [
            search_range
            for search_range, _ in narrowed
            if search_range.low < search_range.high
        ]
        for (node, _, low, high, left_bytes), size in narrowed:
            if low == high:
                boundaries[node], boundary_bytes[node] = (
                    low if 2 * left_bytes >= size else low - 1
                ), size
    return boundaries, boundary_bytes


def _get_small_point_ranges(
    assigned: DataFrame, ranges: list[_SearchRange]
) -> list[_SearchRange]:
    """Return the search ranges of the nodes that have small points.

    Each byte target is reduced by the size of the large points already assigned to the left side.
    """
    byte_totals = assigned.groupBy("shard").agg(
        expr("sum(if(bulky AND NOT is_right, size, 0))"),
        expr("sum(if(bulky, 0, size))"),
    )
    ranges_by_node = {search_range.shard: search_range for search_range in ranges}
    return [
        search_range._replace(
            wanted=min(max(search_range.wanted - large_left_bytes, 0), small_bytes - 1)
        )
        for node, large_left_bytes, small_bytes in byte_totals.collect()
        if small_bytes and (search_range := ranges_by_node.get(node))
    ]


def _narrow_search_ranges(
    points: DataFrame, ranges: list[_SearchRange]
) -> list[tuple[_SearchRange, int]]:
    """For each range, return the histogram bin containing the split and that bin's byte size."""
    schema = build_typed_schema(
        shard=INT, dimension=INT, low=LONG, high=LONG, wanted=LONG
    )
    bins = (
        points.join(
            broadcast(create_local_df(points.sparkSession, ranges, schema)), "shard"
        )
        .withColumn("position", get("positions", "dimension"))
        .filter("position BETWEEN low AND high")
        .withColumn(
            "bin",
            expr(f"(position - low) DIV ((high - low) DIV {_HISTOGRAM_BINS} + 1)"),
        )
        .groupBy("shard", "dimension", "wanted", "bin")
        .agg(
            F.min("position").alias("low"),
            F.max("position").alias("high"),
            F.sum("size").alias("bytes"),
        )
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - col("bytes")
    adjusted_bins = bins.withColumn("wanted", col("wanted") - preceding_bytes)
    split_bins = adjusted_bins.filter("wanted >= 0 AND wanted < bytes").select(
        *_SearchRange._fields, "bytes"
    )
    return [(_SearchRange(*row[:-1]), row.bytes) for row in split_bins.collect()]
