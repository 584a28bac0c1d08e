"""Skew-resistant window functions over each entity's ordered history.

A window partitioned by team puts a team's whole history into one task. A `Timeline` splits long
histories into consecutive blocks and partitions by entity and block instead. Each block includes
copies of the few preceding rows as overlap, so results exactly match the unsplit window. Short
histories are not split, and if none is long the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from courtform.operators.frames import union_by_name
from courtform.operators.rolling import KNOWN_RUN_LENGTH_COL, with_run_length
from courtform.sources.scratch import materialize

BLOCK_ROWS_SETTING = "spark.courtform.blockRows"
# Below this length, splitting a history costs more time than it saves.
DEFAULT_BLOCK_ROWS = 25_000
# Block size grows with the table to cap the number of boundaries at roughly this value. That
# bounds the sample, the boundary list and every per-block summary below.
MAX_BLOCK_BOUNDARIES = 20_000
_SAMPLES_PER_BLOCK = 32

_BLOCK_COL = "_block"
_IS_OVERLAP_COL = "_borrowed"


@dataclass(frozen=True, eq=False)
class BlockAssignment:
    """Expressions for whether a row belongs to a long history and, if so, its block index."""

    is_long: Column
    block: Column


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``entity`` and totally ordered by the non-null columns ``order``."""

    entity: tuple[str, ...]
    order: tuple[str, ...]
    cuts: BlockAssignment | None = None
    # Partition count for a table too small to use the whole cluster. None lets Spark decide.
    tasks: int | None = None

    def fitted_to(self, df: DataFrame) -> Self:
        """Return a copy of this timeline with block boundaries for the long histories in ``df``.

        Boundaries affect only partitioning, never the result, so ``df`` may be a cheap
        approximation such as the raw table before deduplication.
        """
        sort_keys_df = df.select(*self.entity, *self.order)
        row_count = sort_keys_df.count()
        min_block_rows = int(
            df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
        )
        block_rows = max(min_block_rows, row_count // MAX_BLOCK_BOUNDARIES)
        assignment = (
            self._find_cuts(sort_keys_df, block_rows)
            if row_count > block_rows
            else None
        )
        # Spark sizes tasks by bytes, which leaves most cores idle on small, compute-heavy inputs.
        cores = df.sparkSession.sparkContext.defaultParallelism
        return replace(
            self,
            cuts=assignment,
            tasks=cores if row_count <= cores * block_rows else None,
        )

    def window(self, *within: str) -> WindowSpec:
        """Return the ordered window to use in `scan`, optionally subpartitioned by ``within``."""
        return self._partitions(*within).orderBy(*self.order)

    def scan(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        look_back: int,
        run_of: str | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``transform``, which adds columns over `window`, as if no history were split.

        It may read up to ``look_back`` preceding rows, in the whole history or in the ``within``
        subpartition, and may compute run lengths of ``run_of`` in that subpartition.
        """
        if self.cuts is None:
            return transform(self._distributed(df))
        blocks_df = materialize(df.withColumn(_BLOCK_COL, self.cuts.block))
        overlap_df = self._lead_ins(blocks_df, look_back, run_of, within).withColumn(
            _IS_OVERLAP_COL, lit(True)
        )
        result_df = transform(self._distributed(union_by_name([blocks_df, overlap_df])))
        return result_df.filter(isnull(_IS_OVERLAP_COL)).drop(
            _BLOCK_COL, _IS_OVERLAP_COL, KNOWN_RUN_LENGTH_COL
        )

    def numbered(
        self,
        df: DataFrame,
        output_col: str,
        within: Sequence[str] = (),
        newest_first: bool = False,
    ) -> DataFrame:
        """Add a 1-based row number per entity and non-null value of ``within``.

        Long histories are scanned a second time to count the rows in each block.
        """
        direction = desc if newest_first else asc
        local_row_number = F.row_number().over(
            self._partitions(*within).orderBy(*map(direction, self.order))
        )
        if self.cuts is None:
            return df.withColumn(output_col, local_row_number)

        blocks_df = df.withColumn(_BLOCK_COL, self.cuts.block)
        group_cols = [*self.entity, *within]
        cross_block_window = Window.partitionBy(*group_cols).orderBy(
            direction(_BLOCK_COL)
        )
        block_sizes_df = (
            blocks_df.filter(self.cuts.is_long).groupBy(*group_cols, _BLOCK_COL).count()
        )
        offset = F.sum("count").over(cross_block_window) - col("count")
        offsets_df = block_sizes_df.select(
            *group_cols, _BLOCK_COL, offset.alias("_offset")
        )
        numbered_df = blocks_df.withColumn(output_col, local_row_number).join(
            offsets_df, [*group_cols, _BLOCK_COL], "left"
        )
        row_number = col(output_col) + coalesce("_offset", lit(0))
        return numbered_df.select(*df.columns, row_number.cast("int").alias(output_col))

    @property
    def _unit(self) -> tuple[str, ...]:
        return self.entity if self.cuts is None else (*self.entity, _BLOCK_COL)

    def _partitions(self, *within: str) -> WindowSpec:
        return Window.partitionBy(*self._unit, *within)

    def _distributed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks, *self._unit) if self.tasks else df

    def _find_cuts(
        self, sort_keys_df: DataFrame, block_rows: int
    ) -> BlockAssignment | None:
        """Choose every n-th row of a deterministic sample of each history as a block boundary.

        Short histories have fewer than n sampled rows, so they are not split.
        """
        stride = max(1, block_rows // _SAMPLES_PER_BLOCK)
        sample_df = sort_keys_df.filter(
            pmod(xxhash64(*sort_keys_df.columns), lit(stride)) == 0
        ).distinct()
        row_number = F.row_number().over(
            Window.partitionBy(*self.entity).orderBy(*self.order)
        )
        boundaries_df = sample_df.withColumn("_nth", row_number).filter(
            f"_nth % {block_rows // stride} = 0"
        )
        sort_key = struct(*sort_keys_df.columns)
        entity_hash = xxhash64(*self.entity)
        num_boundaries, boundaries_json, long_entity_hashes = boundaries_df.agg(
            count("*"),
            to_json(sort_array(collect_list(sort_key))),
            collect_set(entity_hash),
        ).first()
        if not num_boundaries:
            return None
        boundaries = from_json(lit(boundaries_json), ArrayType(sort_keys_df.schema))
        is_long = entity_hash.isin(long_entity_hashes)
        return BlockAssignment(
            is_long, when(is_long, _count_below(boundaries, num_boundaries, sort_key))
        )

    def _lead_ins(
        self, df: DataFrame, look_back: int, run_of: str | None, within: Sequence[str]
    ) -> DataFrame:
        """Return the overlap for each block: copies of the ``look_back`` rows that precede it."""
        block_window = self.window(*within)
        cross_block_window = Window.partitionBy(*self.entity, *within).orderBy(
            *self.order
        )

        numbered_df = df.filter(isnotnull(_BLOCK_COL)).withColumns(
            {
                "_position": F.row_number().over(block_window),
                "_is_tail": isnull(lead(_BLOCK_COL, look_back).over(block_window)),
            }
        )
        if run_of:
            tails_df = with_run_length(
                numbered_df, block_window, run_of, KNOWN_RUN_LENGTH_COL
            ).filter("_is_tail")
            tails_df = _merge_runs_across_blocks(tails_df, cross_block_window, run_of)
        else:
            tails_df = numbered_df.filter("_is_tail")

        # Replicate each row into later blocks until ``look_back`` newer rows follow it, which may
        # span several blocks if they are nearly empty.
        last_target_block = coalesce(
            lead(_BLOCK_COL, look_back).over(cross_block_window),
            F.max(_BLOCK_COL).over(Window.partitionBy(*self.entity)),
        )
        overlap_df = tails_df.withColumn("_last", last_target_block).filter(
            f"_last > {_BLOCK_COL}"
        )
        target_blocks = explode(sequence(col(_BLOCK_COL) + 1, "_last"))
        return overlap_df.withColumn(_BLOCK_COL, target_blocks).drop(
            "_position", "_is_tail", "_last"
        )


def _count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements below ``value`` in a sorted array of length ``size`` by binary search."""
    steps = lit([2**power for power in reversed(range(size.bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(sorted_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)


def _merge_runs_across_blocks(
    tails_df: DataFrame, cross_block_window: WindowSpec, column: str
) -> DataFrame:
    """Extend the run lengths of each block's tail rows to include rows from earlier blocks.

    A row continues the previous tail row's run if both have the same value and its run within
    the block covers all the rows between them.
    """
    same_block = lag(_BLOCK_COL).over(cross_block_window) == col(_BLOCK_COL)
    same_value = lag(struct(column)).over(cross_block_window) == struct(column)
    numbered_df = tails_df.withColumns(
        {
            "_rows_since": when(same_block, 1).otherwise(col("_position")),
            "_same_value": coalesce(same_value, lit(False)),
        }
    ).withColumn("_position", F.sum("_rows_since").over(cross_block_window))

    position = col("_position")
    run_length = col(KNOWN_RUN_LENGTH_COL)
    continues_run = col("_same_value") & (run_length >= col("_rows_since"))
    run_offset = last(
        when(~continues_run, position - run_length), ignorenulls=True
    ).over(cross_block_window)
    return numbered_df.withColumn(KNOWN_RUN_LENGTH_COL, position - run_offset).drop(
        "_rows_since", "_same_value"
    )
