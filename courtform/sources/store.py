"""Storage for Parquet tables with atomic commits, and for files published to other systems.

Overwriting a Parquet directory in place loses data if the job fails, or if the new rows are derived
from the old ones. Instead, every write goes to a new directory and then commits a versioned JSON
manifest listing the table's directories. Readers use the latest manifest, so they never see a
partial write.

Table files are never deleted; a retention policy can use `Store.folders` to find those still in
use. Each table supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from math import ceil
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    regexp_extract,
    size,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from courtform.operators.checks import fail_on_nulls, null_counts
from courtform.operators.frames import align_to_schema, create_empty_df, union_by_name
from courtform.operators.task_size import small_tasks
from courtform.sources.files import HadoopFiles
from courtform.sources.scratch import PARQUET_CODEC, create_scratch_folder

_PARTITION_COLUMN = "stored_part"
_SLICE_COLUMN = "stored_slice"
# Maximum shuffle partitions for Spark's bypass-merge shuffle. Above this, each task buffers rows
# and spills. Table partitions that share a shuffle partition are still split over tasks as needed.
_PARTITION_SLOTS = 200
# Compact a monthly partition once frequent small writes fragment it into this many directories.
MAX_FOLDERS_PER_MONTH = 32
# Monthly files of this average size need no rebalancing, so scan tasks write them directly.
WELL_FILLED_BYTES = 256 << 10
WELL_FILLED_ROWS = 10_000
# Spark cannot subdivide a row group or a micro-batch's input splits, so larger splits are sorted
# in slices, one task per slice.
_MAX_SORTED_ROWS = 1_000_000
# Without a shuffle, each slice's task reads the whole split. Above this, a shuffle is cheaper.
_MAX_READS_PER_SPLIT = 8

# Row group and page sizes set the data skipping granularity for key lookups in sorted tables.
ROW_GROUP_ROWS = 100_000
PAGE_ROWS = 2_000
_BLOOM_FILTER_BYTES = 256 << 10

# Regex matching a data directory within the store. The capture group is the table name.
FOLDER_PATTERN = f"(.+?)/[0-9a-f]{{32}}(?:/{_PARTITION_COLUMN}=[0-9]+)?"

_IRREGULAR_MONTH = 0
_MONTH_IN_KEY = "(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?=[0-3][0-9])"

# Maps each data directory to its partition value, or None if it may hold rows of any partition.
Layout = dict[str, int | None]


@dataclass(frozen=True)
class Table:
    """A table definition. If partitioned, updates read and rewrite only the affected partitions.

    ``dated_by`` partitions the table by month. ``dated_keys`` are string columns that usually embed
    a yyyyMMdd date, which allows partition pruning by key alone. Rows whose dates do not all
    resolve to one month go to the irregular partition, which every lookup scans. ``sorted_by`` are
    the string lookup columns: files are sorted by them and have Parquet Bloom filters on them.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    dated_by: str | None = None
    dated_keys: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def has_parts(self) -> bool:
        return bool(self.dated_by or self.dated_keys)

    @property
    def corrections_name(self) -> str:
        return f"{self.name}/corrections"

    def part(self) -> Column:
        """Return an expression for a row's partition value, such as 202103 for March 2021."""
        months = [_month_from_key(key) for key in self.dated_keys]
        if self.dated_by:
            months.append(_month_from_date(self.dated_by))
        month = months.pop()
        for other_month in months:
            month = when(other_month == month, month).otherwise(_IRREGULAR_MONTH)
        return month

    def month_of(self, df: DataFrame) -> Column | None:
        """Return a month expression for partition pruning, or None if ``df`` lacks the columns."""
        months = [_month_from_key(key) for key in self.dated_keys if key in df.columns]
        if self.dated_by in df.columns:
            months.append(_month_from_date(self.dated_by))
        return next(iter(months), None)

    def never_null(self) -> list[str]:
        """Return the columns with a not-null constraint, enforced on write."""
        return sorted({*self.required, *self.key, self.dated_by} - {None})


class Store:
    """Manages the tables, published files and job state of one deployment."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFiles(spark, root)
        self.root = self._files.absolute(root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty store in the shared checkpoint directory, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark))

    def version(self, name: str) -> int:
        """Return the latest version of ``name``. Versions have no gaps, so no listing is needed."""
        latest_version, step = 0, 1
        while step:
            if self._files.exists(self._note(name, latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version

    def recall(self, name: str, version: int | None = None) -> Any:
        """Return the value committed under ``name`` at ``version`` (default: latest), or None."""
        resolved_version = self.version(name) if version is None else version
        return (
            json.loads(self._files.read_text(self._note(name, resolved_version)))
            if resolved_version
            else None
        )

    def record(self, name: str, value: Any) -> None:
        """Durably commit a JSON value as the next version of ``name``."""
        path = self._note(name, self.version(name) + 1)
        self._files.create_text(path, json.dumps(value), draft=f"{path}.{uuid4().hex}")

    def publish(
        self, name: str, writer: DataFrameWriter, path: str | None = None
    ) -> str:
        """Overwrite the published files for consumers that read from a fixed path.

        ``path`` defaults to where ``name`` was last published, initially ``published/<name>``.
        Spark's overwrite mode only ever replaces this publication's own files: a path it has not
        used before must be missing or empty.
        """
        owned_paths = self.recall(f"publications/{name}") or []
        path = path or next(iter(owned_paths), f"{self.root}/published/{name}")
        fs = HadoopFiles(self.spark, path)
        path = fs.absolute(path)
        if path not in owned_paths and not fs.is_vacant(path):
            raise FileExistsError(
                f"{path} holds something other than the published {name}"
            )
        self.record(f"publications/{name}", list(dict.fromkeys([path, *owned_paths])))
        writer.save(path, mode="overwrite", partitionOverwriteMode="static")
        self.record(name, path)
        return path

    def published(self, name: str) -> str:
        """Return the path where ``name`` was last published."""
        if not (path := self.recall(name)):
            raise FileNotFoundError(f"nothing is published as {name} in {self.root}")
        return path

    def folders(self, name: str) -> list[str]:
        """Return the data directories in the table's current manifest."""
        return list(self.recall(name) or {})

    def stored_bytes(self, name: str) -> int:
        """Return the total size of the table's files without running a Spark job."""
        return sum(self._files.size(path)[1] for path in self.folders(name))

    def last_month(self, table: Table) -> date | None:
        """Return the first day of the table's latest monthly partition, if it has one."""
        latest_partition = max(filter(None, self._layout(table).values()), default=None)
        return latest_partition and date(*divmod(latest_partition, 100), 1)

    def new_folder(self, name: str) -> str:
        """Return a unique directory path under ``name``."""
        return f"{self.root}/{name}/{uuid4().hex}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.recall(table.name) is not None

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has no data files, without running a Spark job."""
        return not self.folders(table.name)

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot, isolated from later writes. A missing table reads as empty."""
        if self.folders(table.corrections_name):
            raise RuntimeError(
                f"{table.name} has corrections: read it with jobs.merge.stored_rows"
            )
        return self.read_files(table)

    def read_files(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table's base files without applying corrections.

        If ``near`` is given, prune partitions using its dated keys, falling back to its dates.
        """
        layout = self._layout(table)
        month = None if near is None else table.month_of(near)
        if month is None or len(set(layout.values())) < 2:
            return self._scan(table, list(layout))
        partitions = _collect_distinct(near, month) | {_IRREGULAR_MONTH, None}
        return self._scan(
            table,
            [path for path, partition in layout.items() if partition in partitions],
        )

    def read_added(self, table: Table, version: int) -> DataFrame:
        """Read the data directories added to the table since ``version``."""
        previous_layout = self.recall(table.name, version) or {}
        return self._scan(
            table, [path for path in self._layout(table) if path not in previous_layout]
        )

    def adopt(self, table: Table, path: str) -> None:
        """Initialize the table as a shallow clone of Parquet files, which are never modified."""
        self.record(table.name, {HadoopFiles(self.spark, path).absolute(path): None})

    def clear(self, table: Table) -> None:
        """Truncate the table, creating it if needed."""
        self.record(table.name, {})

    def replace(
        self, table: Table, df: DataFrame, source: DataFrame | None = None
    ) -> int:
        """Overwrite the table and return the row count. ``df`` may read from the same table.

        ``source`` is the scan or micro-batch that directly supplies most rows. The shuffle is
        skipped if its input splits are large enough to produce well-sized monthly files.
        """
        if source is None:
            staged_layout, row_count = self.stage(table, df)
        else:
            # A micro-batch DataFrame has its own SparkSession.
            with small_tasks(self.spark), small_tasks(df.sparkSession):
                slices, is_well_distributed = _measure_splits(table, source)
                staged_layout, row_count = self._stage_scan(
                    table, df, slices, is_well_distributed
                )
        self.record(table.name, staged_layout)
        return row_count

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows, creating the table if needed. Nothing is committed if ``df`` is empty."""
        staged_layout, row_count = self.stage(table, df)
        self.add(table, staged_layout)
        return row_count

    def add(self, table: Table, staged_layout: Layout) -> None:
        """Append some or all of the directories written by `stage` to the manifest."""
        if staged_layout:
            self.record(table.name, self._layout(table) | staged_layout)

    def rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Rewrite the partitions containing ``affected_df`` rows by applying ``transform``.

        Only the partition values of ``affected_df`` are evaluated. Other partitions keep their
        files, and any rows that ``transform`` returns for them are appended.
        """
        layout = self._layout(table)
        stale_paths = self._folders_to_rewrite(table, layout, affected_df)
        is_well_distributed = self._is_well_filled(
            {path: layout[path] for path in stale_paths}
        )
        has_unpartitioned_data = any(layout[path] is None for path in stale_paths)
        with small_tasks(self.spark):
            source = self._scan(table, stale_paths)
            slices = _measure_splits(table, source)[0] if has_unpartitioned_data else 1
            staged_layout, row_count = self._stage_scan(
                table, transform(source), slices, is_well_distributed
            )
        if self._layout(table) != layout:
            raise RuntimeError(f"another writer changed {table.name} during a rewrite")
        retained_layout = {
            path: partition
            for path, partition in layout.items()
            if path not in stale_paths
        }
        self.record(table.name, retained_layout | staged_layout)
        return row_count

    def stage(self, table: Table, df: DataFrame) -> tuple[Layout, int]:
        """Write and validate ``df`` without committing. Return the staged layout and row count."""
        return self._write(table, df, gather=table.has_parts)

    def _stage_scan(
        self, table: Table, df: DataFrame, slices: int, is_well_distributed: bool
    ) -> tuple[Layout, int]:
        if slices == 1 and not is_well_distributed:
            return self.stage(table, df)
        return self._write(table, df, gather=not is_well_distributed, slices=slices)

    def _write(
        self, table: Table, df: DataFrame, gather: bool, slices: int = 1
    ) -> tuple[Layout, int]:
        df = align_to_schema(df, table.schema)
        if table.has_parts:
            df = df.withColumn(_PARTITION_COLUMN, table.part())
        if slices > 1:
            hash_columns = table.sorted_by[:1] or table.key or table.schema.names
            df = df.withColumn(
                _SLICE_COLUMN, pmod(xxhash64(*hash_columns), lit(slices))
            )
        if gather:
            # Rebalancing coalesces small partitions and splits skewed ones across tasks, but never
            # splits a shuffle block (one map task's output for one shuffle partition).
            df = df.hint(
                "rebalance",
                _PARTITION_SLOTS,
                _PARTITION_COLUMN,
                *[_SLICE_COLUMN] * (slices > 1),
            )
        elif slices > 1:
            df = union_by_name(
                df.filter(col(_SLICE_COLUMN) == slice_id) for slice_id in range(slices)
            )
        df = df.drop(_SLICE_COLUMN)

        output_dir = self.new_folder(table.name)
        observation = Observation()
        metric_exprs = count("*").alias("_rows"), *null_counts(table.never_null())
        df = df.observe(observation, *metric_exprs)
        if table.sorted_by:
            df = df.sortWithinPartitions(
                *[_PARTITION_COLUMN] * table.has_parts, *table.sorted_by
            )
        writer = df.write.options(compression=PARQUET_CODEC, **_parquet_options(table))
        writer.parquet(
            output_dir, partitionBy=_PARTITION_COLUMN if table.has_parts else None
        )
        metrics = dict(observation.get)
        row_count = metrics.pop("_rows")
        fail_on_nulls(table.name, metrics)

        if table.has_parts:
            partitions = [
                name.removeprefix(f"{_PARTITION_COLUMN}=")
                for name in self._files.partitions(output_dir)
            ]
            return {
                f"{output_dir}/{_PARTITION_COLUMN}={value}": int(value)
                for value in partitions
            }, row_count
        return {output_dir: None} if row_count else {}, row_count

    def _is_well_filled(self, layout: Layout) -> bool:
        """Return whether the layout is partitioned and its average file size is large enough."""
        if not layout or None in layout.values():
            return False
        file_count, total_bytes = map(sum, zip(*map(self._files.size, layout)))
        return total_bytes >= file_count * WELL_FILLED_BYTES

    @staticmethod
    def _folders_to_rewrite(
        table: Table, layout: Layout, affected_df: DataFrame
    ) -> list[str]:
        if all(partition is None for partition in layout.values()):
            return list(layout)
        partitions = _collect_distinct(affected_df, table.part())
        dir_counts = Counter(layout.values())
        partitions.update(
            partition
            for partition in dir_counts
            if dir_counts[partition] >= MAX_FOLDERS_PER_MONTH
        )
        if not partitions:
            return []
        return [
            path
            for path, partition in layout.items()
            if partition is None or partition in partitions
        ]

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _layout(self, table: Table) -> Layout:
        return self.recall(table.name) or {}

    def _note(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/_notes/{version:09d}.json"


def _measure_splits(table: Table, source: DataFrame) -> tuple[int, bool]:
    """Return the number of sort slices per split, and whether the write can skip the shuffle."""
    if table.dated_by not in source.columns:
        return 1, False
    month = _month_from_date(table.dated_by).alias("month")
    split_months_df = source.select(spark_partition_id().alias("split"), month)
    split_stats_df = split_months_df.groupBy("split").agg(
        count("*").alias("rows"), size(collect_set("month")).alias("files")
    )
    max_split_rows, row_count, file_count = split_stats_df.agg(
        F.max("rows"), F.sum("rows"), F.sum("files")
    ).first()
    if not row_count:
        return 1, False
    slices = ceil(max_split_rows / _MAX_SORTED_ROWS)
    return (
        slices,
        slices <= _MAX_READS_PER_SPLIT
        and row_count >= slices * file_count * WELL_FILLED_ROWS,
    )


def _parquet_options(table: Table) -> dict[str, Any]:
    if not table.sorted_by:
        return {}
    return {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.bloom.filter.max.bytes": _BLOOM_FILTER_BYTES,
        "parquet.bloom.filter.adaptive.enabled": True,
        **{
            f"parquet.bloom.filter.enabled#{column}": True for column in table.sorted_by
        },
    }


def _month_from_key(key: str) -> Column:
    month = regexp_extract(key, _MONTH_IN_KEY, 0).try_cast("int")
    return coalesce(month, lit(_IRREGULAR_MONTH))


def _month_from_date(date_column: str) -> Column:
    return expr(f"100 * year({date_column}) + month({date_column})")


def _collect_distinct(df: DataFrame, column: Column) -> set[int]:
    return set(df.agg(collect_set(column)).first()[0])
