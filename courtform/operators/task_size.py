"""Limit partition sizes so that tasks can sort in memory without spilling.

Spark sizes partitions by compressed bytes and lets them grow with the table. In memory, scraped
text takes about 30 times its size on disk and about 5 times its shuffle size.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

MAX_TASK_BYTES = {
    _MAX_PARTITION_BYTES_SETTING: 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}

_lock = Lock()
_ref_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap the session's partition sizes at `MAX_TASK_BYTES` for actions run in this context.

    Reentrant and thread-safe. The last context to exit restores the original settings.
    """
    with _lock:
        if not _ref_counts[spark]:
            _original_settings[spark] = {
                name: spark.conf.get(name) for name in MAX_TASK_BYTES
            }
            for name, original_value in _original_settings[spark].items():
                spark.conf.set(
                    name, min(MAX_TASK_BYTES[name], _parse_byte_size(original_value))
                )
        _ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[spark] -= 1
            if not _ref_counts[spark]:
                del _ref_counts[spark]
                for name, original_value in _original_settings.pop(spark).items():
                    spark.conf.set(name, original_value)


def open_stream_with_small_splits(
    spark: SparkSession, open_stream: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a file stream in ``spark`` with input splits capped at `MAX_TASK_BYTES`.

    Micro-batches are split before a job receives them, using the config of the session that
    opened the stream. A cloned session therefore opens it and shares it via a global temp view.
    """
    stream_spark = spark.newSession()
    for name, value in spark.conf.getAll.items() - stream_spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            stream_spark.conf.set(name, value)
    original_bytes = _parse_byte_size(
        stream_spark.conf.get(_MAX_PARTITION_BYTES_SETTING)
    )
    split_bytes = min(MAX_TASK_BYTES[_MAX_PARTITION_BYTES_SETTING], original_bytes)
    stream_spark.conf.set(_MAX_PARTITION_BYTES_SETTING, split_bytes)
    # Scale the file open cost to keep the same number of small files per task.
    stream_spark.conf.set(
        _OPEN_COST_SETTING,
        _parse_byte_size(stream_spark.conf.get(_OPEN_COST_SETTING))
        * split_bytes
        // original_bytes,
    )

    database = spark.conf.get("spark.sql.globalTempDatabase")
    view = f"stream_{uuid4().hex}"
    open_stream(stream_spark).createGlobalTempView(view)
    try:
        return spark.readStream.table(f"{database}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``64MB``, ``16m`` or ``1024``, into bytes."""
    number, unit = re.fullmatch("([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
