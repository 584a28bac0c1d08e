"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from courtform.sources.files import HadoopFiles

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# zstd compresses scraped text much better than Spark's default codec.
PARQUET_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory accessible to all executors and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    scratch_dir = f"{_get_shared_folder(spark)}/courtform-{uuid4().hex}"
    cleanup = HadoopFiles(spark, scratch_dir).create_temporary_folder(scratch_dir)
    if scope := _scope.get():
        scope.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch directories on exit. Results must be saved before then."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, to reuse it without recomputation.

    The data survives executor loss, each consumer benefits from column pruning, and the planner
    has accurate size statistics when choosing a join strategy.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
