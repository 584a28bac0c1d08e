"""Batch and streaming readers for the input tables, using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtform import schemas
from courtform.operators.task_size import open_stream_with_small_splits

INPUT_SCHEMAS = {
    "games": schemas.GAMES,
    "player_box": schemas.PLAYER_BOX,
    "schedule_pages": schemas.PAGES,
    "box_pages": schemas.PAGES,
    "upcoming_files": schemas.UPCOMING_FILES,
    "load_requests": schemas.LOAD_REQUESTS,
    "matchups": schemas.MATCHUPS,
    "team_docs": schemas.team_docs_schema(),
    "spread_models": schemas.SPREAD_MODELS,
}

# Split a large backlog into several micro-batches so an interruption does not lose all progress.
_BATCH_BYTES_PER_CORE = 1 << 30


@dataclass(frozen=True)
class InputTables:
    """An input directory in which each table is a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, sizing micro-batches to the cluster by default."""

        def open_stream(spark: SparkSession) -> DataFrame:
            reader = spark.readStream.schema(INPUT_SCHEMAS[name])
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            else:
                num_cores = spark.sparkContext.defaultParallelism
                reader = reader.option(
                    "maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE
                )
            # The file stream source rejects a single-file path but accepts a glob matching it.
            return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

        return open_stream_with_small_splits(self.spark, open_stream)
