"""CSV and JSON readers and writers configured to round-trip data."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Spark's defaults trim whitespace and escape quotes with a backslash, both of which are lossy.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
}
_READ_OPTIONS = {
    "csv": {"multiLine": "true", "mode": "FAILFAST", "emptyValue": "", **_CSV_OPTIONS},
    "json": {"mode": "FAILFAST", **_TIMESTAMP_OPTIONS},
}
FORMATS = tuple(_WRITE_OPTIONS)

# Multiline CSV files are not splittable, so each one is read by a single task.
MAX_FILE_ROWS = 250_000


def build_text_writer(
    rows: DataFrame, file_format: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Build a writer for CSV with a header, or for JSON Lines.

    ``partition_by`` writes one directory per column value and keeps the column in the files so each
    is self-contained. Only partitioned writes are shuffled, to limit the files per partition.
    """
    partition_columns = (
        {f"by_{partition_by}": rows[partition_by]} if partition_by else {}
    )
    if partition_columns:
        rows = rows.withColumns(partition_columns).hint("rebalance", *partition_columns)
    writer = rows.write.partitionBy(list(partition_columns)).option(
        "maxRecordsPerFile", MAX_FILE_ROWS
    )
    return writer.format(file_format).options(**_WRITE_OPTIONS[file_format])


def read_text(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read all files under ``path`` recursively. CSV reads empty strings back as null."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
    )
    return reader.option("recursiveFileLookup", "true").load(path)
