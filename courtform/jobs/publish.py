"""Export datasets for downstream systems, each to a stable path that the caller can override.

Each export fully overwrites the previous one, including stale part files; see `Store.publish`.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from courtform.operators.frames import union_by_name
from courtform.plans.schedule import SCHEDULE_DAYS, upcoming_games
from courtform.schemas import UPCOMING
from courtform.sources.scratch import materialize
from courtform.sources.store import Store
from courtform.sources.text_formats import FORMATS, read_text, build_text_writer

UPCOMING_GAMES = "upcoming_games"


def export(
    store: Store,
    name: str,
    rows: DataFrame,
    file_format: str,
    partition_col: str | None = None,
    path: str | None = None,
) -> str:
    """Publish rows as CSV or JSON Lines and return the output directory."""
    return store.publish(
        name, build_text_writer(rows, file_format, partition_col), path
    )


def read_export(
    store: Store, name: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the latest export published under ``name``."""
    return read_text(store.spark, store.published(name), file_format, schema)


def publish_schedule(
    store: Store,
    schedule_fetches: DataFrame,
    today: date,
    days: int = SCHEDULE_DAYS,
    path: str | None = None,
) -> str:
    """Publish the games scheduled for today and the next ``days`` days as JSON Lines."""
    upcoming = upcoming_games(schedule_fetches, today, days)
    return export(store, UPCOMING_GAMES, upcoming, "json", path=path)


def published_schedule(store: Store) -> DataFrame:
    """Read the most recently published schedule of upcoming games."""
    return read_export(store, UPCOMING_GAMES, "json", UPCOMING)


def export_weekdays(store: Store, upcoming: DataFrame, path: str | None = None) -> None:
    """Publish games partitioned by weekday under ``csv`` and ``json``.

    Empty strings are converted to null in both formats.
    """
    games = materialize(upcoming.replace("", None))
    for file_format in FORMATS:
        output_dir = path and f"{path}/{file_format}"
        export(
            store, f"weekdays_{file_format}", games, file_format, "game_day", output_dir
        )


def read_weekday_exports(store: Store) -> DataFrame:
    """Read all weekday exports, tagging each row with its source ``file_format``."""
    return union_by_name(
        read_export(store, f"weekdays_{file_format}", file_format, UPCOMING).select(
            lit(file_format).alias("file_format"), "*"
        )
        for file_format in FORMATS
    )


def publish_partitioned(
    store: Store,
    name: str,
    rows: DataFrame,
    partition_col: str,
    path: str | None = None,
) -> DataFrame:
    """Publish rows as Parquet partitioned by ``partition_col`` and read the result back.

    The rebalance hint writes one file per small partition and splits large ones across tasks.
    """
    writer = (
        rows.hint("rebalance", partition_col)
        .write.partitionBy(partition_col)
        .format("parquet")
    )
    output_dir = store.publish(name, writer, path)
    return (
        store.spark.read.schema(rows.schema)
        .parquet(output_dir)
        .selectExpr(*rows.columns)
    )
