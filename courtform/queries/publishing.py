"""Queries that export files for downstream systems and read them back."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from courtform import schemas
from courtform.jobs import publish
from courtform.plans import schedule_files
from courtform.plans.schedule import SCHEDULE_DAYS, upcoming_games
from courtform.queries.dataset import TODAY, Dataset
from courtform.sources.inputs import InputTables
from courtform.sources.store import Store

log = logging.getLogger(__name__)


def publish_upcoming_games(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = SCHEDULE_DAYS
) -> DataFrame:
    """Publish upcoming games as JSON and read them back."""
    store = Store.temporary(spark)
    publish.publish_schedule(
        store, InputTables(spark, data_dir).read("schedule_pages"), today, days
    )
    return publish.published_schedule(store)


def export_by_weekday(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = SCHEDULE_DAYS
) -> DataFrame:
    """Export upcoming games by weekday as CSV and JSON, and read both exports back."""
    store = Store.temporary(spark)
    fetches_df = InputTables(spark, data_dir).read("schedule_pages")
    publish.export_weekdays(store, upcoming_games(fetches_df, today, days))
    return publish.read_weekday_exports(store)


def fixture_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a display label for each game in the legacy schedule files, logging malformed files."""
    files_df = InputTables(spark, data_dir).read("upcoming_files")
    files_by_problem = schedule_files.unreadable_files(files_df).groupBy("problem")
    for problem, count, example_file_id in files_by_problem.agg(
        F.count("*"), F.min("file_id")
    ).collect():
        log.warning(
            "skipped %d schedule files (%s), such as file %d",
            count,
            problem,
            example_file_id,
        )
    return schedule_files.parse_fixtures(files_df)


def unreadable_schedule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed schedule files that `fixture_labels` skips, with the reason for each."""
    return schedule_files.unreadable_files(
        InputTables(spark, data_dir).read("upcoming_files")
    )


def columnar_schedule_files(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = SCHEDULE_DAYS
) -> DataFrame:
    """Return upcoming games in the column-oriented JSON format that legacy consumers expect."""
    fetches_df = InputTables(spark, data_dir).read("schedule_pages")
    return schedule_files.build_schedule_files(upcoming_games(fetches_df, today, days))


def player_box_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw player table as CSV and read it back."""
    store = Store.temporary(spark)
    publish.export(
        store, "player_box_csv", InputTables(spark, data_dir).read("player_box"), "csv"
    )
    return publish.read_export(store, "player_box_csv", "csv", schemas.PLAYER_BOX)


def write_model_game_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table partitioned by game date, and summarize each partition."""
    features_df = Dataset(spark, data_dir).features
    store = Store.temporary(spark)
    published_df = publish.publish_partitioned(
        store, "model_game", features_df, "game_date"
    )
    return published_df.groupBy("game_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("game_key").alias("game_count"),
        count_distinct("team").alias("team_count"),
        F.sum("is_home_team").alias("home_rows"),
    )
