"""End-to-end queries for the daily pipeline and initial setup."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs import daily
from courtform.jobs.features import read_documents
from courtform.jobs.publish import published_schedule
from courtform.jobs.tables import GAMES, PLAYER_BOX, team_docs_table
from courtform.plans.audits import with_upcoming_games
from courtform.queries.dataset import TODAY, Dataset
from courtform.sources.store import Store


def daily_run(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the daily jobs and return the team documents with each team's upcoming games."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy(GAMES, PLAYER_BOX, team_docs_table())
    daily.run_daily_jobs(store, dataset.pages, today)
    return with_upcoming_games(read_documents(store), published_schedule(store))


def initial_setup(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Initialize an empty store from the raw tables and pages, and summarize its artifacts."""
    dataset = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    daily.set_up(store, dataset.raw, dataset.pages, today)
    return daily.summarize_artifacts(store, today)
