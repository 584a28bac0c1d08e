"""Orchestration of the daily jobs and initial setup."""

import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from courtform.jobs import training
from courtform.jobs.features import read_documents, read_features, update_features
from courtform.jobs.ingest import Pages, ingest
from courtform.jobs.merge import stored_rows
from courtform.jobs.publish import publish_schedule, published_schedule
from courtform.jobs.tables import GAMES, PLAYER_BOX
from courtform.models.catalog import get_catalog_entry, load_model
from courtform.models.evaluation import mean_absolute_error
from courtform.operators.frames import union_by_name
from courtform.plans.raw import RawTables
from courtform.plans.schedule import page_overlaps_range, get_upcoming_date_range
from courtform.schemas import model_inputs
from courtform.sources.store import Store, Table

log = logging.getLogger(__name__)

LOAD_TIME = time(6, 0)


def run_daily_jobs(store: Store, pages: Pages, today: date) -> None:
    """Publish the schedule, load new games, then update the features and team documents."""
    is_upcoming = page_overlaps_range(*get_upcoming_date_range(today))
    stages = {
        "schedule": lambda: publish_schedule(
            store, pages.schedules_where(store, is_upcoming), today
        ),
        "load": lambda: ingest(store, pages, datetime.combine(today, LOAD_TIME)),
        "features": lambda: update_features(store),
    }
    _run_stages(store, f"runs/day_{today:%Y%m%d}", stages)


def set_up(store: Store, raw_tables: RawTables, pages: Pages, today: date) -> None:
    """Import the raw tables, run the daily jobs, snapshot training data and train the baseline."""

    def import_if_missing(table: Table, df: DataFrame) -> None:
        if not store.exists(table):
            store.replace(table, df, source=df)

    def train_baseline() -> None:
        feature_cols = model_inputs(training.get_frozen_window(store, today))
        training.train_linear_model(
            store, training.read_training_set(store, today), feature_cols
        )

    stages = {
        "import games": lambda: import_if_missing(GAMES, raw_tables.game_loads),
        "import players": lambda: import_if_missing(
            PLAYER_BOX, raw_tables.player_loads
        ),
        "daily jobs": lambda: run_daily_jobs(store, pages, today),
        "training set": lambda: training.freeze_training_set(store, today),
        "model": train_baseline,
    }
    _run_stages(store, f"runs/setup_{today:%Y%m%d}", stages)


def summarize_artifacts(store: Store, as_of: date) -> DataFrame:
    """Return the row count and date range of each `set_up` artifact, plus the training MAE."""
    training_df = training.read_training_set(store, as_of)
    if get_catalog_entry(store, training.BASELINE_MODEL).isEmpty():
        predictions = training_df.limit(0).withColumn(
            "predicted_spread", lit(None).cast("double")
        )
    else:
        predictions = load_model(store, training.BASELINE_MODEL).predict(training_df)
    tables = {
        "games": stored_rows(store, GAMES),
        "player_box": stored_rows(store, PLAYER_BOX),
        "model_game": read_features(store),
        "team_docs": read_documents(store),
        "upcoming_games": published_schedule(store),
        "training_set": training_df,
    }
    mae = mean_absolute_error().alias("training_mae")
    summaries = [df.agg(*_summary_columns(name)) for name, df in tables.items()]
    return union_by_name(
        [*summaries, predictions.agg(*_summary_columns(training.BASELINE_MODEL), mae)]
    )


def _summary_columns(artifact: str) -> list[Column]:
    return [
        lit(artifact).alias("artifact"),
        count("*").alias("row_count"),
        expr("min(date(game_date)) AS first_date"),
        expr("max(date(game_date)) AS last_date"),
    ]


def _run_stages(
    store: Store, run_key: str, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run the stages in order, skipping any that an interrupted run already completed."""
    completed = store.recall(run_key) or []
    for name, stage in stages.items():
        if name not in completed:
            log.info("%s: %s", run_key, name)
            stage()
            completed.append(name)
            store.record(run_key, completed)
    store.record(run_key, [])
