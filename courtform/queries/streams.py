"""Queries that run the streaming jobs until all files in the input directory are processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs.features import read_features
from courtform.jobs.live_form import LIVE_FORM
from courtform.jobs.merge import stored_rows
from courtform.jobs.publish import published_schedule
from courtform.jobs.tables import GAMES, PLAYER_BOX
from courtform.plans.raw import with_player_row_count
from courtform.queries.dataset import TODAY
from courtform.sources.inputs import InputTables
from courtform.sources.store import Store
from courtform.streaming import loads, pages, requests


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streams of fetched pages and return the games table with player row counts."""
    inputs = InputTables(spark, data_dir)
    store = Store.temporary(spark)
    page_streams = inputs.stream("schedule_pages"), inputs.stream("box_pages")
    pages.maintain_raw_tables(store, *page_streams).awaitTermination()
    games_df = stored_rows(store, GAMES).drop("load_datetime")
    return with_player_row_count(games_df, stored_rows(store, PLAYER_BOX))


def stream_upcoming_games(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Process a stream of fetched pages and return the published schedule."""
    page_stream = InputTables(spark, data_dir).stream("schedule_pages")
    store = Store.temporary(spark)
    pages.maintain_schedule(store, page_stream, today=lambda: today).awaitTermination()
    return published_schedule(store)


def stream_model_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process streams of game and player loads and return the feature table."""
    inputs = InputTables(spark, data_dir)
    store = Store.temporary(spark)
    load_streams = inputs.stream("games"), inputs.stream("player_box")
    loads.maintain_features(store, *load_streams).awaitTermination()
    return read_features(store)


def stream_current_player_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a stream of player loads and reloads and return the deduplicated player table."""
    store = Store.temporary(spark)
    loads.maintain_players(
        store, InputTables(spark, data_dir).stream("player_box")
    ).awaitTermination()
    return stored_rows(store, PLAYER_BOX)


def stream_lineup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lineup stats per game and team from a stream of player loads."""
    store = Store.temporary(spark)
    loads.maintain_lineups(
        store, InputTables(spark, data_dir).stream("player_box")
    ).awaitTermination()
    return stored_rows(store, loads.LINEUPS).drop("game_date")


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's live streak and moving averages from a stream of game results."""
    store = Store.temporary(spark)
    loads.maintain_live_form(
        store, InputTables(spark, data_dir).stream("games")
    ).awaitTermination()
    return stored_rows(store, LIVE_FORM).drop("recent_games")


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded per day and raw table from the game and player streams."""
    inputs = InputTables(spark, data_dir)
    store = Store.temporary(spark)
    loads.count_loads(
        store, inputs.stream("games"), inputs.stream("player_box")
    ).awaitTermination()
    return store.read(loads.LOAD_COUNTS)


def stream_predict_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of prediction requests and return the results."""
    inputs = InputTables(spark, data_dir)
    store = Store.temporary(spark)
    lookup_dfs = inputs.read("team_docs"), inputs.read("spread_models")
    requests.answer_stream(
        store, inputs.stream("matchups"), *lookup_dfs
    ).awaitTermination()
    return requests.read_answers(store)
