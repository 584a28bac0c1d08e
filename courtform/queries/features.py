"""Queries for team and player form features, from intermediate steps to the feature table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs import documents, features
from courtform.jobs.tables import document_log_table, team_docs_table
from courtform.plans import audits, form, players, ratings, raw, refresh, team_games
from courtform.queries.dataset import LAST_FEATURE_BUILD, LATER_REFRESHES, Dataset
from courtform.schemas import METRICS, WINDOW
from courtform.sources.scratch import materialize
from courtform.sources.store import Store

_TEAM_GAME_KEY = ("game_key", "is_home_team")
_TEAM_GAME_COLUMNS = (*_TEAM_GAME_KEY, "team", "game_date")


def team_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per scored game, one from each team's perspective."""
    return Dataset(spark, data_dir).perspective


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rest days before each game."""
    data = Dataset(spark, data_dir)
    return form.rest_days(data.perspective.select(*_TEAM_GAME_COLUMNS), data.timeline)


def lineup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute starter usage and bench performance per game and team."""
    return team_games.lineup_stats(Dataset(spark, data_dir).raw.players).drop(
        "game_date"
    )


def team_game_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all thirteen metrics per game and team, for games that have both lineups."""
    return Dataset(spark, data_dir).metrics


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's winning or losing streak before and after each game."""
    data = Dataset(spark, data_dir)
    return form.win_streaks(
        data.metrics.select(*_TEAM_GAME_COLUMNS, "is_win"), data.timeline
    )


def weighted_moving_averages(
    spark: SparkSession,
    data_dir: str,
    window: int = WINDOW,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute each team's linearly weighted moving averages before and after each game."""
    data = Dataset(spark, data_dir)
    metrics_df = data.metrics.select(*_TEAM_GAME_COLUMNS, *metrics)
    return form.moving_averages(metrics_df, data.timeline, [window], metrics).drop(
        *metrics
    )


def model_game(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Build, store and return the feature table with both teams' pregame form for each game."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    features.build_features(store, data.raw, window)
    return features.read_features(store)


def refresh_model_game(
    spark: SparkSession, data_dir: str, built_at: datetime = LAST_FEATURE_BUILD
) -> DataFrame:
    """Build the feature table as of ``built_at``, refresh it incrementally and flag new rows."""
    loads = Dataset(spark, data_dir).raw
    store = Store.temporary(spark)
    initial_loads, incremental_loads = loads.split_at(built_at)
    features.build_features(store, initial_loads)
    existing_keys_df = features.read_features(store).selectExpr(
        *_TEAM_GAME_KEY, "false AS is_new"
    )

    features.refresh_features(
        store, loads, materialize(refresh.changed_games(loads, incremental_loads))
    )
    refreshed_df = features.read_features(store)
    return refreshed_df.join(existing_keys_df, list(_TEAM_GAME_KEY), "left").fillna(
        True, ["is_new"]
    )


def refresh_worklist(
    spark: SparkSession, data_dir: str, built_at: datetime = LAST_FEATURE_BUILD
) -> DataFrame:
    """Return all games for teams with a game missing from the feature table as of ``built_at``."""
    data = Dataset(spark, data_dir)
    initial_loads, _ = data.raw.split_at(built_at)
    games_df = raw.current_games(data.raw.game_loads, through="home_team_name")
    return refresh.worklist(
        games_df,
        data.raw.players,
        form.build_feature_table(initial_loads, data.timeline),
    )


def team_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest form features for each team."""
    return form.team_snapshot(Dataset(spark, data_dir).features)


def upsert_team_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each team's latest form into the team documents and return a per-document diff."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(team_docs_table())
    before_df = features.read_documents(store)
    snapshot_df = materialize(form.team_snapshot(data.features))
    documents.upsert_documents(store, snapshot_df)
    updates_df = form.build_team_documents(snapshot_df)
    return audits.diff_documents(before_df, updates_df, features.read_documents(store))


def team_doc_changes(
    spark: SparkSession,
    data_dir: str,
    refreshed_at: Sequence[datetime] = LATER_REFRESHES,
) -> DataFrame:
    """Process all loads in batches split at ``refreshed_at`` and return the document change log."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(team_docs_table())
    pending_loads = data.raw
    for refresh_no, cutoff in enumerate(refreshed_at, start=1):
        batch, pending_loads = pending_loads.split_at(cutoff)
        features.take_in_loads(store, batch, refresh_no)
    features.take_in_loads(store, pending_loads, len(refreshed_at) + 1)
    return store.read(document_log_table())


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's games, home or away, with the most recent first."""
    data = Dataset(spark, data_dir)
    games_df = raw.current_games(data.raw.game_loads, through="home_team_name")
    return form.recency_rank(games_df, data.timeline)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature table coverage per season and team, with the reasons games were excluded."""
    data = Dataset(spark, data_dir)
    team_games_df = team_games.build_scored_sides(data.raw.games, data.raw.players)
    return audits.feature_coverage(
        data.raw.games, form.with_own_form(team_games_df, data.timeline)
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's starter or reserve streak and ten-game pregame averages."""
    data = Dataset(spark, data_dir)
    return players.player_form(
        data.raw.players, players.build_player_timeline(data.raw.player_loads)
    )


def opponent_adjusted_ratings(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute each team's rating per season, adjusted for opponent strength."""
    return ratings.compute_opponent_adjusted_ratings(
        Dataset(spark, data_dir).perspective, iterations
    )
