"""Exploratory analysis of the feature table to support model selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, broadcast, col, desc, expr

from courtform.functions.dates import season
from courtform.operators.distributions import value_counts
from courtform.operators.frames import create_local_df, union_by_name
from courtform.operators.moments import correlation
from courtform.operators.ordering import with_global_row_number
from courtform.operators.quantiles import compute_quartiles_from_counts
from courtform.operators.timeline import Timeline
from courtform.plans.form import moving_averages
from courtform.schemas import INT, METRICS, TEXT, build_typed_schema
from courtform.sources.scratch import materialize

# Wins by more than this are blowouts, which distort plots.
BLOWOUT_SPREAD = 20


def choices(games: DataFrame, team_docs: DataFrame, models: DataFrame) -> DataFrame:
    """Return the distinct teams, seasons, team documents and models to offer as input options."""
    per_game = games.withColumn("season", season(col("game_date"))).selectExpr(
        """stack(3, 'team', home_team_name, 'team', visitor_team_name, 'season', string(season))
           AS (choice_kind, choice_value)"""
    )
    documents = team_docs.selectExpr(
        "'team_doc' AS choice_kind", "team_doc_id AS choice_value"
    )
    model_names = models.selectExpr(
        "'model' AS choice_kind", "model_name AS choice_value"
    )
    return union_by_name([per_game, documents, model_names]).distinct()


def filter_by_spread(
    sides: DataFrame, lower: int = 0, upper: int = BLOWOUT_SPREAD
) -> DataFrame:
    """Return the rows whose spread is greater than ``lower`` and at most ``upper``."""
    return sides.filter((col("spread") > lower) & (col("spread") <= upper))


def filter_team_season(
    sides: DataFrame, season_year: int, team: str | None = None
) -> DataFrame:
    """Filter to one team and season, defaulting to the team with the most rows that season."""
    in_season = sides.filter(col("season") == season_year)
    if team is not None:
        return in_season.filter(col("team") == team)
    in_season = materialize(in_season)
    most_frequent = (
        in_season.groupBy("team").count().orderBy(desc("count"), "team").limit(1)
    )
    return in_season.filter(col("team") == most_frequent.select("team").scalar())


def spread_distribution(games: DataFrame) -> DataFrame:
    """Compute box plot statistics of the spread overall, per season and per calendar month."""
    stacked = games.selectExpr(
        "spread AS value",
        """stack(3, 'overall', 0, 'season', season, 'month', month(game_date))
           AS (group_kind, group_value)""",
    )
    group_cols = ["group_kind", "group_value"]
    quartiles = compute_quartiles_from_counts(
        stacked.groupBy(*group_cols, "value").count(), group_cols
    )
    return quartiles.withColumnRenamed("value_count", "game_count")


def games_per_month_day(games: DataFrame) -> DataFrame:
    """Count games per calendar day across all years."""
    days = games.selectExpr(
        "date_format(game_date, 'MM-dd') AS month_day", "month(game_date) AS month_no"
    )
    return value_counts(days, days.columns, "game_count")


def rank_by_feature(games: DataFrame, feature: str, decimals: int = 6) -> DataFrame:
    """Rank games by a feature, nulls last. Rounding stops floating-point noise breaking ties."""
    rounded = games.select(
        "game_key", F.round(feature, decimals).alias("feature_value"), "spread"
    )
    order = [asc_nulls_last("feature_value"), asc("game_key")]
    ranked = with_global_row_number(rounded, order, "sort_no")
    return ranked.select("game_key", "sort_no", "feature_value", "spread")


def compare_windows(
    metrics: DataFrame, timeline: Timeline, windows: Sequence[int]
) -> DataFrame:
    """Correlate each metric's pre-game moving average with the home spread, per window size.

    All sizes are evaluated on the games where the largest window's average is not null.
    """
    combinations = [(size, metric) for size in windows for metric in METRICS]
    stack_args = ", ".join(
        f"{size}, '{metric}', incoming_wma_{size}_{metric}, incoming_wma_{max(windows)}_{metric}"
        for size, metric in combinations
    )
    correlations = (
        moving_averages(metrics, timeline, windows)
        .filter("is_home_team = 1")
        .selectExpr(
            "spread",
            f"stack({len(combinations)}, {stack_args}) AS (window_size, metric_name, average, longest)",
        )
        .filter("longest IS NOT NULL")
        .groupBy("window_size", "metric_name")
        .agg(expr("count(*) AS game_count"), correlation("spread", "average"))
    )
    grid = create_local_df(
        metrics.sparkSession,
        combinations,
        build_typed_schema(window_size=INT, metric_name=TEXT),
    )
    return grid.join(broadcast(correlations), grid.columns, "left").fillna(
        0, ["game_count"]
    )
