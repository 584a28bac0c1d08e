"""Build one row per game and team, with lineup metrics for both sides.

Throughout this module, ``games`` and ``players`` are deduplicated rows of the raw tables.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from courtform.plans.raw import typed_games, typed_players
from courtform.schemas import METRICS, OUTCOME_COLUMNS, RATES

_LINEUP_METRICS = ("starter_minutes_played_proportion", "bench_plus_minus")
_RATE_SOURCES = {rate: f"{{side}}_ff_{rate}" for rate in RATES}
_LINEUP_SOURCES = {
    metric: f"double({{side}}_lineup.{metric})" for metric in _LINEUP_METRICS
}


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each game into one row per side, with ``is_home_team``, ``team`` and ``opponent``."""
    return games.selectExpr("*", "explode(array(0, 1)) AS is_home_team").selectExpr(
        "*",
        "if(is_home_team = 1, home_team_name, visitor_team_name) AS team",
        "if(is_home_team = 1, visitor_team_name, home_team_name) AS opponent",
    )


def team_perspective(games: DataFrame) -> DataFrame:
    """Return two rows per game with a parseable score: outcome, team rates and opponent rates."""
    return _split_into_sides(typed_games(games), _RATE_SOURCES)


def lineup_stats(players: DataFrame) -> DataFrame:
    """Compute the starters' share of playing time and the bench plus/minus per game and side."""
    return (
        _prepare_lineup_players(players)
        .groupBy("game_key", "h_or_a")
        .agg(F.min("game_date").alias("game_date"), _lineup_agg("true").alias("lineup"))
        .filter("lineup IS NOT NULL")
        .select("game_key", "h_or_a", "game_date", "lineup.*")
    )


def build_scored_sides(games: DataFrame, players: DataFrame) -> DataFrame:
    """Return the `team_perspective` rows with all metrics and a ``has_lineups`` flag.

    The flag is true if both sides have lineup metrics. Both lineups are aggregated into one row
    per game, so a single join on the game key provides team and opponent metrics. Both inputs are
    already partitioned by that key.
    """
    lineups = (
        _prepare_lineup_players(players)
        .groupBy("game_key")
        .agg(
            *(
                _lineup_agg(f"h_or_a = '{side}'").alias(f"{side}_lineup")
                for side in "ah"
            )
        )
    )
    return _split_into_sides(
        typed_games(games).join(lineups, "game_key", "left"),
        _RATE_SOURCES | _LINEUP_SOURCES,
        "a_lineup IS NOT NULL AND h_lineup IS NOT NULL AS has_lineups",
    )


def team_game_metrics(games: DataFrame, players: DataFrame) -> DataFrame:
    """Compute all metrics per game and side, for games where both sides have lineup metrics."""
    return build_scored_sides(games, players).filter("has_lineups").drop("has_lineups")


def _prepare_lineup_players(players: DataFrame) -> DataFrame:
    required_columns = [
        "game_key",
        "game_date",
        "h_or_a",
        "starter_flag",
        "mp",
        "plus_minus",
    ]
    return typed_players(players.select(required_columns))


def _lineup_agg(side_filter: str) -> Column:
    """Aggregate one side's lineup metrics; null unless a starter and a bench player both played."""
    player_filter = f"has_played AND {side_filter}"
    total_seconds = f"sum(if({player_filter}, seconds_played, NULL))"
    starter_seconds = f"sum(if({player_filter} AND starter_flag, seconds_played, NULL))"
    bench_plus_minus = (
        f"sum(if({player_filter} AND NOT starter_flag, plus_minus, NULL))"
    )
    return expr(
        f"""CASE WHEN {starter_seconds} IS NOT NULL AND {bench_plus_minus} IS NOT NULL THEN struct(
            try_divide({starter_seconds}, {total_seconds}) AS starter_minutes_played_proportion,
            {bench_plus_minus} AS bench_plus_minus) END"""
    )


def _split_into_sides(
    typed_games: DataFrame, templates: Mapping[str, str], *extra_exprs: str
) -> DataFrame:
    """Split scored games by side. ``templates`` maps metrics to SQL with a ``{side}`` placeholder."""

    def build_metric_expr(name: str) -> str:
        template = templates[name.removeprefix("opponent_")]
        home_flag = 0 if name.startswith("opponent_") else 1
        home_expr = template.format(side="h")
        away_expr = template.format(side="a")
        return f"if(is_home_team = {home_flag}, {home_expr}, {away_expr}) AS {name}"

    spread = expr("if(is_home_team = 1, home_spread, -home_spread)")
    available_metrics = [
        name for name in METRICS if name.removeprefix("opponent_") in templates
    ]
    return (
        explode_sides(typed_games.filter("home_spread IS NOT NULL"))
        .withColumns({"spread": spread, "is_win": (spread > 0).cast("int")})
        .selectExpr(
            *OUTCOME_COLUMNS, *map(build_metric_expr, available_metrics), *extra_exprs
        )
    )
