"""Evaluate served predictions against actual game results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, struct, to_date, unix_date

from courtform.functions.keys import team_doc_id
from courtform.operators.as_of import lookup_as_of
from courtform.operators.lookup import LookupTable
from courtform.sources.scratch import materialize

HORIZON_DAYS = 14


def grade_predictions(
    predictions: DataFrame, perspective: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Grade each prediction against the next game with the same home and away teams.

    ``predictions`` are scored requests. Those without such a game within ``horizon_days`` get a
    null ``absolute_error`` and ``winner_correct``.
    """
    # Negate the days so the backward as-of lookup finds the first game on or after the request
    # date. The lookup is exclusive, so the request day is offset by one.
    grouped_games = perspective.filter("is_home_team = 1").groupBy(
        array(team_doc_id("team"), team_doc_id("opponent")).alias("pairing"),
        (-unix_date("game_date")).alias("day"),
    )
    first_games = grouped_games.agg(
        F.min(struct("game_key", "game_date", "spread")).alias("game")
    )
    requests = predictions.filter("status = 'ok'").withColumns(
        {
            "pairing": array("home_team", "away_team"),
            "day": 1 - unix_date(to_date("requested_at")),
        }
    )
    next_games = lookup_as_of(first_games, requests, "pairing", "day", ["game"], "game")
    within_horizon = next_games.filter(
        unix_date("game.game_date") + col("day") - 1 <= horizon_days
    )
    return (
        LookupTable(materialize(within_horizon), ["pairing", "day"])
        .join(requests)
        .selectExpr(
            *["matchup_id", "model_name", "predicted_spread", "game.*"],
            "abs(predicted_spread - game.spread) AS absolute_error",
            "if(point_spread > 0, game.spread > 0, game.spread < 0) AS winner_correct",
        )
    )


def build_model_report(grades: DataFrame) -> DataFrame:
    """Report the graded prediction count, mean absolute error and winner accuracy per model."""
    return grades.groupBy("model_name").agg(
        count("game_key").alias("answers_graded"),
        avg("absolute_error").alias("mae"),
        avg(col("winner_correct").cast("int")).alias("correct_share"),
    )
