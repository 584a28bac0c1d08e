"""Compute team ratings adjusted for opponent strength."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr

from courtform.operators.lookup import LookupTable
from courtform.sources.scratch import materialize

# Truncate lineage at this interval to bound plan size and recomputation after executor loss.
_ITERATIONS_PER_CHECKPOINT = 5
EDGES_PER_SALT = 100_000


def compute_opponent_adjusted_ratings(
    perspective: DataFrame, iterations: int = 10
) -> DataFrame:
    """Iteratively compute each team's rating per season, starting from zero.

    Each iteration moves a rating halfway to the team's mean of spread plus opponent's rating.
    That is a sparse matrix product. Games are first aggregated to one weighted edge per pair of
    teams, and a self-loop retains half of each team's previous rating, so an iteration reads the
    ratings once: one join and one sum. To handle skew, the edges to a team with many opponents
    are salted, and its rating is replicated to each salt.
    """
    if iterations < 1:
        raise ValueError(f"ratings need at least one iteration, not {iterations}")
    matchups = materialize(
        perspective.groupBy("season", "team", "opponent").agg(
            count("*").alias("games"), F.sum("spread").alias("spread")
        )
    )
    teams = materialize(
        matchups.groupBy("season", "team").agg(
            F.sum("games").alias("games_played"),
            expr("sum(spread) / sum(games) AS mean_spread"),
            ceil(count("*") / EDGES_PER_SALT).alias("salts"),
        )
    )
    edges = materialize(_edges(matchups, teams))

    ratings = teams.selectExpr("season", "team", "salts", "mean_spread / 2 AS rating")
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            ratings = materialize(ratings)
        ratings = (
            _with_opponent_rating(edges, ratings)
            .groupBy("season", "team", "salts")
            .agg(expr("sum(weight * rating + gain) AS rating"))
        )
    return teams.join(ratings, ["season", "team", "salts"]).drop("salts")


def _edges(matchups: DataFrame, teams: DataFrame) -> DataFrame:
    """Build weighted edges with the team's ``salts`` count and a ``salt`` for the opponent join."""
    totals = LookupTable(teams.drop("mean_spread"), ["season", "team"])
    opponent_aliases = {
        "team": "opponent",
        "games_played": "their_games",
        "salts": "their_salts",
    }
    opponent_edges = totals.join(totals.join(matchups), **opponent_aliases).selectExpr(
        *[
            "season",
            "team",
            "salts",
            "opponent",
            "pmod(xxhash64(team), their_salts) AS salt",
        ],
        *["games / games_played / 2 AS weight", "0D AS gain"],
    )
    self_loops = teams.selectExpr(
        *["season", "team", "salts", "team AS opponent", "0L AS salt"],
        *["0.5D AS weight", "mean_spread / 2 AS gain"],
    )
    return opponent_edges.unionByName(self_loops)


def _with_opponent_rating(edges: DataFrame, ratings: DataFrame) -> DataFrame:
    salted_ratings = ratings.selectExpr(
        "season",
        "team AS opponent",
        "explode(sequence(0L, salts - 1)) AS salt",
        "rating",
    )
    return edges.join(salted_ratings, ["season", "opponent", "salt"])
