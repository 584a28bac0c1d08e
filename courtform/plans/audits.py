"""Audit reports on loaded data, missing games and feature table coverage.

``games`` and ``players`` are current rows of the raw tables unless a function says otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    struct,
)

from courtform.functions.keys import team_doc_id
from courtform.operators.frames import union_by_name
from courtform.plans.assembly import get_finished_games
from courtform.plans.box_scores import WHOLE_GAME
from courtform.plans.pages import get_fetched_paths
from courtform.plans.raw import get_last_game_date, typed_games, typed_players
from courtform.plans.team_games import explode_sides
from courtform.schemas import GAME_COLUMNS

COVERAGE_CLASSES = ("no_score", "no_lineup", "warm_up", "pace_gap", "modelled")


def missing_games(
    listings: DataFrame, games: DataFrame, box_fetches: DataFrame
) -> DataFrame:
    """Find finished games never loaded into ``games``, flagging those the daily load would skip."""
    missing = get_finished_games(listings).filter("game_key IS NOT NULL")
    missing = missing.join(games.select("game_key").distinct(), "game_key", "left_anti")
    pages = get_fetched_paths(box_fetches).selectExpr(
        "page_path AS box_score_url", "true AS has_page"
    )
    needs_backfill = col("game_date") <= get_last_game_date(games).scalar()
    return (
        missing.join(pages, "box_score_url", "left")
        .withColumn("needs_explicit_range", needs_backfill)
        .select(
            "game_key", "game_date", "box_score_url", "needs_explicit_range", "has_page"
        )
        .fillna(False)
    )


def diff_games(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each game in ``after`` with its row in ``before``, ignoring load timestamps."""
    content = struct(*GAME_COLUMNS)
    joined = after.select("game_key", content.alias("new")).join(
        before.select("game_key", content.alias("old")), "game_key", "left"
    )
    return joined.selectExpr(
        "game_key",
        "new.game_date",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN old = new THEN 'unchanged'
           ELSE 'changed' END AS change_kind""",
        "old.home_pts AS previous_home_pts",
        "old.visitor_pts AS previous_visitor_pts",
        "new.home_pts",
        "new.visitor_pts",
    )


def diff_documents(
    before: DataFrame, updates: DataFrame, after: DataFrame
) -> DataFrame:
    """Label each document ``after`` an upsert of ``updates`` as inserted, replaced or kept."""
    change_kind = "CASE WHEN _old AND _new THEN 'replaced' WHEN _new THEN 'inserted' ELSE 'kept' END"
    return (
        after.join(
            before.selectExpr("team_doc_id", "true AS _old"), "team_doc_id", "left"
        )
        .join(updates.selectExpr("team_doc_id", "true AS _new"), "team_doc_id", "left")
        .selectExpr(*after.columns, f"{change_kind} AS change_kind")
    )


def with_upcoming_games(documents: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Add the number of upcoming games scheduled for each document's team."""
    doc_ids = array_distinct(
        array(team_doc_id("home_team_name"), team_doc_id("visitor_team_name"))
    )
    sides = upcoming.select(explode(doc_ids).alias("team_doc_id"))
    counts = sides.groupBy("team_doc_id").agg(count("*").alias("upcoming_games"))
    return documents.join(counts, "team_doc_id", "left").fillna(0, ["upcoming_games"])


def load_consistency(games: DataFrame, players: DataFrame) -> DataFrame:
    """Reconcile final scores with player point totals for every game in either table."""
    lines = typed_players(players).filter(col("stat_period") == WHOLE_GAME)
    totals = lines.groupBy("game_key").agg(
        expr("count_if(h_or_a = 'h') AS home_players"),
        expr("count_if(h_or_a = 'a') AS away_players"),
        expr("sum(if(h_or_a = 'h', pts, NULL)) AS home_player_pts"),
        expr("sum(if(h_or_a = 'a', pts, NULL)) AS away_player_pts"),
    )
    scores = typed_games(games).selectExpr(
        "game_key", "home_pts", "visitor_pts", "true AS _listed"
    )
    finding = expr("""CASE WHEN _listed IS NULL THEN 'no_game_row'
           WHEN home_players = 0 AND away_players = 0 THEN 'no_player_rows'
           WHEN home_players = 0 OR away_players = 0 THEN 'one_side_missing'
           WHEN home_pts IS NULL OR visitor_pts IS NULL THEN 'no_score'
           WHEN home_pts = home_player_pts AND visitor_pts = away_player_pts THEN 'ok'
           ELSE 'points_differ' END""")
    joined = scores.join(totals, "game_key", "full").fillna(
        0, ["home_players", "away_players"]
    )
    return joined.withColumn("finding", finding).drop("_listed")


def load_counts(games: DataFrame, player_box: DataFrame) -> DataFrame:
    """Count total and late-arriving rows per raw table and load date. Supports streaming input."""
    loads = union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name", "date(load_datetime) AS load_date", "game_date"
        )
        for name, df in {"games": games, "player_box": player_box}.items()
    )
    return loads.groupBy("table_name", "load_date").agg(
        count("*").alias("rows_loaded"),
        count_if(datediff("load_date", "game_date") > 1).alias("late_rows"),
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
    )


def feature_coverage(games: DataFrame, own_form: DataFrame) -> DataFrame:
    """Count modelled games, and excluded games by reason, per season and team."""
    unscored = explode_sides(typed_games(games).filter("home_spread IS NULL"))
    classified = own_form.select("season", "team", "coverage").unionByName(
        unscored.selectExpr("season", "team", "'no_score' AS coverage")
    )
    return classified.groupBy("season", "team").agg(
        count("*").alias("games_total"),
        *(
            expr(f"count_if(coverage = '{name}') AS {name}")
            for name in COVERAGE_CLASSES
        ),
    )
