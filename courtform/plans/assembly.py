"""Join finished games to their box-score pages to build the rows of the two raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, expr, isnull, when

from courtform.functions.dates import to_naive_timestamp
from courtform.functions.keys import player_stat_key
from courtform.operators.latest import keep_latest
from courtform.operators.lookup import skew_join
from courtform.plans import box_scores
from courtform.plans.schedule import filter_finished, deduplicate_listings
from courtform.schemas import PLAYER_COLUMNS, REJECTS, SCHEDULE_COLUMNS


def get_finished_games(listings: DataFrame) -> DataFrame:
    """Return one listing per finished game, meaning a game with a box-score link."""
    return deduplicate_listings(filter_finished(listings))


def get_linked_paths(games: DataFrame) -> DataFrame:
    """Return the distinct ``page_path`` values that games link to."""
    return games.selectExpr("box_score_url AS page_path").distinct()


def join_box_pages(games: DataFrame, box_pages: DataFrame) -> DataFrame:
    """Join finished games to parsed pages, setting ``reject_reason`` if a game cannot be loaded.

    The join key can be skewed, e.g. by a placeholder link, so ``games`` is scanned for hot keys.
    """
    pages = box_pages.withColumnsRenamed(
        {"page_path": "box_score_url", "fetch_id": "box_fetch_id"}
    )
    has_away, has_home = (
        array_contains("player_tables", box_scores.player_table_id(col(abbr_col)))
        for abbr_col in ("away_abbr", "home_abbr")
    )
    reason = (
        when(isnull("game_key"), "missing_team")
        .when(isnull("succeeded"), "no_page")
        .when(~col("succeeded"), "fetch_failed")
        .when(isnull("line_score"), "no_line_score")
        .when(isnull("four_factors"), "no_four_factors")
        .when(~(has_away & has_home), "no_player_table")
    )
    return skew_join(games, pages, ["box_score_url"], "left").withColumn(
        "reject_reason", reason
    )


def rejected(joined_games: DataFrame) -> DataFrame:
    """Return the games that cannot be loaded, with the first matching reject reason."""
    return joined_games.filter("reject_reason IS NOT NULL").select(*REJECTS.names)


def build_game_rows(joined_games: DataFrame) -> DataFrame:
    """Build rows for the games table, each with its source fetch id."""
    return joined_games.filter("reject_reason IS NULL").selectExpr(
        *SCHEDULE_COLUMNS,
        *box_scores.period_columns(),
        *box_scores.rate_columns(),
        "box_fetch_id"
    )


def player_rows(joined_games: DataFrame) -> DataFrame:
    """Build rows for the player table, keeping the row that sorts highest for a duplicate key."""
    lines = box_scores.extract_player_lines(
        joined_games.filter("reject_reason IS NULL"),
        ["game_key", "game_date", "home_abbr", "away_abbr"],
    )
    side = expr("if(team_abbrev = home_abbr, 'h', 'a')")
    line_key = player_stat_key(col("game_key"), col("player_key"), col("stat_period"))
    keyed_lines = lines.filter("team_abbrev IN (home_abbr, away_abbr)").withColumns(
        {"h_or_a": side, "player_stat_key": line_key}
    )
    key_col, *value_cols = PLAYER_COLUMNS
    return keep_latest(keyed_lines.select(key_col, *value_cols), [key_col], value_cols)


def build_timestamped_rows(
    joined_games: DataFrame, loaded_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build game and player rows in their stored schemas, including the load timestamp."""
    audit_cols = {"load_datetime": to_naive_timestamp(loaded_at)}
    games = build_game_rows(joined_games).drop("box_fetch_id")
    return games.withColumns(audit_cols), player_rows(joined_games).withColumns(
        audit_cols
    )
