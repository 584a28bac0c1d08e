"""Key expressions for games, home/away sides, player stats and team documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    lit,
    replace,
    translate,
    when,
)


def game_key(
    away_code: Column, game_date: Column, home_code: Column, start_time: Column
) -> Column:
    """Build a game key, such as ``AAA20210301BBB730p``.

    Returns null if either team code is null. The start time is optional.
    """
    time_suffix = coalesce(translate(start_time, ":", ""), lit(""))
    return concat(away_code, date_format(game_date, "yyyyMMdd"), home_code, time_suffix)


def side_key(game: Column, is_home: Column) -> Column:
    """Append ``h`` (home) or ``a`` (away) to a game key."""
    return concat(game, when(is_home, "h").otherwise("a"))


def player_stat_key(game: Column, player: Column, period: Column) -> Column:
    """Build a pipe-delimited composite key from game, player and period."""
    return concat(game, lit("|"), player, lit("|"), period)


def team_doc_id(team: Column | str) -> Column:
    """Build a document id from a team name by replacing slashes with backslashes.

    Document stores treat slashes as path separators.
    """
    return replace(team, lit("/"), lit("\\"))
