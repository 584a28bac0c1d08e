"""Deduplicate the two raw tables and cast their scraped text to numeric types."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from courtform.functions.dates import season, to_naive_timestamp
from courtform.functions.numbers import (
    clock_seconds,
    read_double,
    read_grouped_int,
    read_int,
)
from courtform.operators.frames import with_keys
from courtform.operators.latest import (
    DuplicateKeys,
    keep_latest,
    get_load_order_columns,
)
from courtform.operators.sieve import prefilter_by_keys, with_many_keys
from courtform.operators.skipping import build_in_filter, build_in_filter_or_true
from courtform.schemas import PERIOD_COLUMNS, PLAYER_STATS, RATE_COLUMNS
from courtform.sources.scratch import materialize

ColumnParsers = Mapping[str, Callable[[str], Column]]

GAME_PARSERS: ColumnParsers = {
    "visitor_pts": read_int,
    "home_pts": read_int,
    "attendance": read_grouped_int,
    **dict.fromkeys(PERIOD_COLUMNS, read_int),
    **dict.fromkeys(RATE_COLUMNS, read_double),
}
PLAYER_PARSERS: ColumnParsers = {
    stat: read_double if stat.endswith("_pct") else read_int
    for stat in PLAYER_STATS
    if stat != "mp"
}


def current_games(games: DataFrame, through: str | None = None) -> DataFrame:
    """Return the most recently loaded record for each game.

    ``through`` keeps only the columns up to and including that one, plus ``load_datetime``. Ties
    are broken in column order, so later columns can be pruned without affecting the result.
    """
    if through:
        games = games.select(
            *games.columns[: games.columns.index(through) + 1], "load_datetime"
        )
    return keep_latest(games, ["game_key"], get_load_order_columns(games, ["game_key"]))


def current_players(player_box: DataFrame) -> DataFrame:
    """Return the latest record per ``player_stat_key``. Rows with unique keys are not shuffled."""
    return DuplicateKeys.of(player_box, ["player_stat_key"]).resolve(player_box)


@dataclass(frozen=True)
class RawTables:
    """Load history of game and player rows. Set ``is_unique`` only if no key is duplicated."""

    game_loads: DataFrame
    player_loads: DataFrame
    is_unique: bool = False

    @cached_property
    def games(self) -> DataFrame:
        """The deduplicated games."""
        return self.game_loads if self.is_unique else current_games(self.game_loads)

    @property
    def players(self) -> DataFrame:
        """The deduplicated player rows. Not cached across jobs, as the plan reads scratch files."""
        return (
            self.player_loads if self.is_unique else current_players(self.player_loads)
        )

    def current_rows_of(self, game_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the latest game and player rows for ``game_keys``, filtering before deduplicating.

        A small key set is pushed down so that scans can skip row groups. For a large one, rows
        are prefiltered map-side, and only player rows with duplicate keys are sorted.
        """
        in_filter = build_in_filter(game_keys, "game_key")
        scan_filter = lit(True) if in_filter is None else in_filter
        games = with_keys(self.game_loads.filter(scan_filter), game_keys)
        players = with_keys(self.player_loads.filter(scan_filter), game_keys)
        if self.is_unique:
            return games, players
        # A later load may move a player row to another game, so deduplicate over all its versions.
        key = ["player_stat_key"]
        if in_filter is None:
            player_keys = prefilter_by_keys(self.player_loads, game_keys).select(key)
            latest = current_players(prefilter_by_keys(self.player_loads, player_keys))
            games = with_many_keys(self.game_loads, game_keys)
            return current_games(games), with_many_keys(latest, game_keys)
        player_keys = materialize(players.select(key))
        versions = with_keys(
            self.player_loads.filter(build_in_filter_or_true(player_keys, *key)),
            player_keys,
        )
        latest = keep_latest(versions, key, get_load_order_columns(versions, key))
        return current_games(games), with_keys(latest, game_keys)

    def split_at(self, cutoff: datetime) -> tuple["RawTables", "RawTables"]:
        """Split into rows loaded before ``cutoff`` and rows loaded at or after it."""
        is_before_cutoff = col("load_datetime") < to_naive_timestamp(cutoff)
        return self._where(is_before_cutoff), self._where(~is_before_cutoff)

    def _where(self, condition: Column) -> "RawTables":
        filtered = self.game_loads.filter(condition), self.player_loads.filter(
            condition
        )
        return RawTables(*filtered, self.is_unique)


def get_last_game_date(games: DataFrame) -> DataFrame:
    """Return one row with the maximum ``game_date``, which is null if there are no games."""
    return games.agg(F.max("game_date").alias("game_date"))


def latest_day_games(games: DataFrame) -> DataFrame:
    """Return deduplicated games for the latest date. Only that date's rows are read in full."""
    game_dates = materialize(
        current_games(games, through="game_date").drop("load_datetime")
    )
    is_latest_date = col("game_date") == lit(get_last_game_date(game_dates).first()[0])
    keys = game_dates.filter(is_latest_date).select("game_key")
    return current_games(
        games.filter(is_latest_date).join(keys, "game_key", "left_semi")
    )


def with_player_row_count(games: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``player_rows``, the number of rows in ``players`` for each game."""
    counts = players.groupBy("game_key").agg(count("*").alias("player_rows"))
    return games.join(counts, "game_key", "left").fillna(0, ["player_rows"])


def typed_games(games: DataFrame) -> DataFrame:
    """Cast game stats to numeric types, and add ``home_spread`` and ``season``."""
    typed = games.withColumns(
        {name: parser(name) for name, parser in GAME_PARSERS.items()}
    )
    return typed.withColumns(
        {
            "home_spread": expr("home_pts - visitor_pts"),
            "season": season(col("game_date")),
        }
    )


def typed_players(players: DataFrame) -> DataFrame:
    """Cast player stats to numeric types, and add ``seconds_played`` and ``has_played``."""
    available_columns = [name for name in PLAYER_PARSERS if name in players.columns]
    casts = {name: PLAYER_PARSERS[name](name) for name in available_columns}
    typed = players.withColumns({**casts, "seconds_played": clock_seconds("mp")})
    has_played = expr("seconds_played IS NOT NULL AND plus_minus IS NOT NULL")
    return typed.withColumn("has_played", has_played)


def unreadable_values(games: DataFrame, players: DataFrame) -> DataFrame:
    """Return every non-blank value that should be numeric but fails to parse."""
    player_parsers = {**PLAYER_PARSERS, "mp": clock_seconds}
    return _find_parse_failures(games, "games", "game_key", GAME_PARSERS).unionByName(
        _find_parse_failures(players, "player_box", "player_stat_key", player_parsers)
    )


def _find_parse_failures(
    df: DataFrame, table_name: str, key: str, parsers: ColumnParsers
) -> DataFrame:
    failures = [
        when(isnull(parser(name)), col(name)).alias(name)
        for name, parser in parsers.items()
    ]
    return (
        df.select(
            lit(table_name).alias("table_name"), col(key).alias("row_key"), *failures
        )
        .unpivot(["table_name", "row_key"], list(parsers), "column_name", "raw_text")
        .filter("trim(raw_text) != ''")
    )
