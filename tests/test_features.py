"""Tests for team form features and their incremental refresh."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from courtform import schemas
from courtform.jobs import training
from courtform.jobs.ingest import append_raw
from courtform.jobs.tables import (
    GAMES,
    PLAYER_BOX,
    document_log_table,
    team_form_table,
)
from courtform.operators.checks import DataQualityError
from courtform.plans import form, ratings, raw, team_games
from courtform.sources.store import Store
from tests.comparison import assert_same_rows, assert_same_table
from tests.samples import (
    RELOADED_AT,
    make_df,
    make_game,
    make_league,
    make_player_line,
    make_lineups,
)

WINDOW = 3
FORM_TABLE = team_form_table(WINDOW)
LOG_TABLE = document_log_table(WINDOW)


def make_raw_dfs(spark, games, players):
    return make_df(spark, games, schemas.GAMES), make_df(
        spark, players, schemas.PLAYER_BOX
    )


def team_form(spark, games, players):
    raw_games_df, raw_players_df = make_raw_dfs(spark, games, players)
    current_dfs = raw.current_games(raw_games_df), raw.current_players(raw_players_df)
    sides_df = team_games.build_scored_sides(*current_dfs)
    return form.compute_team_form(
        sides_df, form.build_team_timeline(raw_games_df), WINDOW
    )


def load(store: Store, games, players) -> None:
    for table, df in zip(
        (GAMES, PLAYER_BOX), make_raw_dfs(store.spark, games, players)
    ):
        append_raw(store, table, df)


def test_lineup_stats_include_only_players_with_minutes_and_plus_minus(spark):
    game_a, game_b = (make_game(key, date(2021, 1, 1), "Owls", "Pikes") for key in "AB")
    players = [
        *(
            make_player_line(game_a, "h", f"s{slot}", True, "36:00")
            for slot in range(5)
        ),
        make_player_line(game_a, "h", "b1", False, "30:00", "+5"),
        make_player_line(game_a, "h", "b2", False, "30:00", "-8"),
        make_player_line(game_a, "h", "b3", False, "10:00", None),
        make_player_line(game_a, "a", "alone", True),
        make_player_line(game_b, "a", "s", True, "0:00"),
        make_player_line(game_b, "a", "b", False, "0:00"),
    ]
    stats_df = team_games.lineup_stats(
        make_df(spark, players, schemas.PLAYER_BOX)
    ).drop("game_date")
    assert_same_rows(stats_df.collect(), [("A", "h", 0.75, -3), ("B", "a", None, 1)])


def test_game_without_lineups_affects_rest_days_but_not_form(spark):
    game_stats = [(1, 100, 10), (2, 100, 20), (5, 90, 30), (6, 100, 99), (9, 80, 40)]
    games = [
        make_game(
            f"G{day}",
            date(2021, 3, day),
            "Owls",
            f"Guest{day}",
            str(points),
            h_ff_pace=str(pace),
        )
        for day, points, pace in game_stats
    ]
    players = [
        row for game in games if game["game_key"] != "G6" for row in make_lineups(game)
    ]
    (row,) = form.model_game(team_form(spark, games, players)).collect()
    assert (row.game_key_team, row.game_key_opponent) == ("G9h", "G9a")
    assert (row.incoming_rest_days, row.incoming_rest_days_opponent) == (3, -99)
    assert (row.incoming_is_win_streak, row.streak_counter_is_win) == (-1, -2)
    assert (
        row.incoming_is_win_streak_opponent,
        row.streak_counter_is_win_opponent,
    ) == (0, 1)
    assert (row.incoming_wma_3_pace, row.wma_3_pace) == (140 / 6, 200 / 6)


def test_game_result_does_not_leak_into_its_incoming_features(spark):
    games, players = make_league(1)
    last_game = max(games, key=lambda row: row["game_date"])
    updated_rates = dict.fromkeys(schemas.RATE_COLUMNS, "7")
    updated_game = {
        **last_game,
        **updated_rates,
        "home_pts": "1",
        "load_datetime": RELOADED_AT,
    }
    before, after = (
        team_form(spark, game_rows, players)
        .filter(f"game_key = '{last_game['game_key']}'")
        .toArrow()
        for game_rows in (games, [*games, updated_game])
    )
    incoming_columns = [
        "is_home_team",
        *(name for name in before.column_names if "incoming" in name),
    ]
    assert before.num_rows == 2 and before["spread"] != after["spread"]
    assert_same_table(before.select(incoming_columns), after.select(incoming_columns))


def test_ratings_join_salts_skewed_opponent_across_partitions(
    spark, configure, monkeypatch
):
    rows = [(2021, f"T{i}", "Tourists", i % 7) for i in range(60)]
    rows += [
        (season, opponent, team, -spread) for season, team, opponent, spread in rows
    ]
    team_games_df = make_df(
        spark, rows, "season int, team string, opponent string, spread int"
    )
    unsalted_ratings = ratings.compute_opponent_adjusted_ratings(
        team_games_df, 3
    ).toArrow()

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(ratings, "EDGES_PER_SALT", 5)
    joined_dfs = []
    original_join = ratings._with_opponent_rating
    monkeypatch.setattr(
        ratings,
        "_with_opponent_rating",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    assert_same_table(
        ratings.compute_opponent_adjusted_ratings(team_games_df, 3), unsalted_ratings
    )
    opponent_partitions = (
        joined_dfs[-1].select("opponent", spark_partition_id()).collect()
    )
    assert (
        len(
            {
                partition_id
                for opponent, partition_id in opponent_partitions
                if opponent == "Tourists"
            }
        )
        > 3
    )
