"""Tests comparing approximate aggregates with exact results."""

import numpy as np

from courtform.plans.players import approximate_key_counts
from courtform.queries import profiling
from courtform.queries.sql import build_statement
from courtform.sources.inputs import InputTables
from tests.comparison import assert_same_rows, connect_duckdb


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, large_dir
):
    player_box_df = InputTables(spark, large_dir).read("player_box")
    key_columns = ["player_stat_key", "game_key", "player_key", "team_abbrev"]
    keys_pdf = (
        player_box_df.selectExpr("left(game_date, 7) AS month", *key_columns)
        .toArrow()
        .to_pandas()
    )
    groups = {"all": keys_pdf, **dict(list(keys_pdf.groupby("month")))}

    estimates = profiling.approx_distinct_keys(spark, large_dir).collect()
    assert len(estimates) == len(groups)
    for month, row_count, *counts in estimates:
        assert row_count == len(groups[month])
        np.testing.assert_allclose(
            counts, groups[month][key_columns].nunique(), rtol=0.03
        )

    counts_with_duplicates = approximate_key_counts(
        player_box_df.union(player_box_df).repartition(5)
    ).drop("row_count")
    assert_same_rows(
        counts_with_duplicates.collect(),
        [(month, *counts) for month, _, *counts in estimates],
    )
    assert approximate_key_counts(player_box_df.limit(0)).collect() == [
        ("all", 0, 0, 0, 0, 0)
    ]


def test_approx_quartiles_are_within_rank_error(spark, large_dir):
    players_pdf = (
        connect_duckdb(large_dir)
        .sql(build_statement("typed_players"))
        .to_arrow_table()
        .to_pandas()
    )
    stats_pdf = players_pdf.melt(
        "team_abbrev", ["seconds_played", "pts", "plus_minus"]
    ).dropna()
    groups = {
        key: np.sort(group.value)
        for key, group in stats_pdf.groupby(["team_abbrev", "variable"])
    }

    estimates = profiling.approx_player_quartiles(spark, large_dir).collect()
    assert len(estimates) == len(groups)
    for team, stat, count, min_value, *quartiles, max_value in estimates:
        sorted_values = groups[team, stat]
        assert (count, min_value, max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            ranks = np.flatnonzero(sorted_values == quartile) + 1
            assert np.abs(ranks - probability * count).min() <= 0.01 * count + 1
