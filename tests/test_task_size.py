"""Tests that wide rows are sorted in bounded tasks and written by streams without a shuffle."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, lit
from courtform.jobs.ingest import Pages, prepare_batch
from courtform.jobs.merge import deduplicate, stored_rows
from courtform.jobs.tables import GAMES, PLAYER_BOX, team_form_table
from courtform.operators.task_size import MAX_TASK_BYTES, small_tasks
from courtform.sources.inputs import InputTables
from courtform.streaming import loads as streams
from tests.samples import (
    add_file,
    make_box_page,
    make_game,
    make_listing,
    make_schedule_page,
)
from tests.test_scaling import (
    LINES,
    RELOADED,
    assert_latest,
    costs,
    make_player_lines_df,
)

DAY = date(2021, 1, 5)
SORTED_ROWS = 12_000


def max_rows_per_file(df: DataFrame) -> int:
    """Return the largest row count of any input file.

    Within a single month partition, this is also the most rows sorted by any one task.
    """
    return df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def inputs(spark, tmp_path, monkeypatch) -> InputTables:
    """Write player loads with some reloaded rows as one row group that exceeds the sort limit."""
    monkeypatch.setattr("courtform.sources.store._MAX_SORTED_ROWS", SORTED_ROWS)
    input_tables = InputTables(spark, str(tmp_path))
    loads_df = make_player_lines_df(spark, LINES, 1).union(
        make_player_lines_df(spark, RELOADED, 2)
    )
    loads_df.coalesce(1).write.parquet(input_tables.path("player_box"))
    return input_tables


@pytest.fixture
def large_tasks(configure, monkeypatch) -> None:
    """Configure Spark to put all rows in one task, with a task size limit a few rows exceed."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.files.minPartitionNum", "1")
    configure("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setitem(
        MAX_TASK_BYTES, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 100
    )


def test_task_sizes_are_only_lowered_and_are_restored_on_last_exit(spark, configure):
    split_size_key, partition_size_key = MAX_TASK_BYTES
    configure(split_size_key, "1GB")
    configure(partition_size_key, "8m")
    first_context = small_tasks(spark)
    first_context.__enter__()
    with pytest.raises(KeyError), small_tasks(spark):
        first_context.__exit__(None, None, None)
        assert int(spark.conf.get(split_size_key)) == MAX_TASK_BYTES[split_size_key]
        assert int(spark.conf.get(partition_size_key)) == 8 << 20
        raise KeyError
    assert (spark.conf.get(split_size_key), spark.conf.get(partition_size_key)) == (
        "1GB",
        "8m",
    )


def test_deduplicate_sorts_large_row_group_in_chunks(store, inputs, large_tasks):
    store.adopt(PLAYER_BOX, inputs.path("player_box"))
    assert deduplicate(store, PLAYER_BOX)
    assert_latest(store.read(PLAYER_BOX))
    assert max_rows_per_file(store.read(PLAYER_BOX)) <= SORTED_ROWS


def test_prepare_batch_distributes_pages_across_tasks(
    spark, store, tmp_path, large_tasks
):
    home_teams = [f"H{index}" for index in range(40)]
    listings = (make_listing(DAY, "AAA", team) for team in home_teams)
    add_file(
        tmp_path,
        "schedule_pages",
        [make_schedule_page("2021_games-january", *listings)],
    )
    add_file(
        tmp_path, "box_pages", [make_box_page(DAY, "AAA", team) for team in home_teams]
    )
    pages = Pages(
        *map(InputTables(spark, str(tmp_path)).read, ["schedule_pages", "box_pages"])
    )
    linked_df = prepare_batch(store, pages, lit(True), lit(True), strict=True)
    assert linked_df.count() == len(home_teams)
    assert max_rows_per_file(linked_df) < len(home_teams) / 2


def test_feature_stream_shuffles_only_key_hashes_of_full_table(
    spark, store, inputs, tmp_path
):
    add_file(
        tmp_path, "games", [make_game(f"G00000-{DAY:%Y%m%d}", DAY, "Owls", "Pikes")]
    )
    input_streams = inputs.stream("games"), inputs.stream("player_box")
    with costs(spark) as metrics:
        streams.maintain_features(store, *input_streams).awaitTermination()
    assert_latest(stored_rows(store, PLAYER_BOX))
    assert store.read(team_form_table()).count() == 2
    # With one stat line per game, the per-game aggregation shuffles as many rows as the key hashes.
    assert metrics["whole_shuffles"] == 2


def test_player_stream_applies_corrections_without_shuffling_all_rows(
    spark, store, inputs
):
    with costs(spark) as metrics:
        streams.maintain_players(store, inputs.stream("player_box")).awaitTermination()
        make_player_lines_df(spark, RELOADED, 3).write.parquet(
            inputs.path("player_box"), "append"
        )
        streams.maintain_players(store, inputs.stream("player_box")).awaitTermination()
        assert_latest(stored_rows(store, PLAYER_BOX), 3)
    assert metrics["whole_shuffles"] == 1


@pytest.mark.parametrize("reads, whole_shuffles", [(3, 1), (2, 2)])
def test_stream_shuffles_large_split_only_when_read_limit_is_exceeded(
    spark, store, inputs, large_tasks, monkeypatch, reads, whole_shuffles
):
    monkeypatch.setattr("courtform.sources.store._MAX_READS_PER_SPLIT", reads)
    with costs(spark) as metrics:
        streams.maintain_players(store, inputs.stream("player_box")).awaitTermination()
    assert_latest(store.read(PLAYER_BOX))
    assert max_rows_per_file(store.read(PLAYER_BOX)) <= SORTED_ROWS
    assert metrics["whole_shuffles"] == whole_shuffles


def test_lineup_stream_shuffles_only_key_hashes_of_full_table(spark, store, inputs):
    row_id_expr = "int(substring(player_stat_key, 2, 5))"
    lineup_columns = {
        "game_key": expr(f"format_string('G%05d-20210105', {row_id_expr} div 10)"),
        "starter_flag": expr(f"{row_id_expr} % 10 < 5"),
        "h_or_a": lit("h"),
        "mp": lit("24:00"),
        "plus_minus": col("pts"),
    }
    stream_df = inputs.stream("player_box").withColumns(lineup_columns)
    with costs(spark) as metrics:
        streams.maintain_lineups(store, stream_df).awaitTermination()
    margin_counts_df = (
        stored_rows(store, streams.LINEUPS).groupBy("bench_plus_minus").count()
    )
    assert dict(margin_counts_df.collect()) == {
        5: (LINES - RELOADED) // 10,
        10: RELOADED // 10,
    }
    assert metrics["whole_shuffles"] == 1
