"""Tests that large streaming micro-batches add little overhead beyond writing their rows."""

from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, sha2, xxhash64

from courtform.jobs.merge import corrections_table, stored_rows
from courtform.jobs.tables import PLAYER_BOX
from courtform.operators import sieve
from courtform.operators.changes import corrected, effective, compute_upsert_changes
from courtform.operators.task_size import MAX_TASK_BYTES
from courtform.sources.inputs import InputTables
from courtform.streaming import loads as streams
from tests.comparison import assert_same_rows
from tests.samples import make_df
from tests.test_scaling import (
    LINES,
    RELOADED,
    assert_latest,
    costs,
    make_player_lines_df,
)

LOADS_SCHEMA = "name string, loaded int, points int"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def inputs(spark, tmp_path) -> InputTables:
    input_tables = InputTables(spark, str(tmp_path))
    make_player_lines_df(spark, LINES, 1).write.parquet(input_tables.path("player_box"))
    return input_tables


@pytest.fixture(params=["distinct", "colliding"])
def hashes(request, monkeypatch) -> None:
    """Run a test once with the default hash functions and once with forced hash collisions."""
    if request.param == "colliding":
        original_hash = xxhash64
        original_place = sieve._place
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: original_hash(*columns).bitwiseAND(63)
        )
        monkeypatch.setattr(
            sieve, "_place", lambda key_hash: original_place(f"({key_hash} & 63)")
        )


def reload_all_player_lines(inputs: InputTables) -> tuple[DataFrame, int]:
    """Append a correction for every input player line. Return the corrections and their shuffle size in bytes."""
    # Pad with incompressible synthetic text so that full rows are much larger than their keys.
    padding = concat(*(sha2(concat("player", lit(n)), 512) for n in range(8)))
    corrections_df = make_player_lines_df(inputs.spark, LINES, 2).withColumn(
        "reason", padding
    )
    corrections_df.write.parquet(inputs.path("player_box"), "append")
    with costs(inputs.spark) as metrics:
        corrections_df.repartition(*PLAYER_BOX.key).write.format("noop").mode(
            "overwrite"
        ).save()
    return corrections_df, metrics["bytes"]


def test_bulk_corrections_are_merged_and_read_without_full_shuffle(
    spark, store, inputs
):
    streams.maintain_players(store, inputs.stream("player_box")).awaitTermination()
    corrections_df, full_shuffle_bytes = reload_all_player_lines(inputs)
    with costs(spark) as merge_metrics:
        streams.maintain_players(store, inputs.stream("player_box")).awaitTermination()
    with costs(spark) as read_metrics:
        current_rows = stored_rows(store, PLAYER_BOX).collect()
    assert sorted(current_rows) == sorted(corrections_df.collect())
    assert store.read(corrections_table(PLAYER_BOX)).count() == 2 * LINES
    assert merge_metrics["bytes"] < full_shuffle_bytes / 2
    assert read_metrics["bytes"] < full_shuffle_bytes / 10


def test_upsert_changes_match_for_large_and_small_batch_paths(spark, hashes):
    versions = list(product([None, 1, 2], [None, 1, 2]))
    histories = [[], *([version] for version in versions), [(None, 2), (2, 1)]]
    cases = dict(zip([None, *map(str, range(200))], product(histories, versions)))
    existing_df = make_df(
        spark,
        [(name, *old) for name, case in cases.items() for old in case[0]],
        LOADS_SCHEMA,
    )
    incoming_df = make_df(
        spark, [(name, *new) for name, (_, new) in cases.items()], LOADS_SCHEMA
    )
    args = existing_df, incoming_df, ["name"], ["loaded", "points"]
    assert_same_rows(
        compute_upsert_changes(*args, are_many=True).collect(),
        compute_upsert_changes(*args).collect(),
    )


def test_corrected_rows_match_for_large_and_small_batch_paths(spark, hashes):
    is_new_patterns = [
        [],
        [True],
        [False],
        [False, True],
        [True, True],
        [False, False, True],
    ]
    cases = dict(
        zip(
            [*map(str, range(35)), None],
            product(is_new_patterns, is_new_patterns),
            strict=True,
        )
    )
    changes = [
        (name, revision, int(is_new), is_new, revision)
        for name, history in cases.items()
        for revision, pattern in enumerate(history, 1)
        for is_new in pattern
    ]
    corrections_df = make_df(
        spark, changes, f"{LOADS_SCHEMA}, is_new boolean, revision long"
    )
    args = (
        corrections_df,
        ["name"],
        make_df(spark, [(name, 0, 0) for name in cases], LOADS_SCHEMA),
    )
    assert_same_rows(
        corrected(*args, are_many=True).collect(), corrected(*args).collect()
    )


def test_large_file_is_stored_without_shuffling_full_rows(
    spark, store, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.minPartitionNum", "1")
    configure(MAX_PARTITION_BYTES_SETTING, "1g")
    monkeypatch.setitem(MAX_TASK_BYTES, MAX_PARTITION_BYTES_SETTING, 128 << 10)
    monkeypatch.setattr("courtform.sources.store._MAX_SORTED_ROWS", 3_000)
    monkeypatch.setattr("courtform.sources.store.WELL_FILLED_ROWS", 500)
    inputs = InputTables(spark, str(tmp_path))
    source_df = (
        make_player_lines_df(spark, LINES, 1)
        .union(make_player_lines_df(spark, RELOADED, 2))
        .coalesce(1)
    )
    source_df.write.option("parquet.block.row.count.limit", 500).parquet(
        inputs.path("player_box")
    )
    with costs(spark) as metrics:
        streams.maintain_players(store, inputs.stream("player_box")).awaitTermination()
    assert_latest(stored_rows(store, PLAYER_BOX))
    assert metrics["whole_shuffles"] == 1
    assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == "1g"


def test_stream_uses_caller_session_and_config(
    spark, store, inputs, tmp_path, configure
):
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    # Simulate a corrupt Parquet file.
    (tmp_path / "player_box.parquet" / "broken.parquet").write_text(
        "not Parquet at all"
    )
    query = streams.maintain_players(
        store, inputs.stream("player_box"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert spark.streams.get(query.id).isActive
    finally:
        query.stop()
    assert stored_rows(store, PLAYER_BOX).count() == LINES
    assert not spark.catalog.listTables("global_temp", "stream_*")


def test_bulk_corrections_update_lineups_without_full_shuffle(spark, store, inputs):
    line_number_sql = "int(substring(player_stat_key, 2, 5))"
    lineup_columns = {
        "game_key": expr(f"format_string('G%05d-20210105', {line_number_sql} div 10)"),
        "starter_flag": expr(f"{line_number_sql} % 10 < 5"),
        "h_or_a": lit("h"),
        "mp": lit("24:00"),
        "plus_minus": col("pts"),
    }
    stream_df = inputs.stream("player_box").withColumns(lineup_columns)
    streams.maintain_lineups(store, stream_df).awaitTermination()
    _, full_shuffle_bytes = reload_all_player_lines(inputs)
    with costs(spark) as metrics:
        streams.maintain_lineups(store, stream_df).awaitTermination()
    plus_minus_counts_df = (
        stored_rows(store, streams.LINEUPS).groupBy("bench_plus_minus").count()
    )
    assert dict(plus_minus_counts_df.collect()) == {10: LINES // 10}
    assert metrics["bytes"] < full_shuffle_bytes / 2


def test_effective_changes_match_for_large_and_small_batch_paths(spark, hashes):
    versions = [(None, None), (None, 1), (1, None), (1, 1)]
    version_lists = [[], *([version] for version in versions), [(1, 1), (1, 1)]]
    cases = zip(
        [*map(str, range(35)), None], product(version_lists, version_lists), strict=True
    )
    rows = [
        (name, *version, is_new)
        for name, case in cases
        for is_new, version_list in zip([False, True], case)
        for version in version_list
    ]
    args = make_df(spark, rows, f"{LOADS_SCHEMA}, is_new boolean"), ["name"]
    assert_same_rows(
        effective(*args, are_many=True).collect(), effective(*args).collect()
    )
