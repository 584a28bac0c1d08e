"""Tests for table storage, deduplication, upserts and file exports."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from courtform.jobs import publish
from courtform.jobs.merge import deduplicate, merge_latest, replace_keys, stored_rows
from courtform.operators.checks import DataQualityError
from courtform.operators.latest import DuplicateKeys
from courtform.schemas import DATE, INT, TEXT, UPCOMING, build_typed_schema
from courtform.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from courtform.sources.store import Store, Table
from tests.comparison import assert_same_rows
from tests.conftest import Stopped
from tests.samples import make_df

SCHEMA = build_typed_schema(key=TEXT, day=DATE, value=TEXT, load_datetime=INT)
TABLE = Table("things", SCHEMA, key=("key",), dated_by="day")
JANUARY, FEBRUARY, MARCH = (date(2021, month, 5) for month in (1, 2, 3))
ROWS = [("a", JANUARY, "x", 1), ("b", FEBRUARY, "y", 1)]


@pytest.fixture
def filled(spark, store) -> Store:
    store.replace(TABLE, make_df(spark, ROWS, SCHEMA))
    return store


def test_overwriting_table_from_itself_preserves_reader_snapshots(filled):
    snapshot_df = filled.read(TABLE)
    assert filled.replace(TABLE, snapshot_df.filter("key = 'a'")) == 1
    assert Store(filled.spark, filled.root).read(TABLE).collect() == ROWS[:1]
    assert_same_rows(snapshot_df.collect(), ROWS)


def test_interrupted_or_rejected_write_leaves_table_unchanged(spark, filled, stop_at):
    stop_at(TABLE.name)
    with pytest.raises(Stopped):
        filled.replace(TABLE, make_df(spark, ROWS[:1], SCHEMA))
    with pytest.raises(DataQualityError, match="key"):
        filled.append(TABLE, make_df(spark, [(None, MARCH, "z", 1)], SCHEMA))
    with pytest.raises(ValueError, match="surprise"):
        filled.append(TABLE, filled.read(TABLE).withColumnRenamed("value", "surprise"))
    assert_same_rows(filled.read(TABLE).collect(), ROWS)


def test_append_matches_columns_by_name_and_skips_empty_input(spark, store):
    assert store.append(TABLE, make_df(spark, [], SCHEMA)) == 0
    assert not store.exists(TABLE)
    assert (
        store.append(TABLE, make_df(spark, [(MARCH, "c")], "day date, key string")) == 1
    )
    assert store.append(TABLE, make_df(spark, ROWS, SCHEMA)) == 2
    assert_same_rows(store.read(TABLE).collect(), [*ROWS, ("c", MARCH, None, None)])


def test_recall_returns_latest_recorded_value(store):
    for value in range(20):
        store.record("progress", value)
        assert store.recall("progress") == value


def test_deduplicate_rewrites_only_partitions_with_duplicate_keys(spark, filled):
    january_folder, february_folder = filled.folders(TABLE.name)
    assert not deduplicate(filled, TABLE)
    assert filled.folders(TABLE.name) == [january_folder, february_folder]

    filled.append(TABLE, make_df(spark, [("b", MARCH, "moved", 2)], SCHEMA))
    assert deduplicate(filled, TABLE)
    assert_same_rows(filled.read(TABLE).collect(), [ROWS[0], ("b", MARCH, "moved", 2)])
    assert january_folder in filled.folders(TABLE.name)


def test_hash_collisions_do_not_trigger_rewrite(filled, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: length(*cols).cast("long"))
    original_folders = filled.folders(TABLE.name)
    assert not deduplicate(filled, TABLE)
    assert filled.folders(TABLE.name) == original_folders


def test_deduplicate_checks_only_keys_appended_since_last_run(
    spark, filled, monkeypatch
):
    deduplicate(filled, TABLE)
    new_rows = [("b", FEBRUARY, "new", 2), ("c", MARCH, "z", 1)]
    filled.append(TABLE, make_df(spark, new_rows, SCHEMA))
    checked, original_of = [], DuplicateKeys.of
    monkeypatch.setattr(
        DuplicateKeys,
        "of",
        lambda df, key: checked.extend(df.collect()) or original_of(df, key),
    )
    assert deduplicate(filled, TABLE)
    assert_same_rows(checked, [ROWS[1], *new_rows])
    assert_same_rows(filled.read(TABLE).collect(), [ROWS[0], *new_rows])


def test_dated_key_lookup_prunes_partitions_and_finds_rows_with_mismatched_dates(
    spark, store
):
    table = replace(TABLE, dated_keys=("key",))
    rows = [(f"K{day:%Y%m%d}", day, "x", 1) for day in (JANUARY, FEBRUARY, MARCH)]
    store.replace(table, make_df(spark, rows, SCHEMA))
    keys_df = make_df(spark, [rows[0][:1]], "key string")
    assert len(stored_rows(store, table, keys_df).inputFiles()) == 1

    untouched_folders = store.folders(table.name)[1:]
    for load_time, day in enumerate([MARCH, FEBRUARY, JANUARY], 2):
        moved_row = (rows[0][0], day, "moved", load_time)
        merge_latest(store, table, make_df(spark, [moved_row], SCHEMA))
        assert_same_rows(stored_rows(store, table).collect(), [moved_row, *rows[1:]])
        assert set(untouched_folders) < set(store.folders(table.name))


def test_merge_ignores_older_loads_and_is_idempotent(spark, filled):
    batch = [
        ("b", FEBRUARY, "older", 0),
        ("c", MARCH, "old", 1),
        ("c", MARCH, "new", 2),
    ]
    january_folder = filled.folders(TABLE.name)[0]
    for _ in range(2):
        merge_latest(filled, TABLE, make_df(spark, batch, SCHEMA))
        assert_same_rows(stored_rows(filled, TABLE).collect(), [*ROWS, batch[2]])
    assert january_folder in filled.folders(TABLE.name)


def test_small_merges_keep_folder_count_bounded(spark, filled, monkeypatch):
    monkeypatch.setattr("courtform.sources.store.MAX_FOLDERS_PER_MONTH", 2)
    new_rows = [(key, JANUARY, "z", 1) for key in "cdef"]
    for row in new_rows:
        merge_latest(filled, TABLE, make_df(spark, [row], SCHEMA))
        assert len(filled.folders(TABLE.name)) <= 3
    assert_same_rows(filled.read(TABLE).collect(), ROWS + new_rows)


def test_rewrite_fails_on_concurrent_write_without_losing_rows(spark, filled):
    def transform_with_concurrent_append(df):
        filled.append(TABLE, make_df(spark, [("c", MARCH, "z", 1)], SCHEMA))
        return df

    with pytest.raises(RuntimeError, match="another writer"):
        filled.rewrite(TABLE, filled.read(TABLE), transform_with_concurrent_append)
    assert filled.read(TABLE).count() == 3


def test_replace_keys_can_delete_rows_and_is_null_safe(spark, filled):
    filled.append(TABLE, make_df(spark, [("c", MARCH, None, 1)], SCHEMA))
    keys_df = make_df(spark, zip(["x", None]), "value string")
    replace_keys(filled, TABLE, keys_df, make_df(spark, [], SCHEMA))
    assert stored_rows(filled, TABLE).collect() == ROWS[1:]


def test_deduplicating_working_copy_leaves_source_unchanged(spark, store, tmp_path):
    source_path = str(tmp_path / "source")
    make_df(spark, ROWS + ROWS, SCHEMA).write.parquet(source_path)
    store.adopt(TABLE, source_path)
    deduplicate(store, TABLE)
    assert_same_rows(store.read(TABLE).collect(), ROWS)
    assert spark.read.parquet(source_path).count() == 4


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped = Path(create_scratch_folder(spark))
    with scratch_scope():
        outer = Path(create_scratch_folder(spark))
        with scratch_scope():
            inner = Path(create_scratch_folder(spark))
        assert outer.exists() and not inner.exists()
    assert unscoped.exists() and not outer.exists()


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(sparkContext=sc, conf={}))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trips_edge_case_strings(spark, store, file_format):
    # Synthetic strings that exercise parser edge cases.
    texts = [
        "a,b",
        '"',
        '""',
        'say "hi", ok',
        "\\",
        '\\"',
        "x\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " pad ",
        " ",
        "\t",
        "#note",
        "\N{BYTE ORDER MARK}mark",
        "nul\0x",
        "Žoë 🏀",
        "+5",
        ".500",
        "null",
        "NaN",
        "first",
        "x" * 100_000,
        None,
    ]
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 123456)
    rows = [(text, MARCH, True, timestamp, text) for text in texts] + [(None,) * 5]
    schema = "first string, day date, flag boolean, at timestamp_ntz, last string"
    df = make_df(spark, rows, schema)
    publish.export(store, "texts", df, file_format)
    assert_same_rows(
        publish.read_export(store, "texts", file_format, df.schema).collect(), rows
    )


def test_csv_reads_empty_strings_as_null(spark, store):
    df = make_df(spark, [("", "x"), ("x", "")], "first string, last string")
    publish.export(store, "texts", df, "csv")
    imported_df = publish.read_export(store, "texts", "csv", df.schema)
    assert_same_rows(imported_df.collect(), [(None, "x"), ("x", None)])


def test_export_weekdays_partitions_by_day_and_removes_stale_partitions(spark, store):
    def make_games_df(*days):
        rows = [{"game_key": day, "game_day": day, "home_abbr": ""} for day in days]
        return make_df(spark, rows, UPCOMING)

    publish.export_weekdays(store, make_games_df("Monday", "Friday"))
    publish.export_weekdays(store, make_games_df("Friday", "Sunday"))
    assert_same_rows(
        publish.read_weekday_exports(store)
        .select("file_format", "game_day", "home_abbr")
        .collect(),
        [(fmt, day, None) for fmt in ("csv", "json") for day in ("Friday", "Sunday")],
    )
    (sunday_file,) = Path(urlparse(store.published("weekdays_csv")).path).glob(
        "*Sunday/*.csv"
    )
    header, row = sunday_file.read_text().splitlines()
    assert header.startswith("game_key,") and row.startswith("Sunday,")


def test_republishing_removes_stale_partitions(spark, store):
    publish.publish_partitioned(store, "by_day", make_df(spark, ROWS, SCHEMA), "day")
    df = publish.publish_partitioned(
        store, "by_day", make_df(spark, ROWS[1:], SCHEMA), "day"
    )
    assert df.collect() == ROWS[1:]
    assert all(f"day={FEBRUARY}" in path for path in df.inputFiles())


def test_direct_read_of_output_path_returns_only_latest_export(
    spark, store, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for days in (["Monday", "Friday", "Sunday"], ["Friday"]):
        games_df = make_df(
            spark, [{"game_key": day, "game_day": day} for day in days], UPCOMING
        )
        publish.export(
            store, publish.UPCOMING_GAMES, games_df, "json", path=f"{tmp_path}/games"
        )
        publish.export_weekdays(store, games_df, f"{tmp_path}/weekdays")
        publish.publish_partitioned(
            store, "by_day", games_df, "game_day", f"{tmp_path}/by_day"
        )
    for actual_df in (
        spark.read.json(f"{tmp_path}/games"),
        spark.read.json(f"{tmp_path}/weekdays/json"),
        spark.read.csv(f"{tmp_path}/weekdays/csv", header=True),
        spark.read.parquet(f"{tmp_path}/by_day"),
    ):
        assert actual_df.select("game_key").collect() == [("Friday",)]


def test_export_does_not_overwrite_unrelated_files(spark, store, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            publish.export(
                store, "things", make_df(spark, ROWS, SCHEMA), "json", path=str(path)
            )
    assert (tmp_path / "notes.txt").read_text() == "mine"
