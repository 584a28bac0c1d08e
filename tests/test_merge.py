"""Tests for merge-on-read corrections and data skipping."""

import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from courtform.jobs import merge
from courtform.jobs.ingest import append_raw
from courtform.jobs.merge import (
    corrections_table,
    deduplicate,
    compact_corrections,
    merge_latest,
    replace_keys,
    stored_rows,
)
from courtform.jobs.storage import find_unused_folders
from courtform.jobs.tables import PLAYER_BOX
from courtform.operators import lookup, skipping
from courtform.operators.changes import compute_changes
from courtform.schemas import DATE, INT, TEXT, build_typed_schema
from courtform.sources.store import Store, Table
from tests.comparison import assert_same_rows
from tests.conftest import Stopped, corrupt_parquet_files
from tests.samples import make_df

SCHEMA = build_typed_schema(key=TEXT, day=DATE, value=TEXT, load_datetime=INT)
TABLE = Table(
    "things", SCHEMA, ("key",), dated_by="day", dated_keys=("key",), sorted_by=("key",)
)
CORRECTIONS_TABLE = corrections_table(TABLE)
DAYS = [date(2021, month, 5) for month in (1, 2, 3)]
ROWS = [(f"K{day:%Y%m%d}-{i}", day, "x", 1) for day in DAYS for i in range(20)]


@pytest.fixture
def filled(spark, store) -> Store:
    merge_latest(store, TABLE, make_df(spark, ROWS, SCHEMA))
    return store


def merge_rows(store: Store, *rows: tuple) -> int:
    return merge_latest(store, TABLE, make_df(store.spark, rows, SCHEMA))


def reloaded(row: tuple, load: int = 2) -> tuple:
    return *row[:2], f"load {load}", load


def count_scanned_rows(df: DataFrame, table: Table) -> int:
    """Return the number of rows an executed DataFrame scanned from ``table``."""

    def sum_scan_rows(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_scan_rows(plan.plan())
        if plan.nodeName().startswith("Scan parquet"):
            scans_table = (
                f"/{table.name}/" in plan.relation().location().rootPaths().toString()
            )
            return scans_table * plan.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def test_player_box_merge_writes_only_changed_rows(
    spark, store, large_dir, rows_written
):
    raw_df = spark.read.parquet(f"{large_dir}/player_box.parquet")
    row_count = merge_latest(store, PLAYER_BOX, raw_df)
    folders = store.folders(PLAYER_BOX.name)
    row = stored_rows(store, PLAYER_BOX).first().asDict()
    rows_written.clear()

    assert (
        merge_latest(store, PLAYER_BOX, raw_df.filter("load_datetime > '2021-01-18'"))
        == 0
    )
    assert not rows_written
    update_df = make_df(
        spark, [row | {"pts": "77", "load_datetime": datetime.max}], PLAYER_BOX.schema
    )
    merge_latest(store, PLAYER_BOX, update_df)
    assert (
        rows_written == {PLAYER_BOX.name: 2}
        and store.folders(PLAYER_BOX.name) == folders
    )
    assert (
        stored_rows(store, PLAYER_BOX, update_df.select("player_stat_key")).first().pts
        == "77"
    )
    assert stored_rows(store, PLAYER_BOX).count() == row_count
    assert not deduplicate(store, PLAYER_BOX)


def test_random_merges_and_replacements_match_reference_dict(spark, filled):
    rng, expected = random.Random(1), {row[0]: row for row in ROWS}
    for step in range(8):
        keys = [row[0] for row in rng.sample(ROWS[::5], 5)]
        rows = [
            (key, rng.choice(DAYS), rng.choice("xy"), rng.randrange(4)) for key in keys
        ]
        if step % 3 == 1:
            keys_df = make_df(spark, zip(keys), "key string")
            replace_keys(filled, TABLE, keys_df, make_df(spark, rows[:2], SCHEMA))
            expected = {key: row for key, row in expected.items() if key not in keys}
            rows = rows[:2]
        else:
            merge_rows(filled, *rows)
        for row in rows:
            expected[row[0]] = max(
                row, expected.get(row[0], row), key=lambda r: (r[3], r)
            )
        if step == 4:
            compact_corrections(filled, TABLE)
        assert_same_rows(stored_rows(filled, TABLE).collect(), expected.values())
    filtered_df = stored_rows(filled, TABLE, make_df(spark, [("x",)], "value string"))
    assert_same_rows(
        filtered_df.collect(), [row for row in expected.values() if row[2] == "x"]
    )


def test_corrections_are_consolidated_then_compacted_at_threshold(filled, monkeypatch):
    monkeypatch.setattr(merge, "MAX_CORRECTION_FOLDERS", 2)
    jan_folder, *other_folders = filled.folders(TABLE.name)
    for row in ROWS[:2]:
        merge_rows(filled, reloaded(row))
    assert len(
        filled.folders(CORRECTIONS_TABLE.name)
    ) == 1 and jan_folder in filled.folders(TABLE.name)

    merge_rows(filled, reloaded(ROWS[2]))
    assert (
        filled.is_empty(CORRECTIONS_TABLE)
        and filled.folders(TABLE.name)[:2] == other_folders
    )
    assert_same_rows(
        filled.read(TABLE).collect(), [*map(reloaded, ROWS[:3]), *ROWS[3:]]
    )


def test_compaction_interrupted_before_dropping_corrections_is_safe_to_retry(
    filled, stop_at
):
    new_row = ("K20210105-new", DAYS[0], "x", 1)
    merge_rows(filled, reloaded(ROWS[0]), new_row)
    stop_at(CORRECTIONS_TABLE.name)
    with pytest.raises(Stopped):
        compact_corrections(filled, TABLE)
    for _ in range(2):
        assert_same_rows(
            stored_rows(filled, TABLE).collect(),
            [new_row, reloaded(ROWS[0]), *ROWS[1:]],
        )
        compact_corrections(filled, TABLE)


def test_corrections_do_not_mask_later_append_or_overwrite(spark, filled):
    merge_rows(filled, reloaded(ROWS[0]), reloaded(ROWS[1], 5))
    append_raw(
        filled, TABLE, make_df(spark, [reloaded(row, 3) for row in ROWS[:2]], SCHEMA)
    )
    deduplicate(filled, TABLE)
    expected = [reloaded(ROWS[0], 3), reloaded(ROWS[1], 5), *ROWS[2:]]
    assert_same_rows(stored_rows(filled, TABLE).collect(), expected)

    merge_rows(filled, reloaded(ROWS[0], 4))
    with pytest.raises(RuntimeError, match="stored_rows"):
        filled.read(TABLE)
    replace_keys(filled, TABLE, None, make_df(spark, ROWS[:1], SCHEMA))
    assert stored_rows(filled, TABLE).collect() == ROWS[:1]


def test_duplicate_key_counts_as_changed_even_if_one_row_is_unchanged(spark):
    old_rows = [("a", 1), ("a", 2), ("b", None), ("c", 1), ("c", 1)]
    snapshots = (
        make_df(spark, rows, "key string, value int")
        for rows in (old_rows, old_rows[1:3])
    )
    expected = [*((*row, False) for row in old_rows if row[0] != "b"), ("a", 2, True)]
    assert_same_rows(compute_changes(*snapshots, ["key"]).collect(), expected)


@pytest.mark.parametrize("limit", [2, skipping.MAX_LISTED_VALUES])
def test_data_skipping_handles_special_values_and_large_key_sets(
    spark, store, monkeypatch, limit
):
    monkeypatch.setattr(skipping, "MAX_LISTED_VALUES", limit)
    table = replace(TABLE, sorted_by=("value",))
    values = ["", "it's", "a\\b", "${x}", "Žoë 🏀", " ", None]
    rows = [(str(i), DAYS[0], value, 1) for i, value in enumerate([*values, "other"])]
    store.replace(table, make_df(spark, rows, SCHEMA))
    for count in (0, 6, 7):
        keys_df = make_df(spark, zip(values[:count]), "value string")
        assert_same_rows(stored_rows(store, table, keys_df).collect(), rows[:count])


def test_identical_rows_with_skewed_key_are_joined_across_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(0, 3000, numPartitions=12).selectExpr("1L AS id")
    joined_df = lookup.LookupTable(spark.range(5), ["id"]).join(skewed_df, "inner")
    partition_ids = [pid for (pid,) in joined_df.select(spark_partition_id()).collect()]
    assert len(partition_ids) == 3000 and len(set(partition_ids)) > 3


def test_find_unused_folders_returns_only_unreferenced_folders(filled):
    assert find_unused_folders(filled).collect() == []
    merge_rows(filled, reloaded(ROWS[0]))
    superseded = [filled.folders(table.name)[0] for table in (TABLE, CORRECTIONS_TABLE)]
    compact_corrections(filled, TABLE)
    merge_rows(filled, reloaded(ROWS[1]))
    filled.publish("things_as_json", stored_rows(filled, TABLE).write.format("json"))

    unused = find_unused_folders(filled).sort("table_name").collect()
    assert [row[:2] for row in unused] == list(
        zip([TABLE.name, CORRECTIONS_TABLE.name], superseded)
    )
    assert all(row.bytes > row.files > 0 for row in unused)
    corrupt_parquet_files(superseded)
    assert len(stored_rows(filled, TABLE).collect()) == len(ROWS)
