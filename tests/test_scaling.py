"""Tests that operations on a few rows do not shuffle or buffer an entire large table."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from courtform.jobs import backfill, merge, publish
from courtform.jobs.ingest import Pages, deduplicate_raw_tables, merge_loads
from courtform.jobs.merge import deduplicate, compact_corrections, stored_rows
from courtform.jobs.tables import GAMES, PLAYER_BOX
from courtform.models import evaluation, trees
from courtform.operators import latest, sieve
from courtform.operators.frames import (
    align_to_schema,
    create_empty_df,
    with_keys,
    without_keys,
)
from courtform.plans.raw import RawTables
from courtform.sources import text_formats
from courtform.sources.inputs import InputTables
from courtform.streaming import loads as streams
from tests.comparison import assert_same_rows
from tests.samples import make_df

LINES, RELOADED = 30_000, 1_500


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Collect shuffle metrics for the stages that run inside the context.

    On exit, the counter holds the rows and bytes shuffled, the number of full-table shuffles
    (at least LINES rows), and the peak execution memory of the last full-table shuffle.
    """
    sc, metrics = spark.sparkContext, Counter()

    def run_marker_stage() -> int:
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid4().hex)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        (job_id,) = sc.statusTracker().getJobIdsForGroup(group_id)
        return max(sc.statusTracker().getJobInfo(job_id).stageIds)

    first_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            if stage.shuffleWriteRecords() >= LINES:
                metrics["whole_shuffles"] += 1
                metrics["last_buffer"] = stage.peakExecutionMemory()


def make_player_lines_df(
    spark: SparkSession, num_rows: int, load_day: int
) -> DataFrame:
    """Build synthetic player stat lines, one per game, loaded on the given day of February."""
    df = spark.range(0, num_rows, numPartitions=1).selectExpr(
        "format_string('G%05d-20210105|p|game', id) AS player_stat_key",
        "format_string('G%05d-20210105', id) AS game_key",
        "date '2021-01-05' AS game_date",
        "sha2(string(id), 256) AS player",
        f"'{load_day}' AS pts",
        f"timestamp_ntz '2021-02-{load_day:02d}' AS load_datetime",
    )
    return align_to_schema(df, PLAYER_BOX.schema)


def assert_latest(players_df: DataFrame, reload_day: int = 2) -> None:
    counts = dict(players_df.groupBy("pts").count().collect())
    assert counts == {"1": LINES - RELOADED, str(reload_day): RELOADED}


@pytest.fixture
def inputs(spark, tmp_path, configure, monkeypatch) -> InputTables:
    """Write player loads with some reloaded rows and treat them as too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(latest, "MAX_BROADCAST_HASHES", 10)
    monkeypatch.setattr(merge, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(merge, "FEW_CORRECTION_BYTES", 0)
    input_tables = InputTables(spark, str(tmp_path))
    loads_df = make_player_lines_df(spark, LINES, 1).union(
        make_player_lines_df(spark, RELOADED, 2)
    )
    loads_df.coalesce(1).write.parquet(input_tables.path("player_box"))
    return input_tables


@pytest.mark.parametrize("words", [1, 1_000])
def test_key_prefilter_gives_exact_results_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    pairs = [
        (text, number) for text in (None, "", "a") for number in (None, *range(40))
    ]
    df = make_df(spark, pairs * 2, "text string, number int")
    keys_df = make_df(spark, pairs[::3] * 2, "text string, number long")
    assert_same_rows(
        sieve.with_many_keys(df, keys_df).collect(), with_keys(df, keys_df).collect()
    )
    unmatched_df = sieve.without_many_keys(df, keys_df)
    assert_same_rows(unmatched_df.collect(), without_keys(df, keys_df).collect())


def test_merge_loads_shuffles_only_key_hashes_of_full_table(spark, store, inputs):
    with costs(spark) as metrics:
        merge_loads(store, PLAYER_BOX, inputs.read("player_box"))
        merge_loads(store, PLAYER_BOX, make_player_lines_df(spark, RELOADED, 3))
    assert metrics["whole_shuffles"] == 1
    assert_latest(stored_rows(store, PLAYER_BOX), 3)


def test_large_import_avoids_full_shuffle(spark, store, inputs):
    df = inputs.read("player_box")
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with costs(spark) as metrics:
        assert store.replace(PLAYER_BOX, df, source=df) == LINES + RELOADED
    assert not metrics["whole_shuffles"]
    assert store.read(PLAYER_BOX).exceptAll(df).isEmpty()
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size


def test_deduplicating_monthly_files_shuffles_only_key_hashes(
    spark, store, inputs, monkeypatch
):
    monkeypatch.setattr("courtform.sources.store.WELL_FILLED_BYTES", 1)
    store.replace(PLAYER_BOX, inputs.read("player_box"))
    with costs(spark) as metrics:
        assert deduplicate(store, PLAYER_BOX)
    assert metrics["whole_shuffles"] == 1
    assert_latest(store.read(PLAYER_BOX))


def test_append_repartitions_by_month_without_buffering(spark, store, inputs):
    with costs(spark) as metrics:
        store.append(PLAYER_BOX, inputs.read("player_box"))
    assert (metrics["whole_shuffles"], metrics["last_buffer"]) == (1, 0)


def test_resolving_many_duplicate_keys_does_not_sort_unique_rows(spark, inputs):
    loads_df = inputs.read("player_box")
    duplicate_keys = latest.DuplicateKeys.of(loads_df, PLAYER_BOX.key)
    with costs(spark) as metrics:
        assert_latest(duplicate_keys.resolve(loads_df))
    assert metrics["rows"] < LINES / 3


def test_reload_into_working_copy_shuffles_rows_once(spark, store, inputs):
    store.adopt(PLAYER_BOX, inputs.path("player_box"))
    store.append(PLAYER_BOX, make_player_lines_df(spark, RELOADED, 3))
    with costs(spark) as metrics:
        deduplicate_raw_tables(store)
    # One shuffle for the key hashes and one for the rows.
    assert metrics["whole_shuffles"] == 2
    assert_latest(store.read(PLAYER_BOX), 3)


def test_export_limits_rows_per_file_without_shuffle(spark, store, inputs, monkeypatch):
    monkeypatch.setattr(text_formats, "MAX_FILE_ROWS", 10_000)
    with costs(spark) as metrics:
        publish.export(store, "lines", inputs.read("player_box"), "csv")
    assert not metrics["rows"]
    exported_df = publish.read_export(store, "lines", "csv", PLAYER_BOX.schema)
    assert (exported_df.count(), len(exported_df.inputFiles())) == (LINES + RELOADED, 4)


def test_reading_and_compacting_many_corrections_avoids_full_shuffle(
    spark, store, inputs, monkeypatch
):
    monkeypatch.setattr("courtform.sources.store.WELL_FILLED_BYTES", 1)
    merge_loads(store, PLAYER_BOX, inputs.read("player_box"))
    merge_loads(store, PLAYER_BOX, make_player_lines_df(spark, RELOADED, 3))
    with costs(spark) as metrics:
        assert_latest(stored_rows(store, PLAYER_BOX), 3)
        compact_corrections(store, PLAYER_BOX)
    assert not metrics["whole_shuffles"]
    assert_latest(store.read(PLAYER_BOX), 3)


def test_current_rows_lookup_for_many_games_avoids_full_shuffle(spark, inputs):
    raw = RawTables(create_empty_df(spark, GAMES.schema), inputs.read("player_box"))
    with costs(spark) as metrics:
        _, players_df = raw.current_rows_of(
            make_player_lines_df(spark, RELOADED, 2).select("game_key")
        )
        assert_same_rows(
            players_df.collect(), make_player_lines_df(spark, RELOADED, 2).collect()
        )
    assert not metrics["whole_shuffles"]


def test_first_micro_batch_is_shuffled_about_once(spark, store, inputs):
    with costs(spark) as key_shuffle:
        df = inputs.read("player_box").repartition(*PLAYER_BOX.key)
        df.write.format("noop").mode("overwrite").save()
    with costs(spark) as metrics:
        streams.maintain_players(store, inputs.stream("player_box")).awaitTermination()
    with costs(spark) as month_shuffle:
        store.stage(PLAYER_BOX, inputs.read("player_box"))
    assert metrics["bytes"] - month_shuffle["bytes"] < 0.9 * key_shuffle["bytes"]
    assert_latest(stored_rows(store, PLAYER_BOX))


def test_page_lookup_does_not_shuffle_archive(spark, store, inputs):
    fetches_df = spark.range(LINES).selectExpr(
        "id AS fetch_id",
        "'/boxscores/' || id AS page_path",
        "timestamp_ntz '2021-02-01' AS fetched_at",
        "200 AS status_code",
        "'<html>' AS html",
    )
    paths_df = fetches_df.filter("fetch_id % 100 = 0").select("page_path")
    with costs(spark) as metrics:
        pages = (
            Pages(fetches_df, fetches_df).parsed_box_scores(store, paths_df).collect()
        )
    assert not metrics["whole_shuffles"]
    assert {page.page_path for page in pages} >= {
        row.page_path for row in paths_df.collect()
    }


def test_backfill_step_count_does_not_grow_with_archive_size():
    def plan_steps(num_leagues: int) -> list[list[date]]:
        counts_by_month = {date(2020, month, 1): num_leagues for month in range(1, 13)}
        counts_by_month[date(2021, 1, 1)] = 6 * num_leagues
        return list(backfill._chunk_months(counts_by_month, backfill.MONTHS_PER_STEP))

    assert plan_steps(50_000) == plan_steps(500)
    assert list(map(len, plan_steps(500))) == [6, 6, 1]


def test_forest_tuning_fits_each_candidate_once_per_fold(spark, monkeypatch):
    training_df = spark.range(300).selectExpr(
        "string(id) AS game_key",
        "date_add(date '2021-01-01', int(id % 60)) AS game_date",
        "double(id % 7) AS pace",
        "int(id % 7) AS spread",
    )
    fit_calls, fit = [], RandomForestRegressor._fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda self, df: fit_calls.append(1) or fit(self, df),
    )
    assert evaluation.choose_forest(training_df, ["pace"]) in trees.FOREST_PARAM_GRID
    assert len(fit_calls) == evaluation.NUM_FOLDS * len(trees.FOREST_PARAM_GRID)
