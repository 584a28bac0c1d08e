"""Tests for ingestion, backfills and daily runs, including recovery after a failure."""

from datetime import date, datetime

import pytest

from courtform import cli, schemas
from courtform.jobs import backfill, daily, publish, training
from courtform.jobs.ingest import Pages, append_batches, ingest
from courtform.jobs.merge import stored_rows
from courtform.jobs.predictions import PREDICTIONS, FORECAST, PREDICTION_EVALUATIONS
from courtform.jobs.tables import GAMES, PLAYER_BOX, REJECTS, team_form_table
from courtform.operators.checks import DataQualityError
from courtform.sources.store import Store
from courtform.streaming.requests import SERVED_ANSWERS
from tests.comparison import assert_same_rows, assert_same_table
from tests.conftest import Stopped
from tests.samples import (
    make_box_page,
    make_df,
    make_game,
    make_listing,
    make_schedule_page,
)

RUN_AT = datetime(2021, 3, 10, 6)
MISSED = date(2021, 1, 5)
LAST_LOADED = date(2021, 1, 20)
NEW, NO_PAGE = date(2021, 1, 21), date(2021, 3, 1)
YESTERDAY, TODAY = date(2021, 3, 9), RUN_AT.date()


def make_pages(spark, box_score_dates=(MISSED, NEW, YESTERDAY, TODAY)) -> Pages:
    schedule_pages = [
        make_schedule_page(
            "2021_games-january",
            *(make_listing(day, "AAA", "BBB") for day in (MISSED, NEW)),
        ),
        make_schedule_page("2021_games-february", status=404),
        make_schedule_page(
            "2021_games-march",
            *(make_listing(day, "AAA", "BBB") for day in (NO_PAGE, YESTERDAY, TODAY)),
            make_listing(
                date(2021, 3, 24), "AAA", "CCC", None, name='Île "d\'Or", N/S'
            ),
            make_listing(date(2021, 3, 25), "AAA", "CCC", None),
        ),
    ]
    box_pages = [make_box_page(day, "AAA", "BBB") for day in box_score_dates]
    return Pages(
        make_df(spark, schedule_pages, schemas.PAGES),
        make_df(spark, box_pages, schemas.PAGES),
    )


@pytest.fixture
def pages(spark) -> Pages:
    return make_pages(spark)


@pytest.fixture
def started(spark, store):
    """Return a store whose games table is seeded with two copies of one game."""
    existing_game = make_game("OLD", LAST_LOADED, "Owls", "Pikes")
    store.replace(GAMES, make_df(spark, [existing_game, existing_game], schemas.GAMES))
    return store


def get_stored_dates(store, table) -> list[date]:
    return sorted(row.game_date for row in stored_rows(store, table).collect())


def collect_store_contents(store) -> list:
    tables = GAMES, PLAYER_BOX, REJECTS
    return [sorted(stored_rows(store, table).collect(), key=repr) for table in tables]


def test_daily_load_runs_through_yesterday_and_is_idempotent(started, pages):
    report = ingest(started, pages, RUN_AT)
    assert (report.games, report.player_rows) == (2, 24)
    assert get_stored_dates(started, GAMES) == [LAST_LOADED, NEW, YESTERDAY]
    assert get_stored_dates(started, REJECTS) == [NO_PAGE]

    contents_before = collect_store_contents(started)
    assert "reversed" in ingest(started, pages, RUN_AT).skipped
    assert collect_store_contents(started) == contents_before


def test_explicit_date_range_fills_gaps_and_clears_rejects(spark, started, pages):
    ingest(started, pages, RUN_AT)
    ingest(
        started,
        make_pages(spark, [MISSED, NEW, NO_PAGE]),
        RUN_AT,
        "2021-01-01",
        "2021-03-01",
    )
    assert get_stored_dates(started, GAMES) == [
        MISSED,
        LAST_LOADED,
        NEW,
        NO_PAGE,
        YESTERDAY,
    ]
    assert stored_rows(started, PLAYER_BOX).count() == 48
    assert get_stored_dates(started, REJECTS) == []


def test_reloaded_game_is_written_as_correction(started, pages, rows_written):
    ingest(started, pages, RUN_AT)
    folders_before = started.folders(GAMES.name)
    reloaded_at = RUN_AT.replace(hour=9)
    rows_written.clear()
    report = ingest(started, pages, reloaded_at, NEW, NEW)
    assert (report.games, report.player_rows) == (1, 12) and started.folders(
        GAMES.name
    ) == folders_before
    assert (rows_written[GAMES.name], rows_written[PLAYER_BOX.name]) == (2, 24)
    assert (
        stored_rows(started, GAMES, report.game_keys).first().load_datetime
        == reloaded_at
    )


def test_failure_between_appends_loses_no_player_rows(started, pages, stop_at):
    stop_at(PLAYER_BOX.name)
    with pytest.raises(Stopped):
        ingest(started, pages, RUN_AT)
    assert YESTERDAY in get_stored_dates(started, GAMES)
    ingest(started, pages, RUN_AT)
    assert get_stored_dates(started, GAMES) == [LAST_LOADED, NEW, YESTERDAY]
    assert stored_rows(started, PLAYER_BOX).count() == 24


def test_empty_games_table_requires_start_date(store, pages):
    assert "empty" in ingest(store, pages, RUN_AT).skipped
    assert not store.exists(GAMES)


@pytest.mark.parametrize(
    "start", ["2021-1-5", "20210105", "2021-02-30", 20210105, "2021-03-02"]
)
def test_invalid_date_range_raises(store, pages, start):
    with pytest.raises(ValueError):
        ingest(store, pages, RUN_AT, start, "2021-03-01")


def test_strict_load_appends_nothing_if_game_is_rejected(store, pages):
    with pytest.raises(DataQualityError, match="no_page"):
        ingest(store, pages, RUN_AT, NEW, strict=True)
    assert not store.exists(GAMES)


def test_strict_load_writes_nothing_if_required_column_is_null(spark, store, pages):
    keyless_page = make_schedule_page(
        "2021_games-january", make_listing(NEW, "AAA", "BBB").replace("csk", "x")
    )
    incomplete_pages = Pages(
        make_df(spark, [keyless_page], schemas.PAGES), pages.box_scores
    )
    with pytest.raises(DataQualityError, match="home_abbr"):
        ingest(store, incomplete_pages, RUN_AT, NEW, strict=True)
    assert not store.exists(GAMES) and not store.exists(REJECTS)


def test_backfill_resumes_from_failed_month(store, pages, stop_at):
    assert backfill.backfill(store, pages, RUN_AT, "1999-10-01", "2021-01-31") == [
        date(2021, 1, 1)
    ]
    stop_at(PLAYER_BOX.name)
    with pytest.raises(Stopped):
        backfill.backfill(
            store, pages, RUN_AT, "1999-10-01", YESTERDAY, months_per_step=1
        )
    assert backfill.backfill(store, pages, RUN_AT, "1999-10-01", YESTERDAY) == [
        date(2021, 3, 1)
    ]
    assert backfill.backfill(store, pages, RUN_AT, "1999-10-01", YESTERDAY) == []
    assert_same_rows(
        backfill.monthly_totals(store).collect(),
        [(date(2021, 1, 1), 2, 24, 0), (date(2021, 3, 1), 1, 12, 1)],
    )


def test_backfill_failure_preserves_completed_months(spark, store, monkeypatch):
    days = [date(2021, month, 5) for month in (1, 2, 3)]
    schedule_pages = [
        make_schedule_page(f"2021_games-{d:%B}".lower(), make_listing(d, "AA", "BB"))
        for d in days
    ]
    box_pages = [make_box_page(day, "AA", "BB") for day in days]
    pages = Pages(
        make_df(spark, schedule_pages, schemas.PAGES),
        make_df(spark, box_pages, schemas.PAGES),
    )
    original_add = Store.add

    def fail_on_march_partition(self, table, staged):
        if 202103 in staged.values():
            raise Stopped(table.name)
        original_add(self, table, staged)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Store, "add", fail_on_march_partition)
        backfill.backfill(store, pages, RUN_AT, days[0], YESTERDAY)
    assert get_stored_dates(store, GAMES) == days[:2]
    committed_folders = set(store.folders(PLAYER_BOX.name))
    assert backfill.backfill(store, pages, RUN_AT, days[0], YESTERDAY) == [
        date(2021, 3, 1)
    ]
    assert get_stored_dates(store, GAMES) == days and committed_folders < set(
        store.folders(PLAYER_BOX.name)
    )


def test_batches_with_different_schemas_are_appended_by_column_name(spark, store):
    overtime_game = make_game("B", NEW, "Owls", "Pikes", h_g5_score="9")
    regulation_df = make_df(
        spark, [make_game("A", NEW, "Owls", "Pikes")], GAMES.schema
    ).drop("h_g5_score")
    batches = [
        regulation_df,
        regulation_df.limit(0),
        make_df(spark, [overtime_game], GAMES.schema),
    ]
    assert append_batches(store, GAMES, batches) == [1, 0, 1]
    overtime_scores_df = store.read(GAMES).select("game_key", "h_g5_score")
    assert dict(overtime_scores_df.collect()) == {"A": None, "B": "9"}


def test_publish_schedule_uses_inclusive_range_and_overwrites_previous(store, pages):
    publish.publish_schedule(store, pages.schedules, TODAY)
    published_df = publish.published_schedule(store)
    assert_same_rows(
        published_df.select("game_date", "game_day", "home_team_name").collect(),
        [
            ("2021-03-10", "Wednesday", "Team BBB"),
            ("2021-03-24", "Wednesday", 'Île "d\'Or", N/S'),
        ],
    )
    publish.publish_schedule(store, pages.schedules, date(2021, 6, 1), days=3)
    assert publish.published_schedule(store).collect() == []
    with pytest.raises(ValueError, match="integer"):
        publish.publish_schedule(store, pages.schedules, TODAY, days="14")


def test_daily_run_resumes_from_failed_stage(started, pages, stop_at):
    stop_at(team_form_table().name)
    with pytest.raises(Stopped):
        daily.run_daily_jobs(started, pages, TODAY)
    schedule_version = started.version(publish.UPCOMING_GAMES)
    contents_before = collect_store_contents(started)

    daily.run_daily_jobs(started, pages, TODAY)
    assert started.version(publish.UPCOMING_GAMES) == schedule_version
    assert started.read(team_form_table()).count() == 6
    form_folders = started.folders(team_form_table().name)

    daily.run_daily_jobs(started, pages, TODAY)
    assert collect_store_contents(started) == contents_before
    assert started.folders(team_form_table().name) == form_folders


def test_cli_end_to_end(spark, store, tiny_dir, tmp_path, caplog):
    def run_cli(*args: str, today: date = TODAY) -> None:
        cli.main(
            ["--store", store.root, "--data", tiny_dir, "--today", str(today), *args]
        )

    run_cli("setup")
    initial_artifacts = daily.summarize_artifacts(store, TODAY).collect()
    assert all(row.row_count > 0 for row in initial_artifacts)

    earlier_date = date(2020, 3, 1)
    run_cli("freeze", today=earlier_date)
    run_cli(
        "train",
        "linear",
        "--name",
        "streaks",
        "--input",
        "incoming_is_win_streak",
        today=earlier_date,
    )
    run_cli("setup")
    assert_same_rows(
        daily.summarize_artifacts(store, TODAY).collect(), initial_artifacts
    )
    training_set_sizes = [
        training.read_training_set(store, day).count() for day in (earlier_date, TODAY)
    ]
    assert 0 < training_set_sizes[0] < training_set_sizes[1]

    run_cli("train", "forest", "--name", "forest")
    run_cli("train", "linear", "--name", "hindsight", "--input", "is_win")
    run_cli("forecast")
    forecast = spark.read.json(store.published(FORECAST)).collect()
    successful_models = {row.model_name for row in forecast if row.status == "ok"}
    assert successful_models == {training.BASELINE_MODEL, "streaks", "forest"}
    assert {row.model_name for row in forecast if row.status == "bad_input"} == {
        "hindsight"
    }
    assert "hindsight cannot predict" in caplog.text

    run_cli("import")
    run_cli("predict")
    predictions_df = spark.read.json(store.published(PREDICTIONS))
    assert (
        predictions_df.count()
        == spark.read.parquet(f"{tiny_dir}/matchups.parquet").count()
    )
    assert not predictions_df.filter("status = 'ok'").isEmpty()
    run_cli("stream", "requests")
    published_df = spark.read.json(store.published(PREDICTIONS), SERVED_ANSWERS.schema)
    assert_same_table(store.read(SERVED_ANSWERS), published_df)

    run_cli("grade")
    assert (
        store.read(PREDICTION_EVALUATIONS).count()
        == published_df.filter("status = 'ok'").count()
    )
    run_cli("take")
    run_cli("audit", "--to", f"{tmp_path}/audit")
    audit_df = spark.read.parquet(f"{tmp_path}/audit").groupBy("change_kind").count()
    assert audit_df.collect() == [("unchanged", training_set_sizes[1])]
    run_cli("unused", "--to", f"{tmp_path}/unused")
    unused_tables = {
        row.table_name
        for row in spark.read.csv(f"{tmp_path}/unused", header=True).collect()
    }
    assert PLAYER_BOX.name in unused_tables and "models/forest" not in unused_tables

    run_cli(
        "query",
        "publish_upcoming_games",
        "--to",
        f"{tmp_path}/games",
        today=date(2021, 2, 1),
    )
    games = spark.read.parquet(f"{tmp_path}/games").collect()
    assert games and all(row.game_date.startswith("2021-02") for row in games)
