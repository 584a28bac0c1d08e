"""Queries that ingest, deduplicate, cast and audit the raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from courtform.jobs import backfill
from courtform.jobs.ingest import ingest
from courtform.jobs.merge import deduplicate, stored_rows
from courtform.jobs.storage import find_unused_folders
from courtform.jobs.tables import GAMES, PLAYER_BOX
from courtform.operators.checks import fail_on_violations
from courtform.operators.frames import (
    union_by_name,
    repartition_for_parallelism,
    with_keys,
)
from courtform.operators.profile import audit_keys
from courtform.plans import audits, raw, requests
from courtform.queries.dataset import FIRST_DAY, RUN_AT, Dataset
from courtform.sources.inputs import InputTables
from courtform.sources.store import Store, Table


def daily_ingest(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    start: str | date | None = None,
    end: str | date | None = None,
) -> DataFrame:
    """Run the daily ingest and return the games table with a player row count per game."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(GAMES, PLAYER_BOX)
    ingest(store, data.pages, run_at, start, end)
    return raw.with_player_row_count(
        stored_rows(store, GAMES), stored_rows(store, PLAYER_BOX)
    )


def reload_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str | date = "2019-10-01",
    end: str | date = "2021-01-24",
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Reload a historical date range and report whether each game was inserted or updated."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(GAMES, PLAYER_BOX)
    game_keys = ingest(store, data.pages, run_at, start, end).game_keys
    before_df = raw.current_games(with_keys(data.raw.game_loads, game_keys))
    changes_df = audits.diff_games(before_df, stored_rows(store, GAMES, game_keys))
    return raw.with_player_row_count(
        changes_df, stored_rows(store, PLAYER_BOX, game_keys)
    )


def historical_backfill(
    spark: SparkSession,
    data_dir: str,
    start: str | date = FIRST_DAY,
    end: str | date = "2021-03-09",
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Backfill empty tables from the stored pages and return monthly load and reject counts."""
    store = Store.temporary(spark)
    backfill.backfill(store, Dataset(spark, data_dir).pages, run_at, start, end)
    return backfill.monthly_totals(store)


def dedupe_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the games table, keeping the latest load of each game."""
    return _load_repaired_table(Dataset(spark, data_dir), GAMES)


def dedupe_player_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the player table, keeping the latest load of each player row."""
    return _load_repaired_table(Dataset(spark, data_dir), PLAYER_BOX)


def unused_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and deduplicate the raw tables, then list the directories left unused."""
    inputs = InputTables(spark, data_dir)
    store = Store.temporary(spark)
    for table in (GAMES, PLAYER_BOX):
        loads_df = inputs.read(table.name)
        store.replace(table, loads_df, source=loads_df)
        deduplicate(store, table)
    return find_unused_folders(store)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw table for duplicate keys and report the date to resume loading from."""
    inputs = InputTables(spark, data_dir)
    return union_by_name(
        audit_keys(inputs.read(table.name), *table.key, "game_date").select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (GAMES, PLAYER_BOX)
    )


def latest_day_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games on the latest game date."""
    return raw.latest_day_games(Dataset(spark, data_dir).raw.game_loads)


def cast_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the current games' numeric strings to numbers and add the home spread and season."""
    return raw.typed_games(Dataset(spark, data_dir).raw.games)


def cast_player_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the current player rows' numeric strings to numbers and add seconds played."""
    return raw.typed_players(_read_repartitioned_players(Dataset(spark, data_dir)))


def cast_failures(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return scraped values that fail numeric parsing. With ``strict``, raise if there are any."""
    data = Dataset(spark, data_dir)
    failures_df = raw.unreadable_values(
        data.raw.games, _read_repartitioned_players(data)
    )
    if strict:
        fail_on_violations(failures_df, "some numbers cannot be read")
    return failures_df


def load_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw games and player tables are consistent for each game."""
    data = Dataset(spark, data_dir)
    return audits.load_consistency(data.raw.games, data.raw.players)


def resolve_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ingest or schedule job request and resolve its date range."""
    inputs = InputTables(spark, data_dir)
    return requests.resolve_requests(inputs.read("load_requests"), inputs.read("games"))


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly schedule pages each valid request needs and count those already stored."""
    fetches_df = InputTables(spark, data_dir).read("schedule_pages")
    return requests.page_manifest(resolve_load_requests(spark, data_dir), fetches_df)


def month_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid ingest request into chunks at month boundaries."""
    ingest_requests_df = resolve_load_requests(spark, data_dir).filter(
        "job_name = 'ingest'"
    )
    return requests.month_chunks(ingest_requests_df)


def _read_repartitioned_players(data: Dataset) -> DataFrame:
    return raw.current_players(
        repartition_for_parallelism(data.raw.player_loads, *PLAYER_BOX.key)
    )


def _load_repaired_table(data: Dataset, table: Table) -> DataFrame:
    store = data.working_copy(table)
    deduplicate(store, table)
    return store.read(table)
