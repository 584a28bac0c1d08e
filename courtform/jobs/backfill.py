"""Month-by-month historical backfill of the raw tables."""

import logging
from calendar import monthrange
from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from courtform.functions.dates import month_start, page_month
from courtform.jobs.ingest import (
    Pages,
    deduplicate_raw_tables,
    parse_day,
    mark_changed_games,
    prepare_batch,
)
from courtform.jobs.merge import stored_rows
from courtform.jobs.tables import GAMES, PLAYER_BOX, REJECTS
from courtform.operators.frames import union_by_name
from courtform.plans.assembly import build_timestamped_rows
from courtform.plans.requests import count_stored_pages
from courtform.sources.scratch import scratch_scope
from courtform.sources.store import Layout, Store, Table

log = logging.getLogger(__name__)

# Small months are batched to amortize the fixed cost of each step. A step ends at either limit,
# which bounds the parsing work lost on interruption; a large month gets its own step. Each step may
# scan the whole archive, so the remaining months are batched up to the size of the largest one.
MONTHS_PER_STEP = 24
SCHEDULES_PER_STEP = 2_000

_FINISHED_MONTHS = "backfilled_months"


def backfill(
    store: Store,
    pages: Pages,
    run_at: datetime,
    start: str | date,
    end: str | date,
    months_per_step: int = MONTHS_PER_STEP,
    strict: bool = False,
) -> list[date]:
    """Load each month in the range from its own schedule pages, and return the months loaded.

    Months are appended and checkpointed one at a time, and completed months are not reloaded.
    Months with no stored schedule are skipped but not checkpointed, so a later run retries them.
    """
    start_date = parse_day(start)
    end_date = parse_day(end)
    if end_date < start_date:
        raise ValueError(
            f"the end date {end_date} is before the start date {start_date}"
        )
    for table in (GAMES, PLAYER_BOX):
        if not store.exists(table):
            store.clear(table)

    def get_checkpoint_key(month: date) -> str:
        month_end = month.replace(day=monthrange(month.year, month.month)[1])
        return f"{max(month, start_date)}/{min(month_end, end_date)}"

    completed = set(store.recall(_FINISHED_MONTHS) or [])
    page_counts = _count_schedule_pages_by_month(pages, start_date, end_date)
    pending_months = {
        month: count
        for month, count in page_counts.items()
        if get_checkpoint_key(month) not in completed
    }
    schedule_month = page_month(col("page_path"))
    in_range = col("game_date").between(start_date, end_date) & (
        month_start("game_date") == schedule_month
    )
    for batch_months in _chunk_months(pending_months, months_per_step):
        with scratch_scope():
            batch_df = prepare_batch(
                store, pages, schedule_month.isin(batch_months), in_range, strict
            )
            staged = list(_stage_batch(store, batch_df, run_at))
        for month in batch_months:
            for table, layout in staged:
                to_commit = [
                    folder
                    for folder, partition in layout.items()
                    if partition <= int(f"{month:%Y%m}")
                ]
                store.add(table, {folder: layout.pop(folder) for folder in to_commit})
            completed.add(get_checkpoint_key(month))
            store.record(_FINISHED_MONTHS, sorted(completed))
            log.info("finished the month from %s", month)
    deduplicate_raw_tables(store)
    return list(pending_months)


def monthly_totals(store: Store) -> DataFrame:
    """Count the stored games, player rows and rejected games per month."""
    tables = {
        "games_loaded": GAMES,
        "player_rows_loaded": PLAYER_BOX,
        "games_rejected": REJECTS,
    }
    month = month_start("game_date").alias("month_start")
    combined_df = union_by_name(
        stored_rows(store, table).select(month, lit(1).alias(name))
        for name, table in tables.items()
    )
    return combined_df.groupBy("month_start").agg(
        *(F.count(name).alias(name) for name in tables)
    )


def _count_schedule_pages_by_month(
    pages: Pages, start_date: date, end_date: date
) -> dict[date, int]:
    """Count the stored schedule pages per month in the range, ordered by month."""
    in_range = col("month_start").between(start_date.replace(day=1), end_date)
    return dict(sorted(count_stored_pages(pages.schedules).filter(in_range).collect()))


def _chunk_months(
    page_counts: dict[date, int], months_per_step: int
) -> Iterator[list[date]]:
    batch = []
    max_pages = max([SCHEDULES_PER_STEP, *page_counts.values()])
    for month in page_counts:
        exceeds_limit = sum(map(page_counts.get, [*batch, month])) > max_pages
        if batch and (exceeds_limit or len(batch) >= months_per_step):
            yield batch
            batch = []
        batch.append(month)
    if batch:
        yield batch


def _stage_batch(
    store: Store, batch_df: DataFrame, run_at: datetime
) -> Iterator[tuple[Table, Layout]]:
    """Stage a batch's game and player rows in monthly partitions without committing them."""
    for table, df in zip((GAMES, PLAYER_BOX), build_timestamped_rows(batch_df, run_at)):
        mark_changed_games(store, table, df)
        yield table, store.stage(table, df)[0]
