"""Streaming ingestion of fetched pages.

Each fetch is parsed once, on arrival, and the latest result is stored per path. A schedule and its
box pages may therefore arrive in any order, and a newer fetch replaces all rows from an older one.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from courtform.jobs.merge import Backlog, merge_latest, replace_keys, scan, stored_rows
from courtform.jobs.publish import UPCOMING_GAMES, export
from courtform.jobs.tables import CHANGED_GAMES, GAMES, PLAYER_BOX, REJECTS
from courtform.operators.frames import with_keys
from courtform.plans import assembly, schedule
from courtform.plans.box_scores import parse_box_fetches
from courtform.plans.pages import FETCH_ORDER, get_current_pages
from courtform.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    SCHEDULE_COLUMNS,
    TEXT,
    TIMESTAMP,
    build_schema,
    build_typed_schema,
)
from courtform.sources.scratch import materialize
from courtform.sources.store import Store, Table
from courtform.streaming.runner import start_micro_batch_query

_HTML_TABLE_TYPE = ArrayType(ArrayType(TEXT))


def _parsed_pages_table(name: str, **content_fields: ArrayType) -> Table:
    fetch_fields = {
        "page_path": TEXT,
        "succeeded": BOOLEAN,
        "fetched_at": TIMESTAMP,
        "fetch_id": LONG,
    }
    schema = build_typed_schema(**fetch_fields, **content_fields)
    key = ("page_path",)
    return Table(name, schema, key, dated_by="fetched_at", sorted_by=key)


_UPCOMING_PAGES = _parsed_pages_table(
    "parsed_upcoming_pages", listings=_HTML_TABLE_TYPE
)
_SCHEDULE_PAGES = _parsed_pages_table(
    "parsed_schedule_pages", listings=_HTML_TABLE_TYPE
)
_BOX_PAGES = replace(
    _parsed_pages_table(
        "parsed_box_pages",
        line_score=_HTML_TABLE_TYPE,
        four_factors=_HTML_TABLE_TYPE,
        player_tables=ArrayType(TEXT),
        player_lines=ArrayType(_HTML_TABLE_TYPE),
    ),
    dated_by=None,
    dated_keys=("page_path",),
)
# Finished games from the current schedules, looked up by game key or box score URL.
_LISTINGS = Table(
    "finished_listings",
    build_schema(
        ["page_path", "row_no", *SCHEDULE_COLUMNS], row_no=INT, game_date=DATE
    ),
    key=("page_path", "row_no"),
    dated_keys=("game_key", "box_score_url"),
)
_RELISTED_GAMES = Table(
    "relisted_games", build_typed_schema(game_key=TEXT, keyless_page=TEXT)
)


def maintain_raw_tables(
    store: Store,
    schedule_fetches: DataFrame,
    box_fetches: DataFrame,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Keep the games, player and rejects tables in sync with the current pages.

    Each batch rebuilds the games that its schedules list or previously listed, and those that link
    to its box pages. Stored games that never appeared in a streamed schedule are left unchanged.
    """
    backlog = Backlog(store, _RELISTED_GAMES)

    def handle_schedule_changes(changes_df: DataFrame) -> None:
        backlog.add(
            _with_listing_key(
                schedule.filter_finished(schedule.explode_listings(changes_df))
            )
        )
        current_pages_df = materialize(get_current_pages(changes_df))
        listings_df = schedule.filter_finished(
            schedule.explode_listings(current_pages_df)
        )
        replace_keys(
            store, _LISTINGS, current_pages_df.select("page_path"), listings_df
        )

    def handle_box_score_changes(changes_df: DataFrame) -> None:
        urls_df = changes_df.selectExpr("page_path AS box_score_url")
        backlog.add(_with_listing_key(stored_rows(store, _LISTINGS, urls_df)))

    def process_batch(schedule_batch_df: DataFrame, box_batch_df: DataFrame) -> None:
        schedules_df = materialize(schedule.get_current_schedules(schedule_batch_df))
        merge_latest(
            store, _SCHEDULE_PAGES, schedules_df, FETCH_ORDER, handle_schedule_changes
        )
        merge_latest(
            store,
            _BOX_PAGES,
            parse_box_fetches(box_batch_df),
            FETCH_ORDER,
            handle_box_score_changes,
        )
        if not backlog.is_clear():
            _rebuild_games(store, backlog.pending(), clock())
            backlog.clear()

    # If other jobs have already populated the store, update by key from the first batch onward.
    if store.exists(GAMES) and not store.exists(_SCHEDULE_PAGES):
        backlog.clear()
    return start_micro_batch_query(
        store, "raw_tables", every, process_batch, schedule_fetches, box_fetches
    )


def maintain_schedule(
    store: Store,
    schedule_fetches: DataFrame,
    days: int = schedule.SCHEDULE_DAYS,
    every: str | None = None,
    today: Callable[[], date] = date.today,
    path: str | None = None,
) -> StreamingQuery:
    """Republish the upcoming games whenever schedules arrive. Past months are not parsed."""

    def process_batch(batch_df: DataFrame) -> None:
        start, end = schedule.get_upcoming_date_range(today(), days)
        upcoming_fetches_df = batch_df.filter(
            schedule.page_overlaps_range(start, date.max)
        )
        merge_latest(
            store,
            _UPCOMING_PAGES,
            schedule.get_current_schedules(upcoming_fetches_df),
            FETCH_ORDER,
        )
        pages_df = stored_rows(store, _UPCOMING_PAGES).filter(
            schedule.page_overlaps_range(start, end)
        )
        upcoming_games_df = schedule.format_published_games(
            schedule.explode_listings(pages_df), start, end
        )
        export(store, UPCOMING_GAMES, upcoming_games_df, "json", path=path)

    return start_micro_batch_query(
        store, "schedule", every, process_batch, schedule_fetches
    )


def _with_listing_key(listings_df: DataFrame) -> DataFrame:
    """Key listings with a null game key by page path, so a change to one does not rebuild all."""
    return listings_df.selectExpr(
        "*", "if(game_key IS NULL, page_path, NULL) AS keyless_page"
    )


def _rebuild_games(
    store: Store, changed_keys_df: DataFrame | None, now: datetime
) -> None:
    """Rebuild all stored rows for the games in ``changed_keys_df`` from the current pages."""

    def filter_affected(df: DataFrame) -> DataFrame:
        return with_keys(_with_listing_key(df), changed_keys_df).drop("keyless_page")

    games_df = materialize(
        assembly.get_finished_games(
            scan(store, _LISTINGS, changed_keys_df, filter_affected)
        )
    )
    pages_df = stored_rows(store, _BOX_PAGES, assembly.get_linked_paths(games_df))
    joined_df = materialize(assembly.join_box_pages(games_df, pages_df))
    game_keys_df = reject_keys_df = None
    if changed_keys_df is not None:
        game_keys_df = changed_keys_df.select("game_key").dropna()
        reject_keys_df = scan(store, REJECTS, narrow=filter_affected).select(
            *REJECTS.key
        )
    Backlog(store, CHANGED_GAMES).add(
        games_df if game_keys_df is None else game_keys_df
    )

    game_rows_df, player_rows_df = assembly.build_timestamped_rows(joined_df, now)
    replace_keys(store, GAMES, game_keys_df, game_rows_df)
    replace_keys(store, PLAYER_BOX, game_keys_df, player_rows_df)
    replace_keys(store, REJECTS, reject_keys_df, assembly.rejected(joined_df))
