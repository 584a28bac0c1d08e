"""Loading finished games and their player lines from stored pages into the raw tables."""

import logging
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from courtform.jobs.archive import PageIndex
from courtform.jobs.merge import (
    SMALL_BATCH_ROWS,
    Backlog,
    deduplicate,
    has_no_data,
    is_known_unique,
    resolve_append_conflicts,
    merge_latest,
    replace_keys,
    scan,
    stored_rows,
)
from courtform.jobs.tables import CHANGED_GAMES, GAMES, PLAYER_BOX, REJECTS
from courtform.operators.changes import effective
from courtform.operators.checks import fail_on_violations, require_non_null
from courtform.operators.frames import union_by_name
from courtform.operators.task_size import small_tasks
from courtform.plans import assembly
from courtform.plans.box_scores import parse_sifted_fetches
from courtform.plans.pages import get_current_pages
from courtform.plans.raw import get_last_game_date
from courtform.plans.schedule import listed_games, page_overlaps_range
from courtform.sources.files import HadoopFiles
from courtform.sources.inputs import InputTables
from courtform.sources.scratch import materialize, scratch_scope
from courtform.sources.store import Store, Table

log = logging.getLogger(__name__)

_UNFINISHED_LOAD = "unfinished_load"


@dataclass(frozen=True)
class Pages:
    """All stored fetches of schedule pages and of box-score pages.

    Those that are folders of ``inputs`` are searched by a `PageIndex`, and others are scanned.
    """

    schedules: DataFrame
    box_scores: DataFrame
    inputs: InputTables | None = None

    @classmethod
    def of(cls, inputs: InputTables) -> Self:
        return cls(inputs.read("schedule_pages"), inputs.read("box_pages"), inputs)

    def schedules_where(self, store: Store, is_wanted: Column) -> DataFrame:
        """The fetches of the schedules whose ``page_path`` meets a condition."""
        return self._read(
            store,
            "schedule_pages",
            self.schedules,
            is_wanted,
            lambda rows: rows.filter(is_wanted),
        )

    def parsed_box_scores(self, store: Store, paths: DataFrame) -> DataFrame:
        """The current page of each ``page_path``, and perhaps of a few others, parsed."""
        parse = partial(parse_sifted_fetches, paths=paths)
        return get_current_pages(
            self._read(store, "box_pages", self.box_scores, paths, parse)
        )

    def _read(
        self,
        store: Store,
        name: str,
        fetches: DataFrame,
        wanted: DataFrame | Column,
        reduce: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        folder = self.inputs and self.inputs.path(name)
        if not (folder and HadoopFiles(store.spark, folder).is_folder(folder)):
            return reduce(fetches)
        index = PageIndex(store, name, folder)
        index.extend()
        return index.read(wanted, reduce)


@dataclass(frozen=True)
class LoadReport:
    """What a load did. ``skipped`` says why it had no range to load, if so."""

    games: int = 0
    player_rows: int = 0
    game_keys: DataFrame | None = None
    skipped: str | None = None


def parse_day(value: str | date) -> date:
    """A date, or text that is a real date written exactly ``YYYY-MM-DD``."""
    if isinstance(value, date):
        return value
    if not isinstance(value, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        raise ValueError(f"dates must be written YYYY-MM-DD, not {value!r}")
    return date.fromisoformat(value)


def ingest(
    store: Store,
    pages: Pages,
    run_at: datetime,
    start: str | date | None = None,
    end: str | date | None = None,
    strict: bool = False,
) -> LoadReport:
    """Load the games from ``start`` through ``end``, then keep the latest load of every key.

    The range runs by default from the day after the last stored game through yesterday, so games
    that were missed before that need an explicit start. With ``strict``, any game that cannot be
    loaded fails the job.
    """
    first = None if start is None else parse_day(start)
    last = run_at.date() - timedelta(days=1) if end is None else parse_day(end)
    if first and end and last < first:
        raise ValueError(f"the end date {last} is before the start date {first}")

    # Appending games moves the default start past them, so a load that stopped before its player
    # rows would never be repeated by itself.
    if unfinished := store.recall(_UNFINISHED_LOAD):
        days = map(date.fromisoformat, unfinished["range"])
        _load_range(
            store,
            pages,
            *days,
            datetime.fromisoformat(unfinished["run_at"]),
            strict=False,
        )

    first = first or _next_load_date(store)
    if first is None:
        report = LoadReport(
            skipped="the games table is empty and no start date was given"
        )
    elif last < first:
        report = LoadReport(skipped=f"the range from {first} to {last} is reversed")
    else:
        report = _load_range(store, pages, first, last, run_at, strict)
    if report.skipped:
        log.warning("nothing was loaded: %s", report.skipped)
    deduplicate_raw_tables(store)
    return report


def prepare_batch(
    store: Store,
    pages: Pages,
    is_wanted_page: Column,
    is_wanted_game: Column,
    strict: bool,
) -> DataFrame:
    """Parse and check the wanted finished games, of the schedules with a wanted ``page_path``.

    Only the box pages that those games link to are parsed, once each, and only the files that
    hold them are read. Earlier rejects of these pages and days are replaced by the new ones.
    """
    with small_tasks(store.spark):
        listings = listed_games(pages.schedules_where(store, is_wanted_page)).filter(
            is_wanted_game
        )
        games = materialize(assembly.get_finished_games(listings))
    require_non_null(
        games if strict else games.filter("game_key IS NOT NULL"),
        GAMES.required,
        "the batch",
    )

    with small_tasks(store.spark):
        box_pages = pages.parsed_box_scores(store, assembly.get_linked_paths(games))
        linked = materialize(assembly.join_box_pages(games, box_pages))
    rejects = assembly.rejected(linked)
    is_redone = coalesce(is_wanted_page & is_wanted_game, lit(False))
    others = stored_rows(store, REJECTS).filter(~is_redone)
    waiting = replace_keys(store, REJECTS, None, others.unionByName(rejects))
    log.info("%s: %d games wait for complete pages", REJECTS.name, waiting)
    if strict:
        fail_on_violations(rejects, "some finished games cannot be loaded")
    return linked


def append_batch(store: Store, linked: DataFrame, loaded_at: datetime) -> LoadReport:
    """Append a prepared batch's games and then its player rows. An empty one writes nothing."""
    games, players = assembly.build_timestamped_rows(linked, loaded_at)
    game_keys = games.select("game_key")
    if game_keys.isEmpty():
        return LoadReport(game_keys=game_keys)
    with small_tasks(store.spark):
        game_count = _load_table(store, GAMES, games)
        return LoadReport(
            game_count, _load_table(store, PLAYER_BOX, players), game_keys
        )


def append_raw(store: Store, table: Table, rows: DataFrame) -> int:
    """Append to a raw table by column name, and note the games for the next feature refresh."""
    mark_changed_games(store, table, rows)
    count = store.append(table, rows)
    log.info("%s: loaded %d rows", table.name, count)
    return count


def merge_loads(
    store: Store, table: Table, rows: DataFrame, backlog: Table = CHANGED_GAMES
) -> int:
    """`merge_latest` into a raw table, noting the games in which more than a load time changes."""

    def note(changes: DataFrame) -> None:
        are_many = store.exists(backlog) and changes.count() > SMALL_BATCH_ROWS
        Backlog(store, backlog).add(
            effective(changes.drop("load_datetime"), table.key, are_many)
        )

    return merge_latest(store, table, rows, note=note, is_scan=True)


def mark_changed_games(store: Store, table: Table, rows: DataFrame) -> None:
    """Have the next feature refresh redo the games of new rows, and of the rows they supersede."""
    resolve_append_conflicts(store, table, rows)
    if store.exists(CHANGED_GAMES):
        superseded = stored_rows(store, table, rows.select(*table.key).distinct())
        Backlog(store, CHANGED_GAMES).add(union_by_name([rows, superseded]))


def append_batches(
    store: Store, table: Table, batches: Sequence[DataFrame]
) -> list[int]:
    """`append_raw` for batches whose columns may differ, skipping empty ones. Counts each."""
    counts = [
        0 if batch.isEmpty() else append_raw(store, table, batch) for batch in batches
    ]
    log.info("%s: loaded %d rows in batches of %s", table.name, sum(counts), counts)
    return counts


def deduplicate_raw_tables(store: Store) -> None:
    """Keep the latest load of every game and every player line.

    The tables are repaired side by side, so that the small one's steps leave no executors idle.
    """
    with ThreadPoolExecutor() as beside:
        games = beside.submit(
            inheritable_thread_target(store.spark)(deduplicate), store, GAMES
        )
        deduplicate(store, PLAYER_BOX)
        games.result()


@scratch_scope()
def _load_table(store: Store, table: Table, rows: DataFrame) -> int:
    """A table without repeated keys stays so, and a reloaded game does not rewrite its month."""
    if has_no_data(store, table) or not is_known_unique(store, table):
        return append_raw(store, table, rows)
    rows = materialize(rows)
    merge_loads(store, table, rows)
    log.info("%s: loaded %d rows", table.name, count := rows.count())
    return count


def _next_load_date(store: Store) -> date | None:
    """The day after the last game, which lies in the latest month unless that was emptied."""
    month = store.last_month(GAMES)
    near = month and store.spark.range(1).select(lit(month).alias("game_date"))
    last_loaded = get_last_game_date(scan(store, GAMES, near)).first()[0]
    if month and (last_loaded or date.min) < month:
        last_loaded = get_last_game_date(stored_rows(store, GAMES)).first()[0]
    return last_loaded and last_loaded + timedelta(days=1)


def _load_range(
    store: Store, pages: Pages, first: date, last: date, run_at: datetime, strict: bool
) -> LoadReport:
    in_range = col("game_date").between(first, last)
    linked = prepare_batch(
        store, pages, page_overlaps_range(first, last), in_range, strict
    )
    store.record(
        _UNFINISHED_LOAD, {"range": [str(first), str(last)], "run_at": str(run_at)}
    )
    report = append_batch(store, linked, run_at)
    store.record(_UNFINISHED_LOAD, None)
    return report
