"""Tests for incremental loads from a page archive that is read through its file index."""

import os
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from courtform.jobs import archive
from courtform.jobs.archive import PageIndex
from courtform.jobs.ingest import Pages, ingest
from courtform.jobs.tables import GAMES, PLAYER_BOX
from courtform.sources.inputs import InputTables
from tests.comparison import assert_same_rows
from tests.conftest import Stopped, corrupt_parquet_files
from tests.samples import (
    RELOADED_AT,
    add_file,
    make_box_page,
    box_path,
    make_df,
    make_listing,
    make_schedule_page,
)

DAYS = [date(2021, 1, day) for day in range(1, 13)]
BOX_PAGES = [make_box_page(day, "AAA", "BBB") for day in DAYS]


@pytest.fixture
def index(store, tmp_path) -> PageIndex:
    for i in range(4):
        add_file(tmp_path / "an archive", "box_pages", BOX_PAGES[i::4])
    return PageIndex(store, "box_pages", str(tmp_path / "an archive/box_pages.parquet"))


def list_index_files(index: PageIndex) -> list[Path]:
    return sorted(Path(index.folder).iterdir())


def lookup_fetch_ids(index: PageIndex, *days: date) -> list[int]:
    paths_df = make_df(
        index.store.spark, [(box_path(day, "BBB"),) for day in days], "page_path string"
    )
    return sorted(row.fetch_id for row in index.read(paths_df, lambda df: df).collect())


def get_fetch_ids(pages: list[dict]) -> list[int]:
    return sorted(page["fetch_id"] for page in pages)


@pytest.mark.parametrize("files_per_read", [1, archive.FILES_PER_READ])
def test_reads_only_files_containing_requested_pages(
    index, monkeypatch, files_per_read
):
    monkeypatch.setattr(archive, "FILES_PER_READ", files_per_read)
    assert index.extend() == 4
    corrupt_parquet_files(list_index_files(index)[1:3])
    assert index.extend() == 0
    assert lookup_fetch_ids(index, *DAYS[::11]) == get_fetch_ids(
        BOX_PAGES[::4] + BOX_PAGES[3::4]
    )
    assert lookup_fetch_ids(index, date(2020, 1, 1)) == []
    is_first_page = col("page_path") == BOX_PAGES[0]["page_path"]
    result_df = index.read(
        is_first_page, lambda df: df.filter(is_first_page).select("html")
    )
    assert_same_rows(result_df.collect(), [(BOX_PAGES[0]["html"],)])


def test_index_handles_old_mtimes_special_filenames_and_overwritten_files(
    index, tmp_path, stop_at
):
    index.extend()
    refetch = make_box_page(DAYS[0], "AAA", "BBB", at=RELOADED_AT)
    add_file(tmp_path / "an archive", "box_pages", [refetch])
    renamed_path = list_index_files(index)[-1].rename(
        Path(index.folder) / "z [copy] {1} 50%.parquet"
    )
    os.utime(renamed_path, (0, 0))
    stop_at("indexed_files/box_pages")
    with pytest.raises(Stopped):
        index.extend()
    assert index.extend() == 1
    assert lookup_fetch_ids(index, DAYS[0]) == get_fetch_ids([*BOX_PAGES[::4], refetch])

    list_index_files(index)[0].write_bytes(list_index_files(index)[1].read_bytes())
    assert index.extend() == 1
    assert lookup_fetch_ids(index, DAYS[0]) == get_fetch_ids([refetch])


def test_incremental_load_skips_old_archive_files_and_game_partitions(
    spark, store, tmp_path
):
    inputs = InputTables(spark, str(tmp_path / "pages"))

    def add_pages_and_ingest(day: date, **ingest_kwargs):
        schedule = make_schedule_page(
            f"2021_games-{day:%B}".lower(), make_listing(day, "AAA", "BBB")
        )
        add_file(tmp_path / "pages", "schedule_pages", [schedule])
        add_file(tmp_path / "pages", "box_pages", [make_box_page(day, "AAA", "BBB")])
        run_at = datetime.combine(day + timedelta(days=1), time(6))
        return ingest(store, Pages.of(inputs), run_at, **ingest_kwargs)

    add_pages_and_ingest(date(2021, 1, 31), start=DAYS[0])
    january_dirs = store.folders(GAMES.name) + store.folders(PLAYER_BOX.name)
    add_pages_and_ingest(date(2021, 2, 28))
    restore = corrupt_parquet_files(
        [*january_dirs, inputs.path("schedule_pages"), inputs.path("box_pages")]
    )
    report = add_pages_and_ingest(date(2021, 3, 9))
    restore()
    assert (report.games, report.player_rows, store.read(PLAYER_BOX).count()) == (
        1,
        12,
        36,
    )
