"""Tests for job requests and column-oriented schedule files. The malformed JSON is synthetic."""

import json
import math
from datetime import date, datetime

from courtform import schemas
from courtform.plans import requests, schedule_files
from courtform.queries import publishing
from tests.comparison import assert_same_rows, assert_same_table
from tests.samples import LOADED_AT, make_df, make_game

TODAY = date(2021, 3, 10)
YESTERDAY = date(2021, 3, 9)
NEXT_LOAD = date(2021, 1, 25)
BAD = (None, None, "bad_payload")


def resolve(spark, job: str, payloads, has_games: bool = True):
    rows = [
        (i, datetime(2021, 3, 10, 23, 59), job, payload)
        for i, payload in enumerate(payloads)
    ]
    games = [make_game("G", date(2021, 1, 24), "Owls", "Pikes")] if has_games else []
    return requests.resolve_requests(
        make_df(spark, rows, schemas.LOAD_REQUESTS),
        make_df(spark, games, schemas.GAMES),
    )


def assert_resolves(spark, job: str, cases: dict, has_games: bool = True) -> None:
    resolved = sorted(resolve(spark, job, cases, has_games).collect())
    assert dict(zip(cases, (row[2:] for row in resolved), strict=True)) == cases


def test_resolves_ingest_requests(spark):
    invalid_dates = [
        '{"StartDate": null}',
        '{"StartDate": 20210101}',
        '{"EndDate": "2021-02-30"}',
    ]
    invalid_payloads = ["", "[]", "null", *invalid_dates]
    assert_resolves(
        spark,
        "ingest",
        {
            None: (NEXT_LOAD, YESTERDAY, "ok"),
            '{"startdate": "x", "ScheduleDays": []}': (NEXT_LOAD, YESTERDAY, "ok"),
            '{"StartDate": "2021-03-09"}': (YESTERDAY, YESTERDAY, "ok"),
            '{"EndDate": "2021-01-01"}': (NEXT_LOAD, date(2021, 1, 1), "reversed"),
            **dict.fromkeys(invalid_payloads, BAD),
        },
    )


def test_start_date_is_required_when_games_table_is_empty(spark):
    cases = {"{}": BAD, '{"StartDate": "2021-03-09"}': (YESTERDAY, YESTERDAY, "ok")}
    assert_resolves(spark, "ingest", cases, has_games=False)


def test_resolves_schedule_requests(spark):
    invalid_days = [
        '"14"',
        "14.0",
        "1e1",
        "true",
        "null",
        "36501",
        "99999999999999999999",
        "[1]",
    ]
    assert_resolves(
        spark,
        "schedule",
        {
            '{"StartDate": 1}': (TODAY, date(2021, 3, 24), "ok"),
            '{"ScheduleDays": 0}': (TODAY, TODAY, "ok"),
            '{"ScheduleDays":3,"x":{"a":1,"a":2}}': (TODAY, date(2021, 3, 13), "ok"),
            '{},"end":null} junk': BAD,
            '{"ScheduleDays": -1}': (TODAY, YESTERDAY, "reversed"),
            **{f'{{"ScheduleDays": {value}}}': BAD for value in invalid_days},
        },
    )


def test_date_ranges_are_split_at_month_boundaries(spark):
    payloads = [
        '{"StartDate": "2020-11-15", "EndDate": "2021-01-10"}',
        '{"EndDate": "2020-01-01"}',
    ]
    assert sorted(
        requests.month_chunks(resolve(spark, "ingest", payloads)).collect()
    ) == [
        (0, 1, date(2020, 11, 15), date(2020, 11, 30)),
        (0, 2, date(2020, 12, 1), date(2020, 12, 31)),
        (0, 3, date(2021, 1, 1), date(2021, 1, 10)),
    ]


def test_schedule_columns_are_aligned_by_index_and_malformed_files_are_reported(spark):
    content = {
        "home_team_name": {
            "10": "O'Neill's",
            "2": "Île",
            "x": "no",
            "-1": "no",
            "1.0": "no",
        },
        "visitor_team_name": {"2": None, "10": 76},
        "unknown": {"5": "no"},
    }
    malformed = [
        None,
        " ",
        '{"game_key": {"0"',
        "[]",
        '{"game_key": {"0": "k"}, "b": 1}',
    ]
    trailing_data_json = '{"game_key": {"0": "k"}},"end":null} junk'
    texts = enumerate([json.dumps(content), "{}", *malformed, trailing_data_json])
    files_df = make_df(
        spark,
        [(file_id, LOADED_AT, text) for file_id, text in texts],
        schemas.UPCOMING_FILES,
    )
    assert_same_rows(
        schedule_files.parse_fixtures(files_df)
        .select("file_id", "row_index", "fixture_label")
        .collect(),
        [
            (0, 2, "None vs. Île at None on None, None"),
            (0, 10, "76 vs. O'Neill's at None on None, None"),
        ],
    )
    malformed_df = schedule_files.unreadable_files(files_df).select(
        "file_id", "problem"
    )
    assert dict(malformed_df.collect()) == {
        2: "missing",
        3: "empty",
        4: "broken_json",
        5: "wrong_layout",
        6: "wrong_layout",
        7: "broken_json",
    }


def test_schedule_files_round_trip(spark, small_dir):
    upcoming_df = publishing.publish_upcoming_games(spark, small_dir)
    small_files_df = schedule_files.build_schedule_files(upcoming_df, games_per_file=12)
    assert small_files_df.count() == math.ceil(upcoming_df.count() / 12) > 1
    for files_df in (
        publishing.columnar_schedule_files(spark, small_dir),
        small_files_df,
    ):
        assert_same_table(
            schedule_files.parse_fixtures(files_df).select(upcoming_df.columns),
            upcoming_df,
        )

    first_file = json.loads(small_files_df.filter("file_id = 1").first().file_json)
    assert all(
        list(cells) == [str(index) for index in range(12)]
        for cells in first_file.values()
    )
