"""Edge case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from courtform.functions import dates, keys, numbers, verdicts
from courtform.functions.json_text import parse_json_object
from tests.samples import make_df

VALUE_COLUMN = "value"


def assert_maps(spark, expression, cases: dict, input_type: str = "string") -> None:
    result_df = make_df(spark, zip(cases), f"{VALUE_COLUMN} {input_type}").select(
        VALUE_COLUMN, expression
    )
    assert dict(result_df.collect()) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_is_strict_regardless_of_ansi_mode(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    # Synthetic malformed values.
    invalid = dict.fromkeys(
        [None, "", " ", "NaN", "1e3", "12,4", "−4", "5\n", "\t5", "٣", "+", "1d"]
    )
    integers = {
        " +6 ": 6,
        "-0": 0,
        "999999999": 999999999,
        "1234567890": None,
        "2.0": None,
    }
    assert_maps(spark, numbers.read_int(VALUE_COLUMN), invalid | integers)
    decimals = {
        ".512": 0.512,
        "-7.": -7.0,
        " 98 ": 98.0,
        ".": None,
        "1.2.3": None,
        "9" * 400: None,
    }
    assert_maps(
        spark,
        numbers.read_double(VALUE_COLUMN),
        invalid | decimals | {"0" * 400 + "1.5": 1.5},
    )
    assert_maps(
        spark, numbers.read_grouped_int(VALUE_COLUMN), {"18,997": 18997, ",": None}
    )
    durations = {
        "34:12": 2052,
        " 0:07 ": 7,
        "12:30:00": 750,
        "1:2:x": 62,
        "34": None,
        "1: 2": None,
    }
    assert_maps(spark, numbers.clock_seconds(VALUE_COLUMN), invalid | durations)


def test_non_finite_values_become_null(spark):
    df = make_df(
        spark, zip([1.5, float("nan"), float("-inf"), None]), f"{VALUE_COLUMN} double"
    )
    assert df.select(numbers.finite(VALUE_COLUMN)).collect() == [
        (1.5,),
        (None,),
        (None,),
        (None,),
    ]


def test_season_starts_in_july_except_november_in_2020(spark):
    seasons = {
        date(2019, 6, 30): 2019,
        date(2019, 7, 1): 2020,
        date(2020, 10, 31): 2020,
        date(2020, 11, 1): 2021,
        date(2021, 7, 20): 2022,
    }
    assert_maps(spark, dates.season(col(VALUE_COLUMN)), seasons, "date")


def test_date_parsing_requires_valid_date_in_expected_format(spark):
    valid_schedule_dates = {
        "Mon, Mar 1, 2021": date(2021, 3, 1),
        "Fri, Mar 01, 2021": date(2021, 3, 1),
    }
    invalid_schedule_dates = dict.fromkeys(
        ["TBD", "Mar 1, 2021", "Tue, Feb 30, 2021", "", None]
    )
    assert_maps(
        spark,
        dates.parse_schedule_date(col(VALUE_COLUMN)),
        valid_schedule_dates | invalid_schedule_dates,
    )
    malformed = ["2020-2-9", "2020-02-29T00", "2020-02-29\n"]
    invalid_iso_dates = dict.fromkeys(["2021-02-29", "0000-01-01", *malformed])
    assert_maps(
        spark,
        dates.parse_iso_date(col(VALUE_COLUMN)),
        {"2020-02-29": date(2020, 2, 29)} | invalid_iso_dates,
    )


def test_page_suffix_and_page_month_round_trip(spark):
    suffixes = {
        date(2018, 10, 1): "_2019_games-october.html",
        date(2019, 9, 1): "_2019_games-september.html",
        date(2019, 10, 1): "_2020_games-october-2019.html",
        date(2019, 11, 1): "_2020_games-november.html",
        date(2020, 10, 1): "_2021_games-october-2020.html",
    }
    assert_maps(spark, dates.page_suffix(col(VALUE_COLUMN)), suffixes, "date")
    months = {f"/leagues/A_B{suffix}": month for month, suffix in suffixes.items()}
    invalid_paths = [
        "A_2020_games-october.html",
        "A_2021_games-March.html",
        "A_2021_games-mar.html",
        "/",
    ]
    assert_maps(
        spark,
        dates.page_month(col(VALUE_COLUMN)),
        months | dict.fromkeys(invalid_paths),
    )


def test_game_key_requires_team_codes_but_not_start_time(spark):
    game_date = lit(date(2021, 3, 1))
    keys_by_start_time = {
        "7:30p": "AAA20210301BBB730p",
        "": "AAA20210301BBB",
        None: "AAA20210301BBB",
    }
    assert_maps(
        spark,
        keys.game_key(lit("AAA"), game_date, lit("BBB"), col(VALUE_COLUMN)),
        keys_by_start_time,
    )
    assert_maps(
        spark,
        keys.game_key(col(VALUE_COLUMN), game_date, lit("BBB"), lit("")),
        {None: None},
    )


def test_spreads_are_rounded_half_to_even(spark):
    ties = {0.25: 0.2, 0.35: 0.4, -0.25: -0.2, 0.25 + 1e-12: 0.2}
    spreads = {3.26: 3.3, -3.26: -3.3, 0.2501: 0.3, **ties}
    assert_maps(spark, verdicts.point_spread(col(VALUE_COLUMN)), spreads, "double")
    assert_maps(
        spark,
        verdicts.point_spread(col(VALUE_COLUMN)).cast("string"),
        {-0.04: "0.0"},
        "double",
    )


def test_parses_only_well_formed_json_objects(spark):
    valid = {
        ' {"a": "b", "c": 1} ': {"a": "b", "c": "1"},
        "{}": {},
        '{"a": null}': {"a": None},
    }
    malformed = ["", "{'a': 'b'}", '{"a": 1} x', '{"a": 1}}', '{"a"', '{},"b":{}']
    invalid = ["[]", "null", "3", None, '{},"end":null} junk', *malformed]
    assert_maps(
        spark,
        parse_json_object(col(VALUE_COLUMN), "string"),
        valid | dict.fromkeys(invalid),
    )
