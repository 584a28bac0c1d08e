"""Tests for scoring prediction requests."""

from datetime import date

import pytest

from courtform import schemas
from courtform.models.catalog import get_catalog_entry, save_model
from courtform.models.linear import LinearModel
from courtform.plans import scoring
from tests.comparison import assert_same_rows
from tests.samples import LOADED_AT, make_df

DOCUMENTS = [
    {
        "team_doc_id": team,
        "game_date": day,
        "streak_counter_is_win": streak,
        "wma_20_pace": pace,
    }
    for team, day, streak, pace in [
        ("Owls", date(2021, 3, 1), 3, 100.0),
        ("N\\S", date(2021, 3, 3), -2, 90.0),
        ("Odd", date(2021, 3, 3), 1, float("nan")),
    ]
]
MODELS = [
    ("pace", -95.0, [("incoming_wma_20_pace", 1.0)]),
    ("rest", 0.0, [("rest_days_difference", 0.125)]),
    (
        "streaks",
        0.0,
        [("incoming_is_win_streak", 1.0), ("opponent_incoming_is_win_streak", 10.0)],
    ),
    ("nothing", 0.04, []),
    (
        "travel",
        0.0,
        [("travel_km", 1.0), ("incoming_wma_20_opponnent_bench_plus_minus", 1.0)],
    ),
    ("weightless", 0.0, [("is_home_team", None), None]),
]


@pytest.fixture
def answer(spark):
    def score_requests(requests, averages_from="away"):
        matchups = [
            (index, LOADED_AT, *request) for index, request in enumerate(requests)
        ]
        predictions_df = scoring.answer_requests(
            make_df(spark, matchups, schemas.MATCHUPS),
            make_df(spark, DOCUMENTS, schemas.team_docs_schema()),
            make_df(spark, MODELS, schemas.SPREAD_MODELS),
            averages_from,
        )
        return sorted(predictions_df.collect())

    return score_requests


def test_features_come_from_correct_team(answer):
    requests = [
        ("Owls", "N\\S", model) for model in ("pace", "rest", "streaks", "nothing")
    ]
    predictions = answer(requests)
    assert [
        (row.predicted_spread, row.point_spread, row.winner) for row in predictions
    ] == [
        (-5.0, -5.0, "N\\S"),
        (0.25, 0.2, "Owls"),
        (-17.0, -17.0, "N\\S"),
        (0.04, 0.0, "N\\S"),
    ]
    expected_message = (
        "I predict the N\\S will beat the Owls by 5.0 points using the pace model!"
    )
    assert predictions[0].message == expected_message
    assert answer(requests, "home")[0].predicted_spread == 5.0


def test_invalid_request_returns_first_matching_status_and_null_outputs(answer):
    statuses = {
        (None, None, None): "unknown_model",
        ("Nobody", "Owls", "Pace"): "unknown_model",
        ("N/S", "Owls", "travel"): "unknown_team",
        ("Owls ", "Owls", "nothing"): "unknown_team",
        ("Owls", "Odd", "travel"): "bad_input",
        ("Owls", "Owls", "weightless"): "bad_input",
        ("Owls", "Odd", "pace"): "missing_value",
    }
    expected = [(status, None, None, None, None, None) for status in statuses.values()]
    assert [row[1:] for row in answer(statuses)] == expected


def test_input_catalog_flags_invalid_model_inputs(spark):
    catalog_df = scoring.build_input_catalog(
        make_df(spark, MODELS[3:], schemas.SPREAD_MODELS)
    )
    assert_same_rows(
        catalog_df.drop("input_name").collect(),
        [
            ("travel", 1, 1.0, "none", False),
            ("travel", 2, 1.0, "away", False),
            ("weightless", 1, None, "constant", False),
            ("weightless", 2, None, "none", False),
        ],
    )


def test_trained_model_imputes_missing_averages(spark, store):
    features = ["incoming_wma_20_pace", "incoming_wma_20_ft_rate"]
    save_model(
        store, "trained", LinearModel(features, [2.0, 0.0], [95.0, None], 1.0, 10)
    )
    (prediction,) = scoring.answer_requests(
        make_df(spark, [(1, LOADED_AT, "Owls", "Odd", "trained")], schemas.MATCHUPS),
        make_df(spark, DOCUMENTS, schemas.team_docs_schema()),
        get_catalog_entry(store, "trained"),
    ).collect()
    assert (prediction.status, prediction.predicted_spread) == ("ok", 191.0)
