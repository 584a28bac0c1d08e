"""Generate predictions from a store's team documents and saved linear or tree models."""

import logging

from pyspark.sql import DataFrame

from courtform.jobs.features import read_documents, read_features, stored_window
from courtform.jobs.merge import stored_rows
from courtform.jobs.publish import export, published_schedule
from courtform.jobs.tables import team_docs_table
from courtform.models.catalog import MODELS, load_tree_regressors
from courtform.operators.frames import without_keys
from courtform.plans.form import team_snapshot
from courtform.plans.grading import grade_predictions, build_model_report
from courtform.plans.scoring import answer_requests, bind_models, predict_fixtures
from courtform.plans.team_games import team_perspective
from courtform.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    build_schema,
    build_typed_schema,
)
from courtform.sources.scratch import materialize, scratch_scope
from courtform.sources.store import Store, Table

log = logging.getLogger(__name__)

PREDICTIONS = "request_answers"
FORECAST = "forecast"
FORECAST_SCHEMA = build_schema(
    [
        "game_key",
        "model_name",
        "game_date",
        "home_team_name",
        "visitor_team_name",
        "status",
        "predicted_spread",
        "point_spread",
        "winner",
    ],
    game_date=DATE,
    predicted_spread=DOUBLE,
    point_spread=DOUBLE,
)
PREDICTION_EVALUATIONS = Table(
    "graded_answers",
    build_typed_schema(
        matchup_id=LONG,
        model_name=TEXT,
        predicted_spread=DOUBLE,
        game_key=TEXT,
        game_date=DATE,
        spread=INT,
        absolute_error=DOUBLE,
        winner_correct=BOOLEAN,
    ),
    key=("matchup_id",),
)


def import_documents(store: Store, team_docs: DataFrame) -> int:
    """Insert documents for teams not yet in the store and return the number inserted."""
    table = team_docs_table()
    existing_keys = stored_rows(store, table).select(*table.key)
    return store.append(table, without_keys(team_docs, existing_keys))


def score_requests(
    store: Store, matchups: DataFrame, averages_from: str = "home"
) -> DataFrame:
    """Score each request with the current team documents and models, including the form dates.

    The saved models were trained on the home team's averages, so those are the default here.
    """
    documents = read_documents(store)
    models = store.read(MODELS)
    window = stored_window(store)
    tree_models = load_tree_regressors(store)
    return answer_requests(
        matchups,
        documents,
        models,
        averages_from,
        window,
        tree_models,
        with_form_dates=True,
    )


def publish_predictions(
    store: Store,
    matchups: DataFrame,
    averages_from: str = "home",
    path: str | None = None,
) -> str:
    """Publish the results of `score_requests` as JSON Lines and return the output path."""
    predictions = score_requests(store, matchups, averages_from)
    return export(store, PREDICTIONS, predictions, "json", path=path)


@scratch_scope()
def publish_forecast(store: Store, path: str | None = None) -> str:
    """Publish every model's predictions for upcoming games as JSON Lines and return the path.

    Models that cannot predict a spread from the stored form are logged and flagged in the output.
    """
    window = stored_window(store)
    models = store.read(MODELS)
    tree_models = load_tree_regressors(store)
    snapshot = materialize(team_snapshot(read_features(store), window))
    forecast = predict_fixtures(
        published_schedule(store), snapshot, models, window, tree_models
    )
    for model in (
        bind_models(models, window, tree_models).filter("NOT model_usable").collect()
    ):
        log.warning("%s cannot predict a spread from the stored form", model.model_name)
    return export(
        store, FORECAST, forecast.select(FORECAST_SCHEMA.names), "json", path=path
    )


@scratch_scope()
def grade_answers(store: Store, answered: DataFrame, games: DataFrame) -> DataFrame:
    """Evaluate scored requests against the current game results.

    Overwrites `PREDICTION_EVALUATIONS` and returns its contents.
    """
    store.replace(
        PREDICTION_EVALUATIONS, grade_predictions(answered, team_perspective(games))
    )
    for metrics in build_model_report(
        store.read(PREDICTION_EVALUATIONS)
    ).toLocalIterator():
        log.info(
            "%s: %d answers graded, mean absolute error %s, share of right winners %s",
            *metrics
        )
    return store.read(PREDICTION_EVALUATIONS)
