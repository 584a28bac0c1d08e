"""Queries that generate predictions from stored and newly trained models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtform.jobs.features import build_features
from courtform.jobs.predictions import FORECAST_SCHEMA, grade_answers, publish_forecast
from courtform.jobs.publish import publish_schedule
from courtform.jobs.training import (
    BASELINE_MODEL,
    freeze_training_set,
    train_forest,
    train_linear_model,
)
from courtform.models.catalog import get_catalog_entry, import_models
from courtform.operators.frames import repartition_for_parallelism
from courtform.plans import exploration, form, raw, schedule, scoring, training
from courtform.queries.dataset import TODAY, Dataset
from courtform.schemas import model_inputs
from courtform.sources.inputs import InputTables
from courtform.sources.scratch import materialize
from courtform.sources.store import Store
from courtform.sources.text_formats import read_text


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored model's inputs and their sources at scoring time."""
    return scoring.build_input_catalog(
        InputTables(spark, data_dir).read("spread_models")
    )


def distinct_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct teams, seasons, team documents and models that a user can select."""
    inputs = InputTables(spark, data_dir)
    games_df = raw.current_games(inputs.read("games"), through="home_team_name")
    return exploration.choices(
        games_df, inputs.read("team_docs"), inputs.read("spread_models")
    )


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input values for each prediction request."""
    return scoring.get_input_values(
        _read_matchups_with_models(InputTables(spark, data_dir))
    )


def predict_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction for each request, or the reason it could not be scored."""
    inputs = InputTables(spark, data_dir)
    team_docs_df = inputs.read("team_docs")
    models_df = inputs.read("spread_models")
    return scoring.answer_requests(_read_matchups(inputs), team_docs_df, models_df)


def predict_spreads_home_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the home team's averages and report where this reverses the served prediction."""
    return scoring.compare_average_sources(
        _read_matchups_with_models(InputTables(spark, data_dir))
    )


def predict_upcoming(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Train and save the baseline model, then score the next two weeks with the saved model."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    features_df = materialize(data.features)
    train_linear_model(
        store, training.training_set(features_df, data.timeline, today), model_inputs()
    )
    upcoming_df = schedule.upcoming_games(data.inputs.read("schedule_pages"), today)
    saved_model = get_catalog_entry(store, BASELINE_MODEL)
    forecast_df = scoring.predict_fixtures(
        upcoming_df, form.team_snapshot(features_df), saved_model
    )
    return forecast_df.drop("model_name")


def forecast_all_models(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    store: Store | None = None,
    path: str | None = None,
) -> DataFrame:
    """Publish two-week forecasts from the imported models, a linear model and a random forest."""
    data = Dataset(spark, data_dir)
    store = store or Store.temporary(spark)
    import_models(store, data.inputs.read("spread_models"))
    build_features(store, data.raw)
    training_df = freeze_training_set(store, today)
    train_linear_model(store, training_df, model_inputs())
    train_forest(store, training_df, model_inputs())
    publish_schedule(store, data.inputs.read("schedule_pages"), today)
    return read_text(spark, publish_forecast(store, path), "json", FORECAST_SCHEMA)


def grade_served_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each served prediction against the game its teams played in the next two weeks."""
    data = Dataset(spark, data_dir)
    matchups_df = scoring.with_current_form(
        data.inputs.read("matchups"), data.inputs.read("team_docs")
    )
    predictions_df = scoring.score(
        scoring.with_named_model(matchups_df, data.inputs.read("spread_models"))
    )
    return grade_answers(Store.temporary(spark), predictions_df, data.raw.games)


def predict_all_pairings(
    spark: SparkSession, data_dir: str, season: int = 2021
) -> DataFrame:
    """Score each pair of teams that meet in a season with every stored model, at both venues."""
    data = Dataset(spark, data_dir)
    season_games_df = data.perspective.filter(col("season") == season)
    snapshot_df = materialize(form.team_snapshot(data.features))
    return scoring.predict_pairings(
        season_games_df, snapshot_df, data.inputs.read("spread_models")
    )


def replay_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical requests using both teams' form as of the request date."""
    data = Dataset(spark, data_dir)
    matchups_df = scoring.with_form_at_request(
        _read_matchups(data.inputs), data.features
    )
    with_models_df = scoring.with_named_model(
        matchups_df, data.inputs.read("spread_models")
    )
    return scoring.score(with_models_df).selectExpr(
        "matchup_id",
        "home_form.game_date AS home_form_date",
        "away_form.game_date AS away_form_date",
        "status",
        "predicted_spread",
    )


def backtest_stored_models(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute each stored model's error on historical games, per season."""
    data = Dataset(spark, data_dir)
    return scoring.backtest(data.training(as_of), data.inputs.read("spread_models"))


def _read_matchups(inputs: InputTables) -> DataFrame:
    return repartition_for_parallelism(inputs.read("matchups"), "matchup_id")


def _read_matchups_with_models(inputs: InputTables) -> DataFrame:
    matchups_df = scoring.with_current_form(
        _read_matchups(inputs), inputs.read("team_docs")
    )
    return scoring.with_named_model(matchups_df, inputs.read("spread_models"))
