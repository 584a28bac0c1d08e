"""Queries that train and evaluate models on games finalized as of a given date."""

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs import training as training_jobs
from courtform.models import evaluation
from courtform.models.linear import Moments
from courtform.operators.frames import create_local_df
from courtform.plans import form, training
from courtform.queries.dataset import LAST_FEATURE_BUILD, TODAY, Dataset
from courtform.schemas import DOUBLE, INT, TEXT, model_inputs, build_typed_schema
from courtform.sources.scratch import materialize
from courtform.sources.store import Store

log = logging.getLogger(__name__)

_GAME_SPLIT_COLUMNS = ("game_key", "game_date", "data_split")


def training_set(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Save and return a dated snapshot of the training set."""
    training_df = Dataset(spark, data_dir).training(as_of)
    return training_jobs.save_training_set(Store.temporary(spark), training_df, as_of)


def audit_training_set(
    spark: SparkSession, data_dir: str, as_of: date = LAST_FEATURE_BUILD.date()
) -> DataFrame:
    """Snapshot the training set from data loaded by ``as_of`` and report changes from later loads."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    initial_loads, _ = data.raw.split_at(datetime.combine(as_of, time.min))
    training_df = training.training_set(
        form.build_feature_table(initial_loads, data.timeline), data.timeline, as_of
    )
    training_jobs.save_training_set(store, training_df, as_of)
    return training_jobs.audit_training_set(store, data.raw, as_of)


def train_spread_model(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Fit and save the baseline linear model, and return its terms."""
    training_df = Dataset(spark, data_dir).training(as_of)
    model = training_jobs.train_linear_model(
        Store.temporary(spark), training_df, model_inputs()
    )
    return model.terms(spark)


def split_by_day(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Assign each game to train or test using a reproducible random split grouped by date."""
    return training.split_by_day(Dataset(spark, data_dir).training(as_of)).select(
        *_GAME_SPLIT_COLUMNS
    )


def evaluate_spread_model(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Fit the baseline model on the train split, log the test MAE and return daily errors."""
    examples_df = _build_train_test_examples(spark, data_dir, as_of)
    errors_df = materialize(
        evaluation.compute_daily_errors(examples_df, model_inputs())
    )
    log.info(
        "mean absolute error on the test days: %s",
        evaluation.compute_test_mae(errors_df),
    )
    return errors_df


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute each month's error using a model retrained on all earlier data."""
    return evaluation.evaluate_walk_forward(
        _build_train_test_examples(spark, data_dir, as_of), model_inputs()
    )


def train_win_classifier(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Fit boosted trees on the train split, save the model and predict home win probabilities."""
    examples_df = _build_train_test_examples(spark, data_dir, as_of)
    predictions_df = training_jobs.train_classifier(
        Store.temporary(spark), examples_df, model_inputs()
    )
    return predictions_df.select(
        *_GAME_SPLIT_COLUMNS, "is_win", "win_probability", "predicted_win"
    )


def tune_spread_regressor(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Select the best candidate regressor on the train split, save it and score every game."""
    examples_df = _build_train_test_examples(spark, data_dir, as_of)
    predictions_df = training_jobs.tune_regressor(
        Store.temporary(spark), examples_df, model_inputs()
    )
    return predictions_df.select(
        *_GAME_SPLIT_COLUMNS, "spread", "predicted_spread", "chosen_model"
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, coverage: float = 0.8
) -> DataFrame:
    """Return each game's predicted spread with a prediction interval at the target ``coverage``."""
    examples_df = _build_train_test_examples(spark, data_dir, as_of)
    intervals_df = evaluation.with_prediction_intervals(
        examples_df, model_inputs(), coverage
    )
    return intervals_df.select(
        *_GAME_SPLIT_COLUMNS, "spread", "predicted_spread", "spread_low", "spread_high"
    )


def select_model_inputs(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Rank the model inputs by forward selection and report the RMSE after each round."""
    training_df = Dataset(spark, data_dir).training(as_of)
    ranking = Moments.of(training_df, model_inputs()).forward_selection()
    return create_local_df(
        spark,
        [
            (round_no, name, rmse)
            for round_no, (name, rmse) in enumerate(ranking, start=1)
        ],
        build_typed_schema(round_no=INT, input_name=TEXT, rmse=DOUBLE),
    )


def _build_train_test_examples(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    split_df = training.split_by_day(Dataset(spark, data_dir).training(as_of))
    return materialize(
        split_df.select(*_GAME_SPLIT_COLUMNS, "spread", "is_win", *model_inputs())
    )
