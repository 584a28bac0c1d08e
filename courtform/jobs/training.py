"""Jobs for snapshotting training data and for training and saving models."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from courtform.jobs.features import read_features, stored_window
from courtform.jobs.merge import replace_keys
from courtform.jobs.tables import training_table
from courtform.models.catalog import load_model, save_model
from courtform.models.evaluation import choose_forest, search_regressors, get_train_rows
from courtform.models.linear import LinearModel, Moments
from courtform.models.trees import fit_spread_forest, fit_win_classifier
from courtform.operators.frames import create_local_df
from courtform.plans.form import build_feature_table, build_team_timeline
from courtform.plans.raw import RawTables
from courtform.plans.training import compare_training_sets, split_by_day, training_set
from courtform.schemas import BOOLEAN, DOUBLE, TEXT, build_typed_schema
from courtform.sources.scratch import materialize
from courtform.sources.store import Store, Table

log = logging.getLogger(__name__)

BASELINE_MODEL = "baseline_linear_model"
WIN_CLASSIFIER = "boosted_win_classifier"
TUNED_MODEL = "tuned_spread_model"
NONLINEAR_MODEL = "nonlinear_model"

SEARCH_RESULTS = Table(
    "model_searches",
    build_typed_schema(
        model_name=TEXT, candidate=TEXT, validation_mae=DOUBLE, is_chosen=BOOLEAN
    ),
    key=("model_name", "candidate"),
)


def freeze_training_set(store: Store, as_of: date) -> DataFrame:
    """Build a training set from the stored features, save it as a dated snapshot and return it."""
    features = read_features(store)
    return save_training_set(
        store, training_set(features, build_team_timeline(features), as_of), as_of
    )


def save_training_set(store: Store, training_df: DataFrame, as_of: date) -> DataFrame:
    """Overwrite the training snapshot for ``as_of``, leaving other dates unchanged."""
    window = stored_window(store)
    store.replace(training_table(as_of, window), training_df)
    store.record(_window_metadata_key(as_of), window)
    return read_training_set(store, as_of)


def get_frozen_window(store: Store, as_of: date) -> int:
    """Return a snapshot's rolling window size in games, regardless of the current setting."""
    if not (window := store.recall(_window_metadata_key(as_of))):
        raise FileNotFoundError(f"no training set was frozen on {as_of}")
    return window


def read_training_set(store: Store, as_of: date) -> DataFrame:
    """Read the training snapshot for ``as_of``."""
    return store.read(training_table(as_of, get_frozen_window(store, as_of)))


def audit_training_set(store: Store, raw: RawTables, as_of: date) -> DataFrame:
    """Compare a snapshot with a rebuild from the current raw data, without modifying the store."""
    window = get_frozen_window(store, as_of)
    timeline = build_team_timeline(raw.game_loads)
    rebuilt = training_set(build_feature_table(raw, timeline, window), timeline, as_of)
    audit = materialize(
        compare_training_sets(read_training_set(store, as_of), rebuilt, window)
    )
    change_counts = dict(audit.groupBy("change_kind").count().collect())
    log.info(
        "rows of the training set of %s by kind of change: %s", as_of, change_counts
    )
    return audit


def train_linear_model(
    store: Store,
    training_df: DataFrame,
    inputs: Sequence[str],
    name: str = BASELINE_MODEL,
) -> LinearModel:
    """Fit the spread by least squares and return the model as saved. No rows save no model."""
    model = Moments.of(training_df, inputs).fit()
    log.info("%s: fitted on %d rows", name, model.training_rows)
    if not model.training_rows:
        return model
    save_model(store, name, model)
    return load_model(store, name)


def train_forest(
    store: Store,
    training_df: DataFrame,
    inputs: Sequence[str],
    name: str = NONLINEAR_MODEL,
) -> None:
    """Fit the best of `tune_regressor`'s candidate forests on all rows and save it.

    Nothing is saved for empty input.
    """
    best_params = choose_forest(get_train_rows(split_by_day(training_df)), inputs)
    log.info("%s: chose a %s", name, best_params)
    if model := fit_spread_forest(training_df, inputs, **best_params._asdict()):
        save_model(store, name, model)


def train_classifier(
    store: Store, split_df: DataFrame, inputs: Sequence[str], name: str = WIN_CLASSIFIER
) -> DataFrame:
    """Fit a win classifier on the train split, save it and return predictions for all rows.

    If the train split is empty, nothing is saved and every game gets a win probability of 0.5.
    """
    model = fit_win_classifier(get_train_rows(split_df), inputs)
    if model:
        save_model(store, name, model)
        scored = model.predict(split_df, "win_probability")
    else:
        scored = split_df.withColumn("win_probability", lit(0.5))
    return scored.withColumn("predicted_win", expr("int(win_probability > 0.5)"))


def tune_regressor(
    store: Store, split_df: DataFrame, inputs: Sequence[str], name: str = TUNED_MODEL
) -> DataFrame:
    """Run a model search on the train split and return predictions for all rows.

    Saves the best model and the validation error of every candidate.
    """
    search = search_regressors(get_train_rows(split_df), inputs)
    trials = [
        (name, candidate, mae, candidate == search.description)
        for candidate, mae in search.errors.items()
    ]
    results = create_local_df(store.spark, trials, SEARCH_RESULTS.schema)
    replace_keys(store, SEARCH_RESULTS, results.select("model_name"), results)
    if search.model.training_rows:
        save_model(store, name, search.model)
    return search.model.predict(split_df).withColumn(
        "chosen_model", lit(search.description)
    )


def _window_metadata_key(as_of: date) -> str:
    return f"training_set_{as_of:%Y%m%d}"
