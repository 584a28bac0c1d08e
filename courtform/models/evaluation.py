"""Model evaluation on held-out games.

These functions scan their input more than once, so it should be stored or materialized.
``split_df`` is the training dataset with a ``data_split`` column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
    percentile_approx,
)
from pyspark.sql.types import ArrayType

from courtform.functions.dates import month_start
from courtform.models.catalog import Model
from courtform.models.linear import LABEL, Moments
from courtform.models.trees import (
    ForestParams,
    cross_validate_forests,
    compute_forest_errors,
)
from courtform.operators.frames import create_local_df
from courtform.plans.training import assign_day_fold
from courtform.schemas import DATE, DOUBLE, LONG, build_typed_schema

MIN_TRAINING_ROWS = 40
NUM_FOLDS = 3
RIDGE_PENALTIES = (0.01, 0.1, 1.0)


@dataclass(frozen=True)
class SearchResult:
    """The best model from a search, and every candidate's validation error."""

    description: str
    model: Model
    errors: dict[str, float | None]


def get_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the train split."""
    return split_df.filter("data_split = 'train'")


def mean_absolute_error(prediction: str = "predicted_spread") -> Column:
    """Return an aggregate expression for the MAE of ``prediction`` against the spread."""
    return avg(F.abs(col(LABEL) - col(prediction)))


def compute_daily_errors(split_df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Fit least squares and a mean baseline on the train split, and return their MAE per date."""
    moments = Moments.of(get_train_rows(split_df), inputs)
    scored_df = moments.fit().predict(split_df)
    scored_df = scored_df.withColumn("baseline", lit(moments.label_mean).cast("double"))
    if not moments.rows:
        scored_df = scored_df.withColumn("predicted_spread", lit(None).cast("double"))
    return _aggregate_errors(scored_df, "game_date", "data_split")


def compute_test_mae(daily_errors_df: DataFrame) -> float | None:
    """Compute the overall test MAE from the output of `compute_daily_errors`."""
    test_errors_df = daily_errors_df.filter("data_split = 'test'")
    return test_errors_df.selectExpr("sum(mae * game_count) / sum(game_count)").first()[
        0
    ]


def evaluate_walk_forward(
    training_df: DataFrame, inputs: Sequence[str], min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Compute each month's MAE for a model fitted on all prior months, in two passes total."""
    monthly_moments = Moments.by_group(training_df, inputs, month_start("game_date"))
    model_rows = []
    prior_moments = Moments.empty(inputs)
    for month in sorted(monthly_moments):
        if prior_moments.rows >= min_rows:
            model = prior_moments.fit()
            coefficients = model.intercept, model.weights, model.fill_values
            model_rows.append(
                (month, prior_moments.rows, prior_moments.label_mean, *coefficients)
            )
        prior_moments += monthly_moments[month]

    schema = build_typed_schema(
        month_start=DATE,
        training_rows=LONG,
        baseline=DOUBLE,
        intercept=DOUBLE,
        weights=ArrayType(DOUBLE),
        fills=ArrayType(DOUBLE),
    )
    monthly_models_df = broadcast(
        create_local_df(training_df.sparkSession, model_rows, schema)
    )
    terms = [
        f"weights[{i}] * coalesce(`{name}`, fills[{i}], 0D)"
        for i, name in enumerate(inputs)
    ]
    scored_df = (
        training_df.withColumn("month_start", month_start("game_date"))
        .join(monthly_models_df, "month_start")
        .withColumn("predicted_spread", expr(" + ".join(["intercept", *terms])))
    )
    return _aggregate_errors(scored_df, "month_start", "training_rows")


def with_prediction_intervals(
    split_df: DataFrame, inputs: Sequence[str], coverage: float = 0.8
) -> DataFrame:
    """Add a least-squares prediction and a prediction interval with the target ``coverage``.

    The half-width is the ``coverage`` quantile of the absolute training residuals, inflated to
    correct for in-sample bias: with n rows and p parameters, the in-sample error variance is only
    (n - p) / (n + p) of the out-of-sample error variance.
    """
    model = Moments.of(get_train_rows(split_df), inputs).fit()
    scored_df = model.predict(split_df)
    prediction = col("predicted_spread")
    quantile_expr = percentile_approx(F.abs(col(LABEL) - prediction), coverage)
    residual_quantile = get_train_rows(scored_df).agg(quantile_expr).first()[0] or 0.0
    num_rows = model.training_rows
    num_params = 1 + sum(weight != 0 for weight in model.weights)
    margin = (
        residual_quantile
        * ((num_rows + num_params) / max(num_rows - num_params, 1)) ** 0.5
    )
    return scored_df.withColumns(
        {"spread_low": prediction - margin, "spread_high": prediction + margin}
    )


def search_regressors(df: DataFrame, inputs: Sequence[str]) -> SearchResult:
    """Cross-validate linear models and random forests, then refit the best on all rows.

    Folds are grouped by date. With too few dates for two folds, this falls back to least squares
    without validation.
    """
    penalties = {"least squares": 0.0} | {
        f"ridge {penalty}": penalty for penalty in RIDGE_PENALTIES
    }
    fold_col, num_folds = _assign_folds(df)
    fold_moments = Moments.by_group(df, inputs, fold_col)

    def sum_train_moments(held_out_fold: int | None) -> Moments:
        train_moments = (
            fold_moments[fold] for fold in sorted(fold_moments) if fold != held_out_fold
        )
        return sum(train_moments, Moments.empty(inputs))

    if num_folds < 2:
        return SearchResult(
            "least squares", sum_train_moments(None).fit(), dict.fromkeys(penalties)
        )

    # Compute out-of-fold predictions for every penalty in a single pass.
    scored_df = df
    candidate_cols = [f"_candidate{i}" for i in range(len(penalties))]
    for candidate_col, penalty in zip(candidate_cols, penalties.values()):
        prediction_cols = [f"{candidate_col}_{fold}" for fold in range(num_folds)]
        for fold, prediction_col in enumerate(prediction_cols):
            scored_df = (
                sum_train_moments(fold).fit(penalty).predict(scored_df, prediction_col)
            )
        scored_df = scored_df.withColumn(
            candidate_col, get(array(*prediction_cols), fold_col)
        )
    fold_errors = (
        scored_df.groupBy(fold_col)
        .agg(*map(mean_absolute_error, candidate_cols))
        .collect()
    )
    _, *linear_errors = zip(*sorted(fold_errors))
    forest_errors, best_forest = cross_validate_forests(df, inputs, fold_col, num_folds)
    errors = dict(zip(penalties, map(fmean, linear_errors)))
    errors |= {str(params): error for params, error in forest_errors.items()}

    best_name = min(errors, key=errors.get)
    model = (
        sum_train_moments(None).fit(penalties[best_name])
        if best_name in penalties
        else best_forest
    )
    return SearchResult(best_name, model, errors)


def choose_forest(df: DataFrame, inputs: Sequence[str]) -> ForestParams:
    """Select forest hyperparameters using the same cross-validation as `search_regressors`.

    Falls back to the defaults if there are too few dates for two folds.
    """
    fold_col, num_folds = _assign_folds(df)
    if num_folds < 2:
        return ForestParams()
    errors = compute_forest_errors(df, inputs, fold_col, num_folds)
    return min(errors, key=errors.get)


def _assign_folds(df: DataFrame) -> tuple[Column, int]:
    """Return a date-based fold index column and the number of folds, skipping empty folds."""
    raw_fold = assign_day_fold(NUM_FOLDS, seed="validation")
    used_folds = sorted(df.agg(collect_set(raw_fold)).first()[0])
    return (array_position(lit(used_folds).cast("array<int>"), raw_fold) - 1).cast(
        "int"
    ), len(used_folds)


def _aggregate_errors(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("game_count"),
        mean_absolute_error().alias("mae"),
        mean_absolute_error("baseline").alias("baseline_mae"),
    )
