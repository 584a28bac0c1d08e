"""MLlib tree ensembles that use the same features as the linear model."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from math import ceil
from statistics import fmean
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr

from courtform.models.linear import LABEL

_SEED = 7
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 1_000_000
_DEFAULT_NUM_TASKS = 64


class ForestParams(NamedTuple):
    """Random forest hyperparameters."""

    depth: int = 5
    leaf_rows: int = 10
    trees: int = 30

    def __str__(self) -> str:
        return (
            f"random forest of depth {self.depth} with {self.leaf_rows} rows per leaf"
        )


# Deeper trees need more rows per leaf, since a single game's spread is mostly noise.
FOREST_PARAM_GRID = (ForestParams(3, 10), ForestParams(5, 10), ForestParams(7, 40))


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble with its features and a null fill value for each."""

    inputs: Sequence[str]
    fill_values: Sequence[float | None]
    ensemble: GBTClassificationModel | RandomForestRegressionModel
    training_rows: int

    def predict(
        self, rows: DataFrame, output_col: str = "predicted_spread"
    ) -> DataFrame:
        """Add a regressor's prediction or a classifier's positive-class probability."""
        features = _assemble_features(self.inputs, self.fill_values)
        scored_df = self.ensemble.transform(rows.withColumn("features", features))
        is_classifier = isinstance(self.ensemble, GBTClassificationModel)
        prediction = (
            vector_to_array(col("probability"))[1]
            if is_classifier
            else col("prediction")
        )
        return scored_df.select(*rows.columns, prediction.alias(output_col))


def fit_win_classifier(
    rows: DataFrame,
    inputs: Sequence[str],
    trees: int = 12,
    depth: int = 3,
    step: float = 0.2,
) -> TreeModel | None:
    """Fit a gradient-boosted classifier for ``is_win``. Return None if ``rows`` is empty."""
    estimator = GBTClassifier(
        labelCol="is_win", maxIter=trees, maxDepth=depth, stepSize=step, seed=_SEED
    )
    return _fit(estimator, rows, inputs)


def fit_spread_forest(
    rows: DataFrame, inputs: Sequence[str], **settings: int
) -> TreeModel | None:
    """Fit a random forest for the spread. Return None if ``rows`` is empty.

    ``settings`` override the `ForestParams` defaults.
    """
    estimator = RandomForestRegressor(labelCol=LABEL, seed=_SEED)
    return _fit(
        estimator.copy(_build_param_map(estimator, ForestParams(**settings))),
        rows,
        inputs,
    )


def cross_validate_forests(
    rows: DataFrame, inputs: Sequence[str], fold_col: Column, num_folds: int
) -> tuple[dict[ForestParams, float], TreeModel]:
    """Return the errors from `compute_forest_errors` and the best forest refitted on all rows."""
    errors = compute_forest_errors(rows, inputs, fold_col, num_folds)
    return errors, fit_spread_forest(
        rows, inputs, **min(errors, key=errors.get)._asdict()
    )


def compute_forest_errors(
    rows: DataFrame, inputs: Sequence[str], fold_col: Column, num_folds: int
) -> dict[ForestParams, float]:
    """Compute the cross-validated MAE for each entry in `FOREST_PARAM_GRID`.

    ``fold_col`` assigns each row a fold from 0 to ``num_folds`` - 1. No fold may be empty.
    """
    features_df = _prepare_training_data(
        rows.withColumn("fold", fold_col), inputs, LABEL, "fold"
    )[0].cache()
    try:
        features_df.count()
        fold_errors = [_evaluate_fold(features_df, fold) for fold in range(num_folds)]
    finally:
        features_df.unpersist()
    return dict(zip(FOREST_PARAM_GRID, map(fmean, zip(*fold_errors))))


def _evaluate_fold(features_df: DataFrame, fold: int) -> list[float]:
    """Fit each `FOREST_PARAM_GRID` entry in parallel and return its MAE on the held-out fold."""
    is_held_out = col("fold") == fold

    def fit_and_evaluate(params: ForestParams) -> float:
        estimator = RandomForestRegressor(labelCol=LABEL, seed=_SEED)
        model = estimator.fit(
            features_df.filter(~is_held_out), _build_param_map(estimator, params)
        )
        evaluator = RegressionEvaluator(labelCol=LABEL, metricName="mae")
        return evaluator.evaluate(model.transform(features_df.filter(is_held_out)))

    with ThreadPoolExecutor(len(FOREST_PARAM_GRID)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(features_df.sparkSession)(fit_and_evaluate),
                params,
            )
            for params in FOREST_PARAM_GRID
        ]
        return [future.result() for future in futures]


def _build_param_map(estimator: RandomForestRegressor, params: ForestParams) -> dict:
    return dict(
        zip(
            [estimator.maxDepth, estimator.minInstancesPerNode, estimator.numTrees],
            params,
        )
    )


def _fit(
    estimator: Estimator, rows: DataFrame, inputs: Sequence[str]
) -> TreeModel | None:
    features_df, means, num_rows = _prepare_training_data(
        rows, inputs, estimator.getLabelCol()
    )
    return (
        TreeModel(inputs, means, estimator.fit(features_df), num_rows)
        if num_rows
        else None
    )


def _prepare_training_data(
    rows: DataFrame, inputs: Sequence[str], *keep_cols: str
) -> tuple[DataFrame, list, int]:
    """Return ``keep_cols`` with a mean-imputed feature vector, the means, and the row count."""
    num_rows, *means = rows.agg(count("*"), *map(avg, inputs)).first()
    # MLlib sampling depends on partitioning and row order. Repartition and sort by key so the model
    # is reproducible regardless of the cluster, the storage layout or other rows in the source.
    min_partitions = ceil(num_rows / _MAX_ROWS_PER_TASK)
    max_partitions = ceil(num_rows / _MIN_ROWS_PER_TASK)
    num_partitions = max(min(_DEFAULT_NUM_TASKS, max_partitions), min_partitions, 1)
    sorted_df = rows.repartition(num_partitions, "game_key").sortWithinPartitions(
        "game_key"
    )
    return (
        sorted_df.select(
            *keep_cols, _assemble_features(inputs, means).alias("features")
        ),
        means,
        num_rows,
    )


def _assemble_features(
    inputs: Sequence[str], fill_values: Sequence[float | None]
) -> Column:
    imputed_exprs = (
        f"coalesce(`{name}`, {fill or 0.0!r}D)"
        for name, fill in zip(inputs, fill_values)
    )
    return array_to_vector(expr(f"array({', '.join(imputed_exprs)})"))
