"""Least-squares models of the point spread.

Spark aggregates the rows into a Gram matrix in one pass. These few hundred values are sufficient
statistics for the exact fit, including mean imputation, and are additive across groups. Monthly
refits, ridge penalties and forward selection therefore need no extra passes over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit

from courtform.operators.frames import create_local_df
from courtform.operators.gram import Gram, compute_grams_by_group
from courtform.schemas import DOUBLE, LONG, TEXT, build_typed_schema

LABEL = "spread"

# Relative differences below this are floating-point noise, not feature variance or a better fit.
_NOISE_TOLERANCE = 1e-12
# Candidates whose errors are within this relative tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A linear model with unstandardized weights and a null fill value for each feature."""

    inputs: Sequence[str]
    weights: Sequence[float]
    fill_values: Sequence[float | None]
    intercept: float
    training_rows: int

    def predict(self, df: DataFrame, output_col: str = "predicted_spread") -> DataFrame:
        """Add the unrounded prediction as ``output_col``."""
        terms = [
            f"{weight!r}D * coalesce(`{column}`, {fill_value!r}D)"
            for column, weight, fill_value in zip(
                self.inputs, self.weights, self.fill_values
            )
            if weight
        ]
        return df.withColumn(
            output_col, expr(" + ".join([f"{self.intercept!r}D", *terms]))
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature plus the intercept, or no rows without training data."""
        terms = list(zip(self.inputs, self.weights, self.fill_values))
        terms.append(("intercept", self.intercept, None))
        return create_local_df(
            spark,
            [(*term, self.training_rows) for term in terms if self.training_rows],
            build_typed_schema(
                term=TEXT, weight=DOUBLE, fill_value=DOUBLE, training_rows=LONG
            ),
        )


@dataclass(frozen=True)
class Moments:
    """What least squares needs to know of some rows: the `Gram` of the inputs and the label."""

    inputs: Sequence[str]
    gram: Gram

    @classmethod
    def empty(cls, inputs: Sequence[str]) -> Self:
        """Return the moments of an empty dataset."""
        return cls(inputs, Gram.of(np.empty((len(inputs) + 1, 0))))

    @classmethod
    def of(cls, df: DataFrame, inputs: Sequence[str]) -> Self:
        """Compute the moments of all rows with a non-null label."""
        return cls.by_group(df, inputs, lit(True)).get(True, cls.empty(inputs))

    @classmethod
    def by_group(
        cls, df: DataFrame, inputs: Sequence[str], group_col: Column
    ) -> dict[Any, Self]:
        """Compute moments per ``group_col`` value. Use a low-cardinality column, such as month."""
        grams = compute_grams_by_group(
            df.filter(isnotnull(LABEL)), [*inputs, LABEL], group_col
        )
        return {key: cls(inputs, gram) for key, gram in grams.items()}

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two datasets."""
        return Moments(self.inputs, self.gram + other.gram)

    @property
    def rows(self) -> int:
        return int(self.gram.counts[-1, -1])

    @property
    def label_mean(self) -> float | None:
        return float(self.gram.means[-1, -1]) if self.rows else None

    @property
    def input_means(self) -> list[float | None]:
        column_stats = zip(
            self.gram.means.diagonal().tolist(), self.gram.counts.diagonal()
        )
        return [mean if count else None for mean, count in column_stats][:-1]

    def fit(self, ridge_penalty: float = 0.0) -> LinearModel:
        """Fit a least-squares model. Constant and all-null features get weight 0.

        ``ridge_penalty`` applies to the weights of the standardized features.
        """
        weights, _ = self._solve(self._varying(), ridge_penalty)
        means = self.gram.means.diagonal()
        intercept = float(means[-1] - weights @ means[:-1])
        return LinearModel(
            self.inputs, weights.tolist(), self.input_means, intercept, self.rows
        )

    def forward_selection(self) -> list[tuple[str, float]]:
        """Rank non-constant features by greedy forward selection, with the RMSE after each step."""
        remaining = sorted(self._varying(), key=self.inputs.__getitem__)
        selected: list[int] = []
        ranking, best_sse = [], np.inf
        while remaining:
            errors = np.array(
                [self._solve([*selected, candidate])[1] for candidate in remaining]
            )
            best_index = int(np.argmax(errors <= errors.min() * (1 + _TIE_TOLERANCE)))
            selected.append(remaining.pop(best_index))
            best_sse = min(best_sse, errors[best_index])
            ranking.append(
                (self.inputs[selected[-1]], float(np.sqrt(best_sse / self.rows)))
            )
        return ranking

    def _varying(self) -> list[int]:
        mins, maxs = self.gram.lows, self.gram.highs
        magnitude = np.maximum(np.abs(mins), np.abs(maxs))
        return np.flatnonzero(
            (maxs - mins > _NOISE_TOLERANCE * magnitude)[:-1]
        ).tolist()

    def _solve(
        self, selected: list[int], ridge_penalty: float = 0.0
    ) -> tuple[np.ndarray, float]:
        """Return all feature weights and the sum of squared errors (valid only with no penalty)."""
        # Mean-imputed values contribute nothing to a co-moment, so imputation only recenters
        # each pair from its pairwise means to the column means.
        offsets = self.gram.means - self.gram.means.diagonal()[:, None]
        scatter = self.gram.co_moments + self.gram.counts * offsets * offsets.T
        weights = np.zeros(len(self.inputs))
        if selected:
            scale = np.sqrt(scatter.diagonal()[selected])
            correlations = scatter[np.ix_(selected, selected)] / np.outer(scale, scale)
            system = correlations + ridge_penalty * np.eye(len(selected))
            weights[selected] = (
                np.linalg.lstsq(
                    system, scatter[selected, -1] / scale, _NOISE_TOLERANCE
                )[0]
                / scale
            )
        sse = scatter[-1, -1] - weights @ scatter[:-1, -1]
        return weights, sse if sse > _NOISE_TOLERANCE * scatter[-1, -1] else 0.0
