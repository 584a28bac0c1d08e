"""Compute the centred Gram matrix of many nullable columns as a single vectorized aggregate.

Each task computes the Gram matrix of each batch and keeps only running totals, so it emits one
row per group regardless of input size. Spark's built-in aggregates are scalar, and would require
exploding every input row into one row per column pair.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Gram:
    """Pairwise statistics, where entry ``[i, j]`` covers rows with both columns i and j non-null.

    ``means[i, j]`` is the mean of column i over those rows. ``lows`` and ``highs`` hold each
    column's minimum and maximum over all rows.
    """

    counts: np.ndarray
    means: np.ndarray
    co_moments: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> Self:
        """Compute the statistics from an array with one row per column and NaN for nulls."""
        is_valid = ~np.isnan(columns)
        indicators = is_valid.astype(float)
        counts = indicators @ indicators.T
        # Centre first to preserve precision for columns with a large mean and a small variance.
        sums = np.where(is_valid, columns, 0).sum(axis=1)
        column_means = (sums / np.maximum(counts.diagonal(), 1))[:, None]
        centred = np.where(is_valid, columns - column_means, 0)
        mean_offsets = centred @ indicators.T / np.maximum(counts, 1)
        return cls(
            counts,
            np.where(counts > 0, column_means + mean_offsets, 0),
            centred @ centred.T - counts * mean_offsets * mean_offsets.T,
            np.fmin.reduce(columns, axis=1, initial=np.inf),
            np.fmax.reduce(columns, axis=1, initial=-np.inf),
        )

    def __add__(self, other: "Gram") -> "Gram":
        """Merge the statistics of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        counts = self.counts + other.counts
        weight = other.counts / np.maximum(counts, 1)
        delta = other.means - self.means
        return Gram(
            counts,
            self.means + delta * weight,
            self.co_moments + other.co_moments + delta * delta.T * self.counts * weight,
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
        )

    def packed(self) -> bytes:
        arrays = self.counts, self.means, self.co_moments, self.lows, self.highs
        return np.vstack(arrays).astype("<f8").tobytes()

    @classmethod
    def unpacked(cls, packed: bytes, size: int) -> Self:
        stacked = np.frombuffer(packed, "<f8").reshape(-1, size)
        return cls(*np.split(stacked[:-2], 3), *stacked[-2:])


GroupedGrams = Iterator[tuple[Any, Gram]]


def compute_grams_by_group(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[Any, Gram]:
    """Compute the `Gram` of ``columns`` for each value of ``group``, including null.

    ``group`` should have low cardinality. NaN is treated as null. Empty input yields no groups.
    """
    cast_exprs = (f"double(`{name}`) AS column{i}" for i, name in enumerate(columns))
    values_df = df.withColumn("_group", group).selectExpr(
        "_group AS group", *cast_exprs
    )
    schema = (
        StructType()
        .add("group", values_df.schema["group"].dataType)
        .add("gram", BinaryType())
    )
    sum_grams = partial(_sum_grams, schema=to_arrow_schema(schema))
    unpack = partial(_unpack_grams, size=len(columns))
    partials_df = values_df.mapInArrow(
        partial(sum_grams, read=_compute_batch_grams), schema
    )
    totals_df = partials_df.repartition("group").mapInArrow(
        partial(sum_grams, read=unpack), schema
    )
    return {
        key: Gram.unpacked(packed, len(columns)) for key, packed in totals_df.collect()
    }


def _sum_grams(
    batches: Iterable[pa.RecordBatch],
    read: Callable[[pa.RecordBatch], GroupedGrams],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    totals: dict[Any, Gram] = {}
    for key, gram in chain.from_iterable(map(read, batches)):
        totals[key] = totals[key] + gram if key in totals else gram
    packed = [gram.packed() for gram in totals.values()]
    yield pa.record_batch([list(totals), packed], schema=schema)


def _compute_batch_grams(batch: pa.RecordBatch) -> GroupedGrams:
    groups = batch["group"].dictionary_encode(null_encoding="encode")
    keys = groups.dictionary.to_pylist()
    group_ids = groups.indices.to_numpy()
    if len(keys) > 1:
        batch = batch.take(np.argsort(group_ids, kind="stable"))
    columns = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]]
    )
    return zip(
        keys, map(Gram.of, np.split(columns, np.bincount(group_ids).cumsum(), axis=1))
    )


def _unpack_grams(batch: pa.RecordBatch, size: int) -> GroupedGrams:
    return (
        (row["group"], Gram.unpacked(row["gram"], size)) for row in batch.to_pylist()
    )
