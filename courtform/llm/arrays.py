"""Prefix scans over array columns."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

from courtform.functions.binding import let


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan of an array. ``combine`` must be associative.

    The stride doubles at each step (Hillis and Steele, 1986). Appending to an array in a fold
    would copy it each time, which takes quadratic time on the large arrays of long texts.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(elements: Column) -> Column:
        max_exponent = floor(log2(size(elements) + 1))
        return aggregate(sequence(lit(0), max_exponent), elements, scan_step)

    return let(values, scan)
