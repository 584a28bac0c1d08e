"""Tests comparing the vectorized Gram matrix aggregate with Spark's built-in pairwise aggregates."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from courtform.operators.gram import Gram, compute_grams_by_group
from courtform.operators.moments import compute_pair_moments

COLUMN_EXPRESSIONS = {
    "far": "1e7 + randn(1)",
    "gappy": "if(rand(2) < 0.3, NULL, randn(3))",
    "whole": "int(id % 7)",
    "only_even": "if(id % 2 = 0, id, NULL)",
    "only_odd": "if(id % 2 = 1, id, NULL)",
    "constant": "0.1D",
    "group": "double(NULL)",
}


@pytest.mark.parametrize("tasks, batch_rows", [(1, 10_000), (5, 37)])
def test_gram_entries_match_pairwise_aggregates(spark, configure, tasks, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    df = spark.range(3_000, numPartitions=tasks).selectExpr(
        "array(DATE'2021-01-01', NULL, DATE'2021-02-01')[id % 3] AS month",
        *(
            f"{expression} AS `{name}`"
            for name, expression in COLUMN_EXPRESSIONS.items()
        ),
    )
    grams_by_month = compute_grams_by_group(df, list(COLUMN_EXPRESSIONS), col("month"))
    assert set(grams_by_month) == {date(2021, 1, 1), None, date(2021, 2, 1)}

    pairs = compute_pair_moments(df, list(COLUMN_EXPRESSIONS), ["month"]).collect()
    assert len(pairs) == sum(
        np.count_nonzero(np.triu(gram.counts)) for gram in grams_by_month.values()
    )
    for pair in pairs:
        gram, i, j = grams_by_month[pair.month], pair.i, pair.j
        assert gram.counts[i, j] == gram.counts[j, i] == pair.pair_count
        means = [gram.means[i, j], gram.means[j, i]]
        assert means == pytest.approx([pair.x_mean, pair.y_mean], rel=1e-12)
        assert gram.co_moments[j, i] == pytest.approx(
            pair.co_moment, rel=1e-6, abs=1e-5
        )
        assert i != j or (gram.lows[i], gram.highs[i]) == (pair.x_min, pair.x_max)


def test_empty_input_has_no_groups_and_empty_gram_is_additive_identity(spark):
    assert (
        compute_grams_by_group(spark.range(9).filter("id < 0"), ["id"], lit(True)) == {}
    )
    gram = Gram.of(np.array([[1, 2, 6], [3, np.nan, 5]]))
    empty_gram = Gram.of(np.empty((2, 0)))
    assert (empty_gram + gram).packed() == (gram + empty_gram).packed() == gram.packed()
    assert Gram.unpacked(gram.packed(), 2).co_moments.tolist() == [[14, 5], [5, 2]]
