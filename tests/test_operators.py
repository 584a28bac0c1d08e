"""Test generic DataFrame operators against pandas, NumPy and pure Python references."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import asc, spark_partition_id

from courtform.operators import checks, distributions, latest, lookup, moments, profile
from courtform.operators.as_of import lookup_as_of
from courtform.operators.ordering import rank_top_n, with_global_row_number
from tests.comparison import assert_same_rows, assert_same_table
from tests.samples import make_df


def to_nullable_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.astype(object).where(pdf.notna(), None).itertuples(name=None))


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_deduplication_keeps_entire_latest_row_and_breaks_ties_by_greatest_row(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(latest, "MAX_BROADCAST_HASHES", broadcast_limit)
    expected = [
        ("a", None, None, 2),
        ("b", "é", False, 1),
        ("c", "", True, 1),
        ("A", "x", True, 0),
    ]
    superseded = [
        ("a", "z", True, 1),
        ("b", "z", True, 1),
        ("c", None, True, 1),
        ("c", "", False, 1),
    ]
    schema = "key string, x string, y boolean, load_datetime int"
    df = make_df(spark, superseded + expected + expected[:1], schema)
    assert_same_rows(
        latest.DuplicateKeys.of(df, ["key"]).resolve(df).collect(), expected
    )


def test_numeric_summary_is_exact_when_using_quantile_sketches(spark):
    rng = np.random.default_rng(1)
    size = 60_002
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=size),
            "heavy_tailed": rng.standard_cauchy(size),
            "two_values": np.arange(size) % 2,
            "mostly_zero": np.where(rng.random(size) < 0.6, 0.0, rng.random(size)),
            "sparse": np.where(rng.random(size) < 0.999, np.nan, rng.random(size)),
            "single": [1.0] + [np.nan] * (size - 1),
            "empty": np.nan,
        }
    )
    expected = pdf.describe().T.astype({"count": int})
    summary_df = profile.describe_numbers(
        spark.createDataFrame(pdf).replace(float("nan"), None)
    )
    assert_same_rows(summary_df.collect(), to_nullable_tuples(expected))


def test_text_summary_and_null_profile_are_exact(spark):
    rows = [
        ("b", None, 1),
        ("a", None, 1),
        ("b", None, None),
        ("a", None, 1),
        ("", None, 1),
    ]
    df = make_df(spark, rows, "word string, nothing string, number int")
    assert_same_rows(
        profile.describe_text(df).collect(),
        [("word", 5, 3, "a", 2), ("nothing", 0, 0, None, 0)],
    )
    assert_same_rows(
        profile.null_profile(df).collect(),
        [
            ("word", "string", 5, 0, 1),
            ("nothing", "string", 0, 5, 0),
            ("number", "integer", 4, 1, 0),
        ],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(size=(200, 3)) + [0, 1e6, 0], columns=["a", "b", "c"])
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(constant=0.1, empty=np.nan)
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    matrix_df = moments.correlation_matrix(df, list(pdf.columns))
    assert_same_rows(matrix_df.collect(), to_nullable_tuples(pdf.corr()))


@pytest.mark.parametrize(
    "values", [[-7, 0, 3, 3, 13, None, 23], [4, 4], list(range(31))]
)
def test_histograms_match_numpy(spark, values):
    counts, edges = np.histogram(
        [value for value in values if value is not None], bins=10
    )
    bins_df = distributions.histogram(
        make_df(spark, zip(values), "x int"), "x", 10, "n"
    )
    expected = zip(
        range(1, 11), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist()
    )
    assert_same_rows(bins_df.collect(), expected)


def test_kernel_density_integrates_to_nearly_one_and_requires_two_distinct_values(
    spark,
):
    varied_rows = [(1, x) for x in (-9, -2, 0, 0, 3, 11)]
    df = make_df(spark, [*varied_rows, (2, 5), (2, 5), (3, 1)], "g int, x int")
    curve = distributions.kernel_density(df, "x", "g").orderBy("point_no").toPandas()
    assert set(curve.g) == {1}
    assert 0.98 < np.trapezoid(curve.density, curve.point) < 1


def test_pair_grid_excludes_nulls_pairwise(spark):
    df = make_df(spark, [(0, 5, None), (10, 5, 1), (3, None, 2)], "a int, b int, c int")
    assert_same_rows(
        distributions.pair_grid(df, ["c", "b", "a"], 10, "n").collect(),
        [
            ("a", "b", 1, 1, 1),
            ("a", "b", 10, 1, 1),
            ("a", "c", 10, 1, 1),
            ("a", "c", 4, 10, 1),
            ("b", "c", 1, 1, 1),
        ],
    )


def test_global_row_numbers_are_consecutive(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    rows = [(rng.choice([0, 0, rng.randrange(50)]), row_id) for row_id in range(500)]
    df = make_df(spark, rows, "x int, id int")
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted(rows), start=1)
    ]
    assert_same_rows(
        with_global_row_number(df, [asc("x"), asc("id")], "n").collect(), expected
    )
    assert_same_rows(rank_top_n(df, ["x", "id"], 3, "n").collect(), expected[:3])


def test_as_of_lookup_returns_latest_value_strictly_before_date(spark):
    first, second, third = (date(2021, 1, day) for day in (1, 2, 9))
    history = [
        ("a", first, 1, "early"),
        ("a", first, 2, "late"),
        ("a", second, 0, "next"),
    ]
    lookup_keys = [
        ("a", first),
        ("a", second),
        ("a", second),
        ("a", third),
        ("b", third),
        (None, third),
    ]
    result_df = lookup_as_of(
        make_df(spark, history, "key string, day date, tie int, value string"),
        make_df(spark, lookup_keys, "key string, day date"),
        "key",
        "day",
        ["tie"],
        "value",
    )
    assert_same_rows(result_df.collect(), [("a", second, "late"), ("a", third, "next")])


def test_required_columns_may_be_blank_but_not_null(spark):
    df = make_df(spark, [("", None), (" ", "x")], "a string, b string")
    report_df = checks.build_null_report(df, ["a", "b"])
    assert report_df.collect() == [("a", 2, 0, True), ("b", 2, 1, False)]
    checks.require_non_null(df, ["a"], "the rows")
    with pytest.raises(checks.DataQualityError, match=r"b \(1\)"):
        checks.require_non_null(df, ["a", "b"], "the rows")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_large_lookup_salts_skewed_keys_without_dropping_rows(
    spark, monkeypatch, configure, how
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(9_000).selectExpr(
        "id", "array(7, NULL, id % 500)[id % 3] AS wanted"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")

    joined_df = lookup.LookupTable(lookup_df, ["key"]).join(
        skewed_df, how, key="wanted"
    )
    assert_same_table(
        joined_df,
        skewed_df.join(lookup_df.withColumnRenamed("key", "wanted"), "wanted", how),
    )
    partition_ids = (
        joined_df.select(spark_partition_id().alias("task"), "*").toPandas().task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.25
