"""Test skewed group aggregation, running totals, Arrow batching and connected components."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    greatest,
    lit,
    spark_partition_id,
)

from courtform.llm.arrays import prefix_scan
from courtform.llm.batches import (
    BATCH_BYTES,
    map_words,
    configure_arrow_batch_size,
    rebatch_by_group,
)
from courtform.llm.components import find_component_roots
from courtform.llm.corpus import filter_by_row_keys, row_key
from courtform.llm.groups import with_group_totals, with_exclusive_cumsum
from courtform.operators import lookup
from tests.llm.samples import table


def test_group_totals_spread_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).withColumn("group", expr("if(id % 3 = 0, -1, id % 50)"))
    totals_df = with_group_totals(
        df, "group", "id", least=(F.min, "id"), size=(F.sum, lit(1))
    )
    actual = totals_df.withColumn("task", spark_partition_id()).collect()

    group_sizes = Counter(row.group for row in actual)
    assert len(actual) == 900 and all(
        row.size == group_sizes[row.group] for row in actual
    )
    assert all(
        row.least == min(r.id for r in actual if r.group == row.group) for row in actual
    )
    assert len({row.task for row in actual if row.group == -1}) > 3


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark, configure):
    df = spark.range(500).withColumn("group", expr("id % 3"))
    numbered_rows = sorted(
        with_exclusive_cumsum(df, "group", ["id"], lit(1), "number").collect()
    )
    for group in range(3):
        numbers = sorted(row.number for row in numbered_rows if row.group == group)
        assert numbers == list(range(len(numbers)))
    configure("spark.sql.shuffle.partitions", "1")
    assert (
        sorted(with_exclusive_cumsum(df, "group", ["id"], lit(1), "n").collect())
        == numbered_rows
    )


def test_filter_by_row_keys_splits_skewed_join_key(spark, configure, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    df = spark.range(0, 8000, numPartitions=4).selectExpr(
        "if(id % 100 = 0, id, NULL) AS doc_id", "'text' AS text", "id"
    )
    keys_df = df.filter("id > 0").select(row_key().alias("row_key"))
    actual = (
        filter_by_row_keys(df, keys_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert sorted(row.id for row in actual) == list(range(1, 8000))
    assert len({row.task for row in actual if row.doc_id is None}) == 4


def test_prefix_scan_computes_running_sum_and_max(spark):
    arrays = [
        [(7 * i) % 11 for i in range(size)] for size in (0, 1, 2, 3, 4, 7, 8, 9, 1000)
    ]
    df = table(spark, [(values,) for values in arrays], "xs array<long>")
    actual = df.select(
        prefix_scan(col("xs")), prefix_scan(col("xs"), greatest)
    ).collect()
    assert actual == [
        (list(accumulate(xs)), list(accumulate(xs, max))) for xs in arrays
    ]


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    configure_arrow_batch_size(spark)
    df = spark.range(0, 300, 1, 1).selectExpr("rpad(id, 100000, 'x') AS text")
    sizes_df = df.mapInArrow(measure_batches, "bytes long").union(
        df.select(batch_bytes("text"))
    )
    assert max(size for (size,) in sizes_df.collect()) < BATCH_BYTES + 200_000


@given(st.lists(st.lists(st.booleans(), max_size=4), max_size=6))
def test_rebatching_never_splits_a_group(key_steps):
    keys = iter(accumulate(int(step) for batch in key_steps for step in batch))
    batches = [
        pa.record_batch({"k": pa.array([next(keys) for _ in s], "int64")})
        for s in key_steps
    ]
    rebatched = [batch["k"].to_pylist() for batch in rebatch_by_group(batches, "k")]
    assert sum(rebatched, []) == [
        key for batch in batches for key in batch["k"].to_pylist()
    ]
    assert all(
        previous[-1] != current[0]
        for previous, current in zip(rebatched, rebatched[1:])
    )


@given(st.lists(st.text(" \nab.é ", max_size=12), min_size=2, max_size=5))
def test_map_words_splits_text_losslessly(texts):
    def wrap_in_lists(words: pa.Array) -> pa.Array:
        return pa.array(
            [[word] for word in words.to_pylist()], pa.large_list(pa.string())
        )

    assert (
        list(map("".join, map_words(pa.array(texts)[1:], wrap_in_lists).to_pylist()))
        == texts[1:]
    )


def test_finds_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(12), 12)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(100, 200)]
    roots = dict(
        find_component_roots(table(spark, edges, "node long, root long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
