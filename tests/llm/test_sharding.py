"""Tests for sharding: balance, split points against a sort-based reference, and file round trips."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from courtform.llm import queries
from courtform.llm.sharding import shard_documents, write_shards
from tests.comparison import assert_same_rows
from tests.llm.samples import edge_case_rows, random_text, table, with_clashing_columns

SCHEMA = "doc_id long, text string, source string, year double"


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_splits_at_weighted_median_of_widest_dimension(spark):
    rows = [(i, random_text(i, 1 + i * i % 97), "only", 1e6 - i**2) for i in range(300)]
    sizes = [len(text) + 8 for _, text, _, _ in reversed(rows)]
    imbalances = [abs(2 * left_size - sum(sizes)) for left_size in accumulate(sizes)]
    target_bytes = sum(sizes) // 2 + 1
    sharded_df = shard_documents(
        table(spark, rows, SCHEMA), ["source", "year"], target_bytes=target_bytes
    )
    shards = group_by_shard(sharded_df.collect())
    assert sorted(shards) == [0, 1]
    assert {row.doc_id for row in shards[0]} == set(
        range(299 - imbalances.index(min(imbalances)), 300)
    )


def test_shards_stay_balanced_with_skewed_sources_and_duplicates(spark):
    texts = [random_text(0 if i % 3 == 0 else 1 + i // 4, 20) for i in range(1500)]
    rows = [(i, text, f"s{i % 7 % 4}", float(i % 5)) for i, text in enumerate(texts)]
    actual = shard_documents(
        table(spark, rows, SCHEMA), ["source", "year"], shards=5
    ).collect()

    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(actual).values()
    ]
    assert len(sizes) == 5 and max(sizes) < 1.2 * min(sizes)
    shards_by_text = defaultdict(set)
    for row in actual:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]
    assert all(row.oversized == (row.text == texts[0]) for row in actual)


def test_kd_tree_matches_recursive_sort_reference(spark):
    def build_leaves(node_rows: list, num_leaves: int) -> list[set]:
        if num_leaves == 1:
            return [{row[0] for row in node_rows}]
        axes = [[row[axis] for row in node_rows] for axis in (2, 3)]
        widths = [max(values) - min(values) for values in axes]
        ordered = sorted(node_rows, key=lambda row: row[2 + widths.index(max(widths))])
        prefix_sums = [0, *accumulate(len(row[1]) + 8 for row in ordered)]
        target_size = prefix_sums[-1] * (num_leaves // 2) // num_leaves
        split = min(
            range(len(prefix_sums)),
            key=lambda i: (abs(prefix_sums[i] - target_size), -i),
        )
        return build_leaves(ordered[:split], num_leaves // 2) + build_leaves(
            ordered[split:], num_leaves - num_leaves // 2
        )

    rng = random.Random(1)
    xs, ys = (
        rng.sample([0.0, 1.0, *(rng.random() for _ in range(998))], 1000) for _ in "xy"
    )
    rows = [(i, random_text(i, 5 + i % 20), xs[i], ys[i]) for i in range(1000)]
    docs_df = table(spark, rows, "doc_id long, text string, x double, y double")
    shards = group_by_shard(shard_documents(docs_df, ["x", "y"], shards=7).collect())
    assert [
        {row.doc_id for row in shards[shard]} for shard in range(7)
    ] == build_leaves(rows, 7)


@pytest.mark.parametrize(
    "groups, copies, singles, shards", [(100, 10, 0, 25), (5, 150, 850, 8)]
)
def test_duplicate_groups_that_fit_in_a_shard_are_not_split(
    spark, groups, copies, singles, shards
):
    seeds = [*range(groups)] * copies + [*range(groups, groups + singles)]
    rows = [
        (i, random_text(seed, 40)[:100], "a", seed * 37.0 % 101)
        for i, seed in enumerate(seeds)
    ]
    actual = shard_documents(
        table(spark, rows, SCHEMA), ["year"], shards=shards
    ).collect()

    assert len({(row.text, row.shard) for row in actual}) == groups + singles
    assert not any(row.oversized for row in actual)
    assert {len(shard_rows) for shard_rows in group_by_shard(actual).values()} == {
        len(rows) // shards
    }


def test_query_balances_shards_and_checksums_texts(spark, small_dir):
    input_rows = queries.read_table(spark, small_dir, "documents").collect()
    texts = {row.doc_id: (row.text or "").encode() for row in input_rows}
    actual = queries.balanced_shards(spark, small_dir).collect()
    assert_same_rows(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in actual
        ],
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )
    shards = group_by_shard(actual)
    sizes = [sum(row.size for row in shards[shard]) for shard in range(24)]
    assert len(shards) == 24 and max(sizes) < 1.15 * min(sizes)
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )


def test_heavily_duplicated_row_is_spread_across_shards(spark):
    rows = [(i, random_text(i, 20), "a", float(i)) for i in range(600)]
    rows += [(None, random_text(600, 20), None, None)] * 300
    actual = shard_documents(table(spark, rows, SCHEMA), ["year"], shards=4).collect()

    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(actual).values()
    ]
    assert len(sizes) == 4 and max(sizes) < 1.2 * min(sizes)
    assert_same_rows([row[:4] for row in actual], rows)


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    years = [None, float("nan"), float("inf"), -1e308, 1e308, 0.0]
    rows = [
        (*row, [None, "a"][i % 2], years[i % 6])
        for i, row in enumerate(edge_case_rows())
    ]
    docs_df = with_clashing_columns(table(spark, rows + rows[:2], SCHEMA))
    write_shards(
        shard_documents(docs_df, ["year", "source"], shards=3), str(tmp_path / "shards")
    )

    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert set(group_by_shard(actual)) <= {0, 1, 2} and {
        row.row_key for row in actual
    } == {"mine"}
    assert_same_rows(
        [(row.doc_id, row.text, row.size) for row in actual],
        [
            (doc_id, text, len((text or "").encode()) + 8)
            for doc_id, text, *_ in rows + rows[:2]
        ],
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        shard_documents(table(spark, [], SCHEMA), ["year"], shards=0)
