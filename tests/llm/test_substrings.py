"""Tests for substring deduplication against a brute-force index of all word windows."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_last, xxhash64

from courtform.llm import queries, substrings
from courtform.llm.sql import load_statement
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.samples import (
    make_documents_df,
    mutate_text,
    edge_case_rows,
    random_text,
    run_duckdb_query,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_removed", "removed")


def expected_rows(rows, window: int) -> list[tuple]:
    """Compute the reference output for ``rows`` of (doc_id, text), ordered earliest first."""
    first_seen, result = {}, []
    for doc_id, text in rows:
        prefix, *parts = re.split(r"([^\x20\x09-\x0D]+)", text or "")
        words, removed = parts[::2], set()
        for i in range(len(words) - window + 1):
            if first_seen.setdefault(tuple(words[i : i + window]), (doc_id, text)) != (
                doc_id,
                text,
            ):
                removed.update(range(i, i + window))
        cleaned_text = prefix + "".join(
            part for i, part in enumerate(parts) if i // 2 not in removed
        )
        boundaries = sorted(removed ^ {i + 1 for i in removed})
        spans = list(zip(boundaries[::2], boundaries[1::2]))
        result.append((doc_id, text and cleaned_text, len(words), len(removed), spans))
    return result


def assert_cleaned(spark, rows, window: int = 50, **options) -> list:
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    sorted_df = docs_df.sort(asc_nulls_last("doc_id"), xxhash64("text")).select(
        "doc_id", "text"
    )
    actual = substrings.remove_duplicate_substrings(
        docs_df, window, **options
    ).collect()
    assert {(row.marks, row.row_key, row["a.b c"]) for row in actual} == {("mine",) * 3}
    assert_same_rows(
        [
            (
                *(row[name] for name in RESULT_COLUMNS[:-1]),
                list(map(tuple, row.removed)),
            )
            for row in actual
        ],
        expected_rows(sorted_df.collect(), window),
    )
    return actual


def test_core_lengths_double_up_to_window_size():
    assert substrings.get_core_lengths(13, 50) == [13, 26, 50]
    assert substrings.get_core_lengths(1, 8) == [1, 2, 4, 8]
    assert substrings.get_core_lengths(13, 5) == [5]
    with pytest.raises(ValueError):
        substrings.get_core_lengths(0, 50)


def test_removes_duplicates_of_at_least_fifty_words_from_later_documents_only(spark):
    passage = random_text(1, 200).split()
    rows = [
        (1, f"{' '.join(passage)} again {' '.join(passage)}"),
        (2, f"{random_text(2, 30)} {' '.join(passage[:49])} {random_text(3, 30)}"),
        (
            3,
            f" \n{random_text(4, 30)}\n\n{' '.join(passage[7:57])}\t{random_text(5, 30)}\n",
        ),
        (4, "\r\n\x0b".join(passage)),
        (5, " ".join(passage).upper()),
        (6, mutate_text(" ".join(passage), 1, 2)),
        (7, "\xa0".join(passage)),
    ]
    removed_counts = {row.doc_id: row.n_removed for row in assert_cleaned(spark, rows)}
    assert [removed_counts[doc_id] for doc_id in (1, 2, 3, 4, 5, 7)] == [
        0,
        0,
        50,
        200,
        0,
        0,
    ]


@pytest.mark.parametrize(
    "window, first_length", [(1, 1), (8, 1), (11, 3), (12, 5), (9, 9)]
)
def test_small_vocabulary_texts_match_reference(spark, window, first_length):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(150))) for _ in range(40)]
    texts += ["a " * 300, "a b " * 100, "b a " * 100]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    assert_cleaned(spark, rows, window, first_length=first_length)


@pytest.mark.parametrize("broadcast_bytes", [0, substrings.MAX_BROADCAST_BYTES])
def test_edge_case_rows_with_shuffle_and_broadcast_joins(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(substrings, "MAX_BROADCAST_BYTES", broadcast_bytes)
    overlapping_rows = [
        (doc_id, f"{random_text(7, 70)} end{i}")
        for i, doc_id in enumerate([None, 5, 5, None])
    ]
    rows = [
        *edge_case_rows(),
        *overlapping_rows,
        *overlapping_rows,
        (999, mutate_text(random_text(906, 60_000), 1, 300)),
    ]
    assert_cleaned(spark, rows)


def test_search_stops_when_no_candidate_windows_remain(spark, monkeypatch):
    calls, original_search = [], substrings._survivors

    def spy_search(texts, key, lengths, window):
        calls.append((lengths[-1], texts.count()))
        return original_search(texts, key, lengths, window)

    monkeypatch.setattr(substrings, "_survivors", spy_search)
    unrelated_rows = [(i, random_text(i, 100)) for i in range(10)]
    assert_cleaned(spark, unrelated_rows)
    assert calls == [(13, 10)]
    assert_cleaned(spark, [*unrelated_rows, (10, random_text(3, 80))])
    assert calls[1:] == [(13, 11), (26, 2), (50, 2)]


def test_deduplicates_lookups_within_a_batch():
    texts = [f"{random_text(i, 20)} {random_text(0, 60)}" for i in range(1, 300)]
    batch = pa.record_batch(
        {"doc_id": range(299), "text_hash": range(0, 2990, 10), "text": texts}
    )
    (lookups,) = substrings._generate_lookups([batch], [50], 50)
    key_counts = Counter(zip(lookups["high"].to_pylist(), lookups["low"].to_pylist()))
    assert max(key_counts.values()) <= 2 and sum(lookups["known"].to_pylist()) >= 298


def test_deduplicates_lookups_across_batches_in_a_task():
    texts = [f"first{i} {random_text(0, 60)}" for i in range(300)]
    docs_table = pa.table({"doc_id": range(300), "text_hash": [0] * 300, "text": texts})
    lookups = pa.Table.from_batches(
        substrings._generate_lookups(docs_table.to_batches(3), [50], 50)
    ).to_pandas()
    assert lookups.value_counts(["high", "low"]).max() == 1
    assert lookups[lookups.known].doc_id.tolist() == list(range(1, 300))


def test_passage_cache_preserves_duplicate_rows_and_orders_null_ids_last(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    ids = [None, None, 0, 1, 1, 1, 1, 2, 3, 3, 4, 5]
    rows = [
        (doc_id, f"{random_text(7, 60) if doc_id != 0 else ''} end{doc_id}")
        for doc_id in ids
    ]
    rows.append((None, f"{random_text(7, 60)} other"))
    result_df = substrings.remove_duplicate_substrings(
        make_documents_df(spark, rows).coalesce(1)
    )
    assert_same_rows(
        result_df.select("doc_id", "n_removed").collect(),
        [(doc_id, 0 if doc_id in (0, 1) else 60) for doc_id, _ in rows],
    )


def test_deduplicates_lookups_per_block_in_repetitive_text():
    batch = pa.record_batch(
        {"doc_id": [1], "text_hash": [1], "text": ["buy it now " * 2000]}
    )
    (lookups,) = substrings._generate_lookups([batch], [50], 50)
    assert len(lookups) == 3 * 93
    assert (
        sum((bits % 2**64).bit_count() for bits in lookups["bits"].to_pylist())
        == 6000 - 49
    )


def test_query_matches_duckdb_reference(spark, small_dir):
    result = queries.unrepeated_words(spark, small_dir).toArrow()
    assert any(result["n_removed"].to_pylist())
    assert_same_table(
        result, run_duckdb_query(load_statement("unrepeated_words"), small_dir)
    )
