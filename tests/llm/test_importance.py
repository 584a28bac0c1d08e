"""Test importance resampling against a pure-Python reference implementation."""

import hashlib
import re
import zlib
from collections import Counter
from math import floor, log

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from courtform.llm import importance, queries
from courtform.llm.sql import load_statement
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    random_text,
    run_duckdb_query,
    table,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text: str | None, longest: int = 2) -> list[int]:
    words = tokenize(text)
    return [
        zlib.crc32(b" ".join(words[i : i + length]))
        for length in range(1, longest + 1)
        for i in range(len(words) - length + 1)
    ]


def expected_rows(
    rows, target_rows, buckets: int = 10_000, percent: int = 25
) -> list[tuple]:
    def featurize(text):
        return [checksum % buckets for checksum in hash_ngrams(text)]

    def compute_log_ratio(bucket):
        odds = (target_counts[bucket] + 1) * (source_counts.total() + buckets), (
            source_counts[bucket] + 1
        ) * (target_counts.total() + buckets)
        return floor(1000 * log(odds[0] / odds[1]))

    source_counts, target_counts = (
        Counter(bucket for _, text in docs for bucket in featurize(text))
        for docs in (rows, target_rows)
    )
    log_ratios = {bucket: compute_log_ratio(bucket) for bucket in source_counts}
    scored = []
    for doc_id, text in rows:
        weight = sum(map(log_ratios.get, featurize(text))) // max(
            len(featurize(text)), 1
        )
        hash_key = f"7:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + floor(-1000 * log(-log(uniform)))
        sort_key = len(tokenize(text)) < 20, -score, doc_id is None, doc_id or 0
        scored.append((sort_key, (doc_id, len(featurize(text)), weight, score)))
    sample_size = sum(not is_short for (is_short, *_), _ in scored) * percent // 100
    ranked = enumerate(sorted(scored, key=lambda entry: entry[0]), 1)
    return [(*row, rank if rank <= sample_size else None) for rank, (_, row) in ranked]


@given(st.text("aZ9 \n\t_-.É\xa0\x85\x00\x7f🙂", max_size=30), st.integers(1, 4))
def test_ngram_checksums_match_reference(text, longest):
    num_words, checksums = importance.ngram_checksums(
        text.encode(), importance.ngram_patterns(longest)
    )
    assert (num_words, checksums.tolist()) == (
        len(tokenize(text)),
        hash_ngrams(text, longest),
    )


@pytest.mark.parametrize("buckets, percent", [(10_000, 25), (7, 100), (70_000, 50)])
def test_weights_and_ranks_match_reference_on_edge_cases(spark, buckets, percent):
    rows = [(i, random_text(i % 30, 10 + i % 30)) for i in range(60)] + edge_case_rows()
    target_rows = [
        (1, random_text(20, 30)),
        (1, random_text(20, 30)),
        (2, None),
        (None, ""),
        (3, "GRÖSSE 東京"),
    ]
    dfs = (
        with_clashing_columns(make_documents_df(spark, docs))
        for docs in (rows, target_rows)
    )
    ranked_df = importance.rank_for_sampling(
        importance.compute_importance_weights(*dfs, buckets), percent
    )
    assert_same_rows(
        ranked_df.select(*RESULT_COLUMNS).collect(),
        expected_rows(rows, target_rows, buckets, percent),
    )


def test_empty_target_is_treated_as_uniform(spark):
    rows = [(i, random_text(i, 25)) for i in range(8)]
    weighted_df = importance.compute_importance_weights(
        make_documents_df(spark, rows), make_documents_df(spark, [])
    )
    assert_same_rows(
        importance.rank_for_sampling(weighted_df).select(*RESULT_COLUMNS).collect(),
        expected_rows(rows, []),
    )


def test_score_ties_break_by_ascending_id_with_nulls_last(spark):
    ids = [5, None, -3, 4]
    df = make_documents_df(spark, [(doc_id, random_text(1, 20)) for doc_id in ids])
    scored_df = importance.rank_for_sampling(
        importance.compute_importance_weights(df, df)
    )
    tied_df = importance.rank_for_sampling(
        scored_df.withColumn("weight", expr("weight - score")), percent=75
    )
    assert_same_rows(
        tied_df.select("doc_id", "score", "rank").collect(),
        zip(ids, [0] * 4, [3, None, 1, 2]),
    )


def test_sampling_favours_target_domain_and_preserves_schema(spark):
    topic = "orbit comet planet lunar solar"
    rows = [
        (i, f"{topic} " * 5 if i % 4 == 0 else random_text(i % 3, 25))
        for i in range(400)
    ]
    source_df = with_clashing_columns(make_documents_df(spark, rows))
    target_df = table(spark, [(f"{topic} " * 5000,)], "text string")
    ranked_df = importance.rank_for_sampling(
        importance.compute_importance_weights(source_df, target_df), percent=15
    )
    sampled_df = importance.filter_sampled_documents(source_df, ranked_df)
    assert sampled_df.dtypes == source_df.dtypes
    assert (
        sampled_df.count() == 60 and sampled_df.filter("doc_id % 4 = 0").count() >= 57
    )


def test_heavily_duplicated_row_is_ranked_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_documents_df(spark, [(7, random_text(1, 20))] * 900)
    ranked_df = importance.rank_for_sampling(
        importance.compute_importance_weights(df, df), percent=100
    )
    actual = ranked_df.select("rank", spark_partition_id()).collect()
    assert sorted(rank for rank, _ in actual) == list(range(1, 901))
    assert len({partition_id for _, partition_id in actual}) > 3


def test_query_matches_duckdb(spark, tiny_dir):
    result_df = queries.importance_ranks(spark, tiny_dir)
    assert_same_table(
        result_df, run_duckdb_query(load_statement("importance_ranks"), tiny_dir)
    )
