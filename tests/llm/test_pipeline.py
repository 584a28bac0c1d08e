"""Tests for the corpus pipeline on injected test cases, and for every query on empty tables."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtform.llm import queries
from courtform.sources.scratch import CHECKPOINT_SETTING, materialize
from tests.llm.samples import (
    make_documents_df,
    mutate_text,
    edge_case_rows,
    with_clashing_columns,
)

QUERIES = [
    queries.chat_perspectives,
    queries.personal_data,
    queries.balanced_shards,
    queries.exact_copies,
    queries.predicted_languages,
    queries.near_copy_classes,
    queries.stated_licenses,
    queries.packed_pieces,
    queries.benchmark_leaks,
    queries.word_piece_counts,
    queries.importance_ranks,
    queries.top_collocations,
    queries.unrepeated_words,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tiny_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "conversations"):
        queries.read_table(spark, tiny_dir, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_stage_drops_expected_documents(spark, tiny_dir):
    corpus_df = queries.read_table(spark, tiny_dir, "documents")
    benchmark_text = queries.read_table(spark, tiny_dir, "benchmark").first().text
    words = " ".join(
        row.text for row in corpus_df.filter("lang = 'en'").collect()
    ).split()
    clean, duplicate, near_duplicate, contaminated = (
        " ".join(words[start::97][:250]) for start in range(4)
    )
    injected_rows = [
        (None, clean),
        (1001, duplicate),
        (1001, duplicate),
        (1000, duplicate.upper()),
        (1002, near_duplicate),
        (1003, mutate_text(near_duplicate, 0, 2)),
        (1004, f"{contaminated} {benchmark_text}"),
        (1005, "Это предложение написано на другом языке. " * 9),
    ]
    unknown_language_rows = [
        row for row in edge_case_rows() if row[0] in (901, 902, 903, 904, 907, 908)
    ]
    injected_df = make_documents_df(spark, injected_rows + unknown_language_rows)
    docs_df = with_clashing_columns(
        corpus_df.unionByName(injected_df, allowMissingColumns=True)
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = [None, 1000, 1001, 1001, 1002, 1003, 1004, 1005]
    for (_, stage), dropped_ids in zip(
        filters, [[1005], [1000, 1001], [1003], [1004]], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, tiny_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert filtered_df.dtypes == docs_df.dtypes
        assert [
            row.doc_id
            for row in filtered_df.filter("source IS NULL").sort("doc_id").collect()
        ] == remaining_ids
        docs_df = filtered_df

    assert docs_df.count() > 0.7 * corpus_df.count()
    totals_df = (
        pack(spark, docs_df, tiny_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length"))
    )
    totals = totals_df.collect()
    assert len(totals) == docs_df.count() and all(
        tokens == length for _, tokens, length in totals
    )


@pytest.mark.parametrize(
    "name, going",
    [("exact_dedup", [901, 905]), ("near_dedup", [902, 905]), ("decontamination", [])],
)
def test_downstream_filters_handle_unfiltered_edge_case_rows(
    spark, tiny_dir, name, going
):
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, tiny_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    remaining = Counter(map(tuple, filtered_df.select("doc_id", "text").collect()))
    assert remaining <= Counter(edge_case_rows())
    assert [
        doc_id for doc_id, _ in (Counter(edge_case_rows()) - remaining).elements()
    ] == going


def test_packing_handles_unfiltered_edge_case_rows(spark, tiny_dir):
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    chunks = corpus_pipeline.pack_sequences(spark, docs_df, tiny_dir).collect()
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )
    assert {chunk.length for chunk in chunks if chunk.doc_id in (901, 902)} == {1}


def test_run_packs_most_documents_and_keeps_only_final_checkpoint(spark, tiny_dir):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    packed_df = corpus_pipeline.run(spark, tiny_dir)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1

    corpus_df = queries.read_table(spark, tiny_dir, "documents")
    texts = [
        row.text for row in corpus_df.join(packed_df, "doc_id", "left_semi").collect()
    ]
    assert 0.7 * corpus_df.count() < len(texts) == len(set(texts)) < corpus_df.count()
