"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from itertools import combinations

import numpy as np
import pytest

from courtform.llm import jaccard, queries
from courtform.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from courtform.llm.minhash import Similarity, Sketcher
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    mutate_text,
    edge_case_rows,
    random_text,
    shingles,
    with_clashing_columns,
)


def make_edit_chain(text: str, steps: int) -> list[str]:
    return [text := mutate_text(text, step, 2) for step in range(steps)]


TEXTS = [
    *(mutate_text(random_text(1, 150), seed, seed % 4) for seed in range(70)),
    *make_edit_chain(random_text(2, 120), 8),
    *(f"{random_text(3, 60)} {random_text(100 + seed, 40)}" for seed in range(20)),
    # Sharing 40 of 50 shingles is exactly at the threshold; 39 of 50 is below it.
    *(random_text(4, num_words) for num_words in (54, 44)),
    *(random_text(5, num_words) for num_words in (54, 43)),
    "Two words",
    "two, WORDS!",
    "two other words",
]
ROWS = [*enumerate(TEXTS), *edge_case_rows()]


def brute_force_clusters(rows) -> list[tuple]:
    shingle_sets = [
        {text or ""} if shingles(text) == {()} else shingles(text) for _, text in rows
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    member_ids = [{rows[i][0] for i in members} - {None} for members in clusters]
    return [
        (doc_id, min(member_ids[i], default=None), len(clusters[i]), link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def test_clusters_and_link_counts_with_buckets_split_into_blocks(spark):
    result_df = cluster_near_duplicates(
        with_clashing_columns(make_documents_df(spark, ROWS)), block_rows=8
    )
    expected = brute_force_clusters(ROWS)
    assert max(link_count for *_, link_count in expected) > 50
    assert_same_rows(result_df.drop("kept", "row_key").collect(), expected)


def test_clustering_without_link_counts_finds_isolated_pairs_across_blocks(spark):
    # A shared prefix causes LSH bucket collisions, but each text has only one near-duplicate.
    paired_texts = [
        f"{random_text(6, 70)} {random_text(200 + seed, n)}"
        for seed in range(40)
        for n in (20, 22)
    ]
    rows = [*ROWS, *enumerate(paired_texts, 1000)]
    result_df = cluster_near_duplicates(
        make_documents_df(spark, rows), block_rows=3, count_links=False
    )
    assert_same_rows(
        result_df.drop("kept", "row_key").collect(),
        [r[:3] for r in brute_force_clusters(rows)],
    )


def test_clustering_without_link_counts_is_linear_for_dense_cluster(spark, monkeypatch):
    member_counts, original_links = [], jaccard._links

    def spy_on_links(texts_df, members_df, *args):
        member_counts.append(members_df.count())
        return original_links(texts_df, members_df, *args)

    monkeypatch.setattr(jaccard, "_links", spy_on_links)
    rows = [(seed, mutate_text(random_text(7, 200), seed, 1)) for seed in range(400)]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows), block_rows=8)
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert sum(member_counts) <= 3 * Similarity().bands * len(rows)


def test_keeps_one_document_per_cluster(spark):
    df = with_clashing_columns(make_documents_df(spark, ROWS[::3] + edge_case_rows()))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    clusters_after = brute_force_clusters(
        deduplicated_df.select("doc_id", "text").collect()
    )
    clusters_before = brute_force_clusters(ROWS[::3] + edge_case_rows())
    assert {row[0] for row in clusters_after} == {
        cluster_id for _, cluster_id, *_ in clusters_before
    }
    assert all(link_count == 0 for *_, link_count in clusters_after)
    assert len(clusters_after) == round(
        sum(1 / size for _, _, size, _ in clusters_before)
    )


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**20 * (1 - grid) ** 12
    tail = density[grid >= 0.8].sum() / density.sum()
    assert Similarity().posterior(20, 32) == pytest.approx(tail, rel=1e-3)


@pytest.mark.parametrize("shared_words, least, most", [(124, 0, 0.02), (244, 1, 1)])
def test_pruning_retains_pairs_at_threshold(shared_words, least, most):
    sketcher = Sketcher(Similarity())
    steps = Similarity().pruning_steps()
    is_candidate = []
    for seed in range(300):
        a, b = (
            sketcher.bands(sketcher.shingles(random_text(seed, n)))
            for n in (304, shared_words)
        )
        matches = np.cumsum(a.view(np.uint16) == b.view(np.uint16))
        passes_pruning = all(
            matches[hash_range.stop - 1] >= min_matches
            for hash_range, min_matches in steps
        )
        is_candidate.append(passes_pruning and (a == b).any())
    assert least <= np.mean(is_candidate) <= most


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        Similarity(threshold=0)


def test_query_clusters_and_link_counts_match_brute_force(spark, tiny_dir):
    rows = (
        queries.read_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.near_copy_classes(spark, tiny_dir).drop("kept").collect()
    assert any(link_count for *_, link_count in actual)
    assert_same_rows(actual, brute_force_clusters(rows))
