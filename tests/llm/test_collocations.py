"""Test frequent phrase mining and collocation scores against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from courtform.llm import phrases, queries
from courtform.llm.collocations import find_collocations, rank_collocations
from courtform.llm.sql import load_statement
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.samples import (
    edge_case_rows,
    random_text,
    run_duckdb_query,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string"
COUNTS_SCHEMA = "lang string, phrase string, words int, occurrences long"


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    fragments = [
        *"a b c d É é ~ a a a".split(),
        "New York",
        "new york city hall",
        "x\xa0y z",
        "🙂 ｚ",
        ".",
        ",",
        "\t",
        "\n",
        "\x0b",
        "?!",
    ]
    langs = ["en", "en", "de", None, "und"]
    rows = [
        (i, " ".join(rng.choices(fragments, k=i % 60)), langs[i % 5])
        for i in range(200)
    ]
    return (
        rows
        + rows[:9]
        + [(*row, langs[i % 5]) for i, row in enumerate(edge_case_rows())]
    )


def count_ngrams(rows) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for i in range(len(words)):
                counts[lang or "und"].update({words[i : i + size] for size in range(5)})
    return counts


def expected_frequent_ngrams(rows, min_count: int) -> list[tuple]:
    return [
        (lang, " ".join(ngram), len(ngram), count)
        for lang, counts in count_ngrams(rows).items()
        for ngram, count in counts.items()
        if count >= min_count or not ngram
    ]


def expected_top_collocations(rows, min_count: int, top: int | None) -> list[tuple]:
    result = []
    for lang, counts in count_ngrams(rows).items():
        candidates = {
            ngram: count
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram, count in candidates.items()
            for end in range(len(ngram) + 1)
            for start in range(end)
            if end - start < len(ngram) and 100 * count >= 80 * counts[ngram[start:end]]
        }
        scored = []
        for ngram in candidates.keys() - subsumed:
            count, splits = counts[ngram], [
                (counts[ngram[:k]], counts[ngram[k:]]) for k in range(1, len(ngram))
            ]
            weakest = min(splits, key=lambda split: 2_000_000 * count // sum(split))
            scored.append(
                (
                    " ".join(ngram),
                    count,
                    *weakest,
                    counts[()],
                    2_000_000 * count // sum(weakest),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return result


@given(st.integers(1, 100), st.lists(st.integers(0, 10**15), min_size=1, max_size=40))
def test_phrase_below_all_local_support_thresholds_is_not_frequent(
    min_count, shard_sizes
):
    thresholds = phrases.local_support_thresholds(
        min_count, dict(enumerate(shard_sizes))
    )
    assert sum(threshold - 1 for threshold in thresholds.values()) < min_count


@pytest.mark.parametrize("shards", [1, 4, 11])
def test_finds_all_frequent_phrases_for_any_shard_count(spark, shards):
    df = with_clashing_columns(table(spark, make_corpus(), SCHEMA))
    result_df = phrases.find_frequent_phrases(df, min_count=6, shards=shards)
    assert_same_rows(result_df.collect(), expected_frequent_ngrams(make_corpus(), 6))


def test_counts_are_exact_with_saturated_bloom_filter_and_low_memory(
    spark, monkeypatch
):
    monkeypatch.setattr(phrases, "MAX_FILTER_BYTES", 16)
    monkeypatch.setattr(phrases, "_HELD_HASHES", 10)
    result_df = phrases.find_frequent_phrases(
        table(spark, make_corpus(), SCHEMA), min_count=9
    )
    assert_same_rows(result_df.collect(), expected_frequent_ngrams(make_corpus(), 9))


def test_first_pass_prunes_most_candidates(spark, monkeypatch):
    rows = [(i, f"{random_text(i, 50)} over and out", "en") for i in range(200)]
    candidate_counts = []
    build_filter = phrases._bloom_filter
    monkeypatch.setattr(
        phrases,
        "_bloom_filter",
        lambda df: candidate_counts.append(df.count()) or build_filter(df),
    )
    actual = phrases.find_frequent_phrases(table(spark, rows, SCHEMA)).collect()
    assert_same_rows(actual, expected_frequent_ngrams(rows, 30))
    assert len(actual) - 1 <= candidate_counts[0] < len(count_ngrams(rows)["en"]) / 100


@pytest.mark.parametrize("top", [7, None])
def test_ranking_matches_reference_on_edge_cases(spark, top):
    result_df = find_collocations(
        with_clashing_columns(table(spark, make_corpus(), SCHEMA)), 3, top=top
    )
    assert_same_rows(
        result_df.collect(), expected_top_collocations(make_corpus(), 3, top)
    )


def test_phrases_differing_in_invalid_utf8_bytes_are_not_merged(spark):
    # Synthetic texts that are not valid UTF-8.
    rows = [(1, b"a\xff b", "en")] * 2 + [(2, b"a\xfe b", "en")] * 3
    df = table(spark, rows, "doc_id long, text binary, lang string")
    result_df = find_collocations(
        df.withColumn("text", col("text").cast("string")), min_count=2
    )
    assert dict(result_df.selectExpr("hex(phrase)", "a").collect()) == {
        "61FF2062": 2,
        "61FE2062": 3,
    }


def test_large_counts_are_exact_and_ties_use_first_split(spark):
    large_count = 2**62
    counts = {
        "": 2 * large_count - 1,
        "a": large_count + 7,
        "b": large_count + 9,
        "c": large_count + 9,
        "a b": large_count + 1,
        "b c": large_count + 2,
        "a b c": large_count,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    assert rank_collocations(table(spark, rows, COUNTS_SCHEMA)).collect() == [
        (
            "en",
            1,
            "a b c",
            large_count,
            large_count + 7,
            large_count + 2,
            2 * large_count - 1,
            999_999,
        )
    ]


def test_query_matches_duckdb(spark, small_dir):
    actual = queries.top_collocations(spark, small_dir).toArrow()
    assert actual.num_rows > 100
    assert_same_table(
        actual, run_duckdb_query(load_statement("collocations"), small_dir)
    )
