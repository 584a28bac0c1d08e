"""Test language identification accuracy on held-out data and rejection of unrecognised text."""

import zlib
from collections import Counter
from dataclasses import replace
from math import hypot, sqrt

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, lit

from courtform.llm import language, queries
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    return queries.read_table(spark, small_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return language.fit_language_model(corpus, sample_per_language=60)


def test_held_out_accuracy_and_rejection_rate(spark, small_dir, corpus):
    rows = (
        queries.predicted_languages(spark, small_dir).join(corpus, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == corpus.count() and all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98
    assert np.mean([row.rejected for row in held_out]) <= 0.01


def test_fits_multiple_centroids_per_language_independent_of_row_order(corpus, model):
    assert all(model.languages.count(lang) > 1 for lang in ("de", "en", "es", "fr"))
    assert np.allclose(np.linalg.norm(model.centroids, axis=1), 1, atol=1e-5)
    unlabelled_df = corpus.withColumn("lang", lit(None).cast("string"))
    shuffled_df = corpus.union(unlabelled_df).drop("doc_id", "source").repartition(3)
    refitted = language.fit_language_model(shuffled_df, sample_per_language=60)
    assert np.array_equal(refitted.centroids, model.centroids) and np.array_equal(
        refitted.idf, model.idf
    )


def test_rejects_unknown_languages_and_edge_case_texts(spark, corpus, model):
    german_text = corpus.filter("lang = 'de' AND n_chars > 1000").first().text
    unknown_rows = [
        (1, "Это предложение написано на другом языке. " * 9),
        (2, "xq zzvk jjwy qkx " * 30),
    ]
    df = with_clashing_columns(
        make_documents_df(
            spark,
            [(0, german_text), (0, german_text), *unknown_rows, *edge_case_rows()],
        )
    )
    actual = language.identify_language(df, model).collect()
    predictions = {row.doc_id: (row.lang_pred, row.rejected) for row in actual}

    assert len(actual) == df.count() and {row.nearest for row in actual} == {"mine"}
    assert predictions[0] == ("de", False)
    assert all(predictions[doc_id] == ("und", True) for doc_id in (901, 902, 903, 904))
    assert all(
        predictions[doc_id][0] in model.languages and predictions[doc_id][1]
        for doc_id in (1, 2, 907, 908)
    )
    assert language.drop_rejected(df, model).count() == sum(
        not row.rejected for row in actual
    )


def test_handles_invalid_utf8_in_labelled_texts(spark):
    # Synthetic text that is not valid UTF-8.
    df = table(spark, [(b"some \xff words", "en")], "text binary, lang string")
    df = df.withColumn("text", col("text").cast("string"))
    result_df = language.identify_language(df, language.fit_language_model(df))
    assert result_df.select("lang_pred").collect() == [("en",)]


def test_empty_model_rejects_only_texts_without_letters(spark):
    df = table(spark, [("some words", None), ("123", "en")], "text string, lang string")
    result_df = language.identify_language(df, language.fit_language_model(df))
    assert result_df.drop("text", "lang").collect() == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def reference_cosine_similarities(
    text: str, model: language.LanguageModel
) -> list[float]:
    letters = "\0".join(["", *regex.findall(r"[\p{L}\p{M}]+", text.lower()), ""])
    counts, multiplier = Counter(), 0x9E3779B1
    for start, first_letter in enumerate(letters):
        ngram_hash = ord(first_letter) * multiplier % 2**32
        for letter in letters[start + 1 : start + language.MAX_NGRAM_LENGTH]:
            ngram_hash = (ngram_hash // 128 + ord(letter) + 1) * multiplier % 2**32
            counts[ngram_hash >> 32 - language.FEATURE_BITS] += 1
    weights = [
        sqrt(count) * float(model.idf[feature]) for feature, count in counts.items()
    ]
    return [
        centroid[list(counts)] @ weights / hypot(*weights)
        for centroid in model.centroids
    ]


def test_predictions_match_nearest_centroid_reference(corpus, model):
    for row in language.identify_language(
        corpus.filter("n_chars < 600"), model
    ).collect():
        if row.lang_pred != "und":
            similarities = reference_cosine_similarities(row.text, model)
            assert row.score == pytest.approx(max(similarities), abs=1e-5)
            assert row.lang_pred == model.languages[np.argmax(similarities)]


def test_similarity_ties_resolve_to_first_language(spark, model):
    tied_model = replace(
        model, centroids=model.centroids[[0, 0]], languages=["aa", "bb"]
    )
    result_df = language.identify_language(
        make_documents_df(spark, [(1, "some words")]), tied_model
    )
    assert result_df.first().lang_pred == "aa"
