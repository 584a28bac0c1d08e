"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language to capture different genres and spellings. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that
centroid is too distant.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    col,
    least,
    lit,
    map_from_arrays,
    row_number,
    stddev_pop,
    xxhash64,
)

from courtform.llm.batches import python_values
from courtform.llm.characters import Alphabet
from courtform.llm.corpus import valid_utf8_text, unused_column_name

FEATURE_BITS = 14
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 500

_NUM_FEATURES = 1 << FEATURE_BITS
# Smooths relative document frequencies so the IDF of rare n-grams is independent of corpus size.
_RARE_SHARE = 0.01
_CLUSTER_STEPS = 10


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, unit-length centroids and the language label of each centroid.

    Short texts are farther from every centroid than long ones, so ``radii`` stores the maximum
    accepted cosine distance per language and size class. A text's size class is the bit length of
    its number of distinct hashed n-grams.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: dict[str, np.ndarray]


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    min_similarity_ratio: float = 0.5,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` only, ignoring rows with a null label or no letters.

    Centroids are fitted on up to ``sample_per_language`` distinct texts, sampled by hash. Document
    frequencies and radii use all training rows. A text is outside the radius if its cosine
    similarity is both below ``min_similarity_ratio`` times the mean for its language and size class
    and more than three standard deviations below that mean. Raises ``ValueError`` if there are more
    than `MAX_LANGUAGES` labels.
    """
    training_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(col("lang").cast("string"), valid_utf8_text().alias("text"))
    language_stats = (
        training_df.groupBy("lang")
        .agg(F.count("*").alias("rows"), approx_count_distinct("text").alias("texts"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    idf = _compute_idf(training_df, sum(stats.rows for stats in language_stats))

    sample_df = _sample_per_language(
        training_df,
        {stats.lang: stats.texts for stats in language_stats},
        sample_per_language,
    )
    centroids_df = sample_df.groupBy("lang").applyInArrow(
        lambda group: _fit_centroids(group, idf, centroids_per_language),
        "lang string, centroid binary",
    )
    centroid_rows = sorted(centroids_df.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    model = LanguageModel(
        idf,
        centroids.reshape(-1, _NUM_FEATURES),
        [row.lang for row in centroid_rows],
        {},
    )
    return replace(
        model, radii=_compute_radii(training_df, model, min_similarity_ratio)
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each text, adding ``lang_pred``, ``score`` (cosine similarity) and ``rejected``.

    Rejected texts still report their nearest language. Null texts and texts without letters are
    labelled ``und``, scored 0 and rejected. A model with no centroids cannot compute distances, so
    it labels all other texts ``und`` too, but does not reject them. Ties are broken alphabetically
    by language. Rows are classified independently, regardless of length or duplicates, with no
    shuffle. Existing output columns are overwritten, and empty input gives an empty result.
    """
    prediction_col = unused_column_name(documents, "nearest")
    output_cols = {
        name: col(prediction_col)[name] for name in ("lang_pred", "score", "rejected")
    }
    predictions_df = documents.withColumn(prediction_col, _predict_language(model))
    return predictions_df.withColumns(output_cols).drop(prediction_col)


def drop_rejected(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that `identify_language` rejects, leaving the rest unchanged."""
    return documents.filter(~_predict_language(model)["rejected"])


def ngram_counts(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """Yield each text's hashed n-gram counts (2 to `MAX_NGRAM_LENGTH` letters or word boundaries)."""
    alphabet = Alphabet("LM")
    multiplier = np.uint32(0x9E3779B1)
    for text in texts:
        codes = alphabet.codes(text)
        hashes = [codes * multiplier]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes.append(((hashes[-1][:-1] >> 7) + codes[offset:] + 1) * multiplier)
        yield np.bincount(
            np.concatenate(hashes[1:]) >> 32 - FEATURE_BITS, minlength=_NUM_FEATURES
        )


def tfidf_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return an L2-normalized TF-IDF vector. Square-root TF stops repeated words dominating."""
    weights = np.sqrt(counts, dtype=np.float32) * idf
    return weights / (np.linalg.norm(weights) or 1)


def _compute_idf(df: DataFrame, row_count: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int32)
        for counts in ngram_counts(
            text for b in batches for text in python_values(b["text"])
        ):
            doc_freqs += counts > 0
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "holders": doc_freqs[features]})

    partial_counts_df = df.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders int"
    )
    smoothed_freqs = np.full(_NUM_FEATURES, _RARE_SHARE)
    for feature, doc_freq in (
        partial_counts_df.groupBy("feature").sum("holders").collect()
    ):
        smoothed_freqs[feature] += doc_freq / row_count
    return (1 - np.log(smoothed_freqs)).astype(np.float32)


def _sample_per_language(
    df: DataFrame, distinct_counts: dict[str, int], size: int
) -> DataFrame:
    """Sample the ``size`` distinct texts with the lowest hashes per language.

    A pre-filter limits the shuffle to about twice that many texts.
    """
    fractions = map_from_arrays(
        lit(list(distinct_counts)).cast("array<string>"),
        lit([(2 * size + 50) / count for count in distinct_counts.values()]).cast(
            "array<double>"
        ),
    )
    normalized_hash = xxhash64("text") / 2.0**64 + 0.5
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(normalized_hash, "text")
    )
    candidates_df = df.filter(normalized_hash <= fractions[col("lang")]).distinct()
    return candidates_df.withColumn("place", rank).filter(col("place") <= size)


def _fit_centroids(sample: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's sample, with round-robin initial assignments."""
    texts = python_values(sample.sort_by("place")["text"])
    vectors = np.empty((len(texts), _NUM_FEATURES), np.float32)
    for i, counts in enumerate(ngram_counts(texts)):
        vectors[i] = tfidf_vector(counts, idf)
    assignments = np.arange(len(texts)) % num_clusters
    for _ in range(_CLUSTER_STEPS):
        sums = (assignments == np.unique(assignments)[:, None]).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    language = sample["lang"][0].as_py()
    return pa.Table.from_pylist(
        [dict(lang=language, centroid=c.tobytes()) for c in centroids]
    )


def _compute_radii(
    df: DataFrame, model: LanguageModel, min_similarity_ratio: float
) -> dict[str, np.ndarray]:
    """Compute the rejection radius per language and size class, interpolating missing classes."""
    score = col("nearest.score")
    min_score = least(
        min_similarity_ratio * avg(score), avg(score) - 3 * stddev_pop(score)
    )
    radii_df = (
        df.select("lang", _predict_language(model).alias("nearest"))
        .groupBy("lang", "nearest.size_class")
        .agg(F.round(1 - min_score, 6))
    )
    radii_by_language = {language: {0: 1.0} for language in model.languages}
    for language, size_class, radius in sorted(radii_df.collect()):
        radii_by_language[language][size_class] = radius
    return {
        language: np.interp(range(FEATURE_BITS + 2), list(radii), list(radii.values()))
        for language, radii in radii_by_language.items()
    }


def _predict_language(model: LanguageModel) -> Column:
    """Return a struct column with the language prediction for each row's text."""

    def classify(text: str, counts: np.ndarray) -> dict:
        has_letter = any(map(str.isalpha, text))
        if not (has_letter and model.languages):
            return dict(
                lang_pred="und", score=0.0, rejected=not has_letter, size_class=0
            )
        similarities = model.centroids @ tfidf_vector(counts, model.idf)
        language = model.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        size_class = int(np.count_nonzero(counts)).bit_length()
        is_outlier = (
            language in model.radii and 1 - score > model.radii[language][size_class]
        )
        return dict(
            lang_pred=language,
            score=score,
            rejected=bool(is_outlier),
            size_class=size_class,
        )

    @arrow_udf("lang_pred string, score double, rejected boolean, size_class long")
    def predict_batch(texts: pa.Array) -> pa.Array:
        values = python_values(texts)
        predictions = list(map(classify, values, ngram_counts(values)))
        return pa.RecordBatch.from_pylist(predictions).to_struct_array()

    return predict_batch(valid_utf8_text())
