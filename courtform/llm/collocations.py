"""Collocation extraction: find frequent phrases whose parts rarely occur separately.

Every subphrase of a frequent phrase is also frequent, so `phrases.find_frequent_phrases` provides
all the counts needed for scoring without another scan of the texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from courtform.llm.phrases import (
    MAX_WORDS,
    MIN_COUNT,
    NUM_SHARDS,
    find_frequent_phrases,
)
from courtform.operators.lookup import LookupTable, skew_join
from courtform.operators.ordering import with_global_row_number
from courtform.sources.scratch import materialize

TOP_K = 2000
ABSORBED_PERCENT = 80

# Scores are Dice coefficients stored as integer millionths.
SCALE = 1_000_000


def find_collocations(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int | None = TOP_K,
    absorbed_percent: int = ABSORBED_PERCENT,
    num_shards: int = NUM_SHARDS,
) -> DataFrame:
    """Run `find_frequent_phrases` on ``lang`` and ``text``, then `rank_collocations`.

    A null lang becomes ``und``, and null or empty texts have no words. Every row is counted,
    including duplicates and rows with a null id. Score ties are broken by descending frequency,
    then by byte order. Texts are never truncated and other columns are ignored. The result is
    empty if the corpus is empty or has no frequent phrases.
    """
    counts = materialize(
        find_frequent_phrases(documents, min_count, max_words, num_shards)
    )
    return rank_collocations(counts, top, absorbed_percent)


def rank_collocations(
    counts: DataFrame, top: int | None = TOP_K, absorbed_percent: int = ABSORBED_PERCENT
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language, or all of them if ``top`` is None.

    ``counts`` is the materialized output of `find_frequent_phrases`. A phrase occurs ``a`` times
    among ``n`` words. Each two-way split has parts that occur ``l`` and ``r`` times and scores
    2a / (l + r). The lowest-scoring split is used, or the first on a tie. A phrase is dropped if
    one longer phrase accounts for at least ``absorbed_percent`` of its occurrences. ``rank``
    starts at 1 and is ordered by descending ``score``, descending ``a``, then byte order. All
    arithmetic is exact, even beyond 64 bits.
    """
    parts = materialize(_split_phrases(counts))
    # Counts never increase as a phrase grows, so checking one-word extensions is sufficient.
    is_absorbed = f"words > 1 AND 100 * {_cast_decimal_sql('a')} >= {absorbed_percent} * {_cast_decimal_sql('occurrences')}"
    absorbed = parts.filter(is_absorbed).selectExpr("lang", "part AS phrase")
    scored = materialize(
        _select_weakest_splits(parts).join(absorbed, ["lang", "phrase"], "left_anti")
    )

    # Phrases may be skewed towards one language, so number them globally over range partitions.
    order = [col("lang"), desc("score"), desc("a"), col("phrase")]
    numbered = with_global_row_number(scored, order, "number")
    word_totals = counts.filter("words = 0").selectExpr("lang", "occurrences AS n")
    lang_offsets = (
        numbered.groupBy("lang")
        .agg(F.min("number").alias("first"))
        .join(word_totals, "lang")
    )
    with_offsets = LookupTable(materialize(lang_offsets), ["lang"]).join(numbered)
    ranked = with_offsets.selectExpr(
        "lang", "number - first + 1 AS rank", "phrase", "a", "l", "r", "n", "score"
    )
    return ranked if top is None else ranked.filter(col("rank") <= top)


def _split_phrases(counts: DataFrame) -> DataFrame:
    """Split each phrase at every ``cut`` and return both parts with word and occurrence counts."""
    side_expr = "explode(array_remove(sequence(1 - words, words - 1), 0)) AS side"
    exploded = counts.filter("words > 1").selectExpr("*", side_expr)
    parts = exploded.selectExpr(
        "lang",
        "phrase",
        "occurrences AS a",
        "pmod(side, words) AS cut",
        "side > 0 AS is_left",
        "substring_index(phrase, ' ', side) AS part",
    )
    return skew_join(
        parts, counts.withColumnRenamed("phrase", "part"), ["lang", "part"], "inner"
    )


def _select_weakest_splits(parts: DataFrame) -> DataFrame:
    by_phrase = parts.repartition("lang", "phrase")
    splits = by_phrase.groupBy("lang", "phrase", "a", "cut").agg(
        expr("max(if(is_left, occurrences, NULL)) AS l"),
        expr("max(if(is_left, NULL, occurrences)) AS r"),
    )
    score_expr = f"{2 * SCALE} * {_cast_decimal_sql('a')} DIV ({_cast_decimal_sql('l')} + r) AS score"
    weakest = splits.groupBy("lang", "phrase", "a").agg(
        expr(f"min(struct({score_expr}, cut, l, r)) AS weakest")
    )
    return weakest.select("lang", "phrase", "a", "weakest.*").drop("cut")


def _cast_decimal_sql(count_col: str) -> str:
    return f"CAST({count_col} AS DECIMAL(20, 0))"
