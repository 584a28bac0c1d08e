"""Queries that run each operator with its production settings on a full table in a directory.

For operators that run Python code, these settings include calling `configure_arrow_batch_size` on
the session.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from courtform.llm import (
    chat,
    collocations,
    decontamination,
    exact_dedup,
    importance,
    jaccard,
    language,
    licenses,
    packing,
    sharding,
    substrings,
    token_counts,
)
from courtform.llm.batches import configure_arrow_batch_size
from courtform.llm.corpus import text_or_empty
from courtform.llm.pii import detector
from courtform.llm.pii.examples import generate_synthetic_examples
from courtform.llm.pii.rules import STRICT_RULES
from courtform.llm.tokenizer import get_tokenizer_path

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_PIECE_SOURCE = "piece_bpe_32k.model"

# DuckDB reference query for `exact_copies`.
EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every turn from each participant's perspective, with its training span."""
    return chat.rotate_perspectives(read_table(spark, sf_dir, "conversations")).drop(
        "content"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict-rule matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    model = detector.fit_detector(generate_synthetic_examples(spark))
    return detector.detect_pii(read_table(spark, sf_dir, "documents"), model).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in STRICT_RULES),
        sha2(format_spans(F.filter("spans", detector.is_strict)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards and checksum its text."""
    documents = read_table(spark, sf_dir, "documents")
    checksummed = documents.withColumn("text_crc32", crc32(text_or_empty()))
    return sharding.shard_documents(
        checksummed, SHARD_DIMENSIONS, shards=NUM_SHARDS
    ).select(
        *["doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"],
        lit(None).cast("int").alias("grown_shard"),
        "oversized",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id as canonical."""
    configure_arrow_batch_size(spark)
    documents = read_table(spark, sf_dir, "documents")
    return exact_dedup.find_canonical_documents(documents, keep_largest=True).drop(
        "row_key"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    configure_arrow_batch_size(spark)
    documents = read_table(spark, sf_dir, "documents")
    predictions = language.identify_language(documents, train_language_model(documents))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (word 5-gram Jaccard >= 0.8)."""
    configure_arrow_batch_size(spark)
    return jaccard.cluster_near_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "row_key"
    )


def stated_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    documents = read_table(spark, sf_dir, "documents")
    return licenses.scan_licenses(documents, licenses.known_licenses(spark))


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 1,024 tokens."""
    configure_arrow_batch_size(spark)
    return build_packing_manifest(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's five-word shingles."""
    flagged = decontamination.flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def word_piece_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    configure_arrow_batch_size(spark)
    vocab = token_counts.read_word_pieces(
        get_tokenizer_path(WORD_PIECE_SOURCE, tokenizer_dir)
    )
    counts = token_counts.count_tokens(read_table(spark, sf_dir, "documents"), vocab)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def importance_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute importance weights against the benchmark and rank the sampled 25% of documents."""
    configure_arrow_batch_size(spark)
    weighted = importance.compute_importance_weights(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return importance.rank_for_sampling(weighted).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language (2-4 words, at least 30 occurrences)."""
    configure_arrow_batch_size(spark)
    return collocations.find_collocations(read_table(spark, sf_dir, "documents"))


def unrepeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word runs found in earlier documents; return word counts and a cleaned-text hash."""
    configure_arrow_batch_size(spark)
    cleaned = substrings.remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents")
    )
    normalised = trim(regexp_replace(text_or_empty(), r"[\t-\r ]{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(normalised, 256).alias("kept_sha256")
    )


def train_language_model(documents: DataFrame) -> language.LanguageModel:
    """Train a language identifier on the documents' labels, excluding the 25% test split."""
    return language.fit_language_model(documents.filter(~_is_held_out()))


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``documents``, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(
        documents, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    packed = packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    """Return whether ``crc32(doc_id) % 4 == 2``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
