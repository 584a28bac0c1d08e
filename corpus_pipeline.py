"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve the input schema,
regardless of column names. Text is never truncated, null ids are treated as valid ids, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from courtform.llm import decontamination, exact_dedup, jaccard, language, queries
from courtform.llm.batches import configure_arrow_batch_size
from courtform.sources.scratch import create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no language learned from the labeled rows.

    Null and empty texts are dropped. Rows with a null label are excluded from training but still
    classified. Duplicate rows are either all kept or all dropped.
    """
    configure_arrow_batch_size(spark)
    return language.drop_rejected(docs, queries.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null and empty texts form one group. Duplicate rows collapse to one, and non-null ids take
    precedence over null ids.
    """
    configure_arrow_batch_size(spark)
    return exact_dedup.drop_exact_duplicates(docs, keep_largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (shingle similarity threshold 0.8).

    Texts with no words, including null and empty texts, only match exact duplicates. Duplicate
    rows collapse to one, and non-null ids take precedence over null ids.
    """
    configure_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest mapping each document chunk to its position in a 1,024-token sequence.

    A null or empty text becomes a single EOS token. Duplicate rows are all packed.
    """
    configure_arrow_batch_size(spark)
    return queries.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    A stage's input and intermediate files are deleted once its output is written.
    """
    return _run_pipeline(STAGES, spark, sf_dir)


def _run_pipeline(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    if not stages:
        return queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    path = f"{create_scratch_folder(spark)}/{name}"
    with scratch_scope():
        result = stage(spark, _run_pipeline(upstream_stages, spark, sf_dir), sf_dir)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
