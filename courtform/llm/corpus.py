"""Document keys, and helpers for joining results on narrow rows back to the full documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from courtform.operators import lookup
from courtform.sources.scratch import materialize


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD.

    Spark tolerates invalid bytes, but Python rejects them.
    """
    return make_valid_utf8(text_or_empty())


def row_key() -> Column:
    """Return a struct of the document id and text hash, non-null even for a null id or text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_key(documents: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow, materialized DataFrame on ``row_key``.

    A small ``keyed_df`` is broadcast to avoid shuffling the texts. A larger one uses a shuffle
    join, where adaptive query execution splits skewed keys unless ``keyed_df`` is an aggregate.
    """
    join_key = unused_column_name(documents, "row_key")
    value_cols = [name for name in keyed_df.columns if name != "row_key"]
    right_df = keyed_df.withColumnRenamed("row_key", join_key)
    if keyed_df.count() <= lookup.MAX_BROADCAST_ROWS:
        right_df = broadcast(right_df)
    return (
        documents.withColumn(join_key, row_key())
        .drop(*value_cols)
        .join(right_df, join_key, how)
        .drop(join_key)
    )


def filter_by_row_keys(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` appears at least once in ``keys_df``."""
    return join_by_key(
        documents, materialize(keys_df.select("row_key").distinct()), "left_semi"
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as ``kept`` in ``decisions``, which has one row per input row.

    Rows with the same id and text are deduplicated, keeping the first when ordered by all columns.
    """
    dropped_or_duplicated = materialize(
        decisions.groupBy("row_key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("rows > 1 OR NOT kept")
    )
    unique_docs = join_by_key(
        documents, dropped_or_duplicated.select("row_key"), "left_anti"
    )
    duplicate_keys = dropped_or_duplicated.filter("kept").select("row_key")
    if duplicate_keys.isEmpty():
        return unique_docs
    row_number_col = unused_column_name(documents, "place")
    dedup_window = Window.partitionBy(row_key()).orderBy(to_json(struct("*")))
    numbered = join_by_key(documents, duplicate_keys, "left_semi").withColumn(
        row_number_col, row_number().over(dedup_window)
    )
    return unique_docs.union(
        numbered.filter(col(row_number_col) == 1).drop(row_number_col)
    )
