"""Helpers for starting streaming queries that checkpoint to the store they write to."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from courtform.operators.frames import union_by_name
from courtform.sources.scratch import scratch_scope
from courtform.sources.store import Store


def start(
    writer: DataStreamWriter, store: Store, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval like ``"5 minutes"``, or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = f"{store.root}/stream_checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_micro_batch_query(
    store: Store,
    name: str,
    every: str | None,
    process_batch: Callable[..., object],
    *streams: DataFrame,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, with one DataFrame per input stream.

    The streams are unioned into one query, so there is a single writer and a single checkpoint.
    """
    tagged_streams = [
        stream.withColumn("_stream", lit(index)) for index, stream in enumerate(streams)
    ]

    def dispatch_batch(batch_df: DataFrame, _batch_id: int) -> None:
        stream_batches = (
            batch_df.filter(col("_stream") == index).select(*stream.columns)
            for index, stream in enumerate(streams)
        )
        with scratch_scope():
            process_batch(*stream_batches)

    return start(
        union_by_name(tagged_streams).writeStream.foreachBatch(dispatch_batch),
        store,
        name,
        every,
    )
