"""Running streaming queries: de-duplication, triggers and checkpoints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def one_per_seq_stream(stream: DataFrame) -> DataFrame:
    """Drop re-delivered records (same seq) from a stream.

    No record is ever too late, so the state holds every id seen; a long-running
    job keeps it in the RocksDB state store.
    """
    return stream.dropDuplicates(["seq"])


def run(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with a durable checkpoint.

    The query reads what the source holds, in as many micro-batches as its
    limits allow, and stops; the call waits for it. With ``every``, such as
    ``2 seconds``, the call returns at once and the query keeps reading new
    records at that interval until it is stopped.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).foreachBatch(on_batch)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
