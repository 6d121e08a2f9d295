"""Start streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickmart.sources.tables import Batch, Table


def start(
    stream_df: DataFrame,
    target: Table,
    process_batch: Callable[[DataFrame, Batch], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint for ``target``.

    By default, the query stops after processing all available input. With ``trigger_interval``
    (e.g. "1 minute"), it keeps polling instead. After a failure, Spark replays the uncommitted
    batch with the same batch ID, and tables that already committed it skip the write.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, Batch(query_id, batch_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{target.path}/stream")
        .trigger(**trigger)
        .start()
    )
