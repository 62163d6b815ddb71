"""Run streaming queries with exactly-once semantics for each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regsnap.sources.tables import IdempotencyKey
from regsnap.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, IdempotencyKey], object]


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: BatchHandler,
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the named stream, checkpointing it in the warehouse.

    After a restart, Spark may replay the last batch. The handler receives the same idempotency key
    both times, which lets tables skip an append they have already committed.

    Args:
        stream_df: The streaming DataFrame.
        warehouse: The warehouse that stores the stream's checkpoint.
        name: The stream's name, which must stay the same for it to resume.
        batch_handler: Called with each micro-batch and its idempotency key.
        every: The trigger interval, such as ``5 minutes``. If omitted, the stream processes all
            available data and stops.
        output_mode: The Structured Streaming output mode.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 with a new checkpoint, but its new query id keeps the key unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, IdempotencyKey(f"{name}/{query_id}", batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )
