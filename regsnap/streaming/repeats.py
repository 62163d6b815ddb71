"""Streaming deduplication of raw rows.

A duplicate may arrive years after the original, so state can never expire. A state store would
have to keep every row ever seen on the executors. The output table serves as the state instead:
each batch is anti-joined against the stored digests of only the month partitions it touches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regsnap import schemas
from regsnap.functions.keys import row_digest
from regsnap.sources.tables import IdempotencyKey
from regsnap.sources.warehouse import MONTH_FOLDER, Warehouse, month_folder
from regsnap.streaming.runner import start_stream

DIGEST = "content_digest"


def deduplicate_stream(
    raw: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate on the source columns and append new rows to ``warehouse.distinct_rows``."""
    table = warehouse.distinct_rows

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        new_rows = batch_df.distinct().withColumn(
            DIGEST, row_digest(schemas.SOURCE.fields)
        )
        if table.exists():
            # Safe to collect: there are at most 2,401 month partitions.
            months = [
                month
                for (month,) in batch_df.select(month_folder()).distinct().collect()
            ]
            existing_digests = (
                table.read().filter(F.col(MONTH_FOLDER).isin(months)).select(DIGEST)
            )
            new_rows = new_rows.join(existing_digests, DIGEST, "left_anti")
        table.append(table.clustered(new_rows), idempotency_key)

    source_df = raw.select(*schemas.SOURCE_COLUMNS)
    return start_stream(
        source_df, warehouse, "drop_repeats", process_batch, every=every
    )
