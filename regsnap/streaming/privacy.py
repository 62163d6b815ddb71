"""Streaming erasure: process incoming requests and redact new rows of previously erased units."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regsnap.plans.privacy.erasure import (
    filter_erasure_requests,
    process_erasure_requests,
    suppress_erased,
)
from regsnap.sources.tables import IdempotencyKey
from regsnap.sources.warehouse import Warehouse
from regsnap.streaming.runner import start_stream


def process_erasure_stream(
    requests: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Process each incoming erasure request once, deduplicating by request id."""

    def process_batch(batch_df: DataFrame, _: IdempotencyKey) -> None:
        process_erasure_requests(warehouse, batch_df)

    return start_stream(
        filter_erasure_requests(requests),
        warehouse,
        "erasures",
        process_batch,
        every=every,
    )


def suppress_erased_stream(
    raw: DataFrame,
    read_audit_log: Callable[[], DataFrame],
    warehouse: Warehouse,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming rows to the warehouse's ``screened_rows``, redacting those of erased units.

    ``read_audit_log`` is called for each batch, so new erasures take effect without a restart.
    """
    table = warehouse.screened_rows

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        table.append(suppress_erased(batch_df, read_audit_log()), idempotency_key)

    return start_stream(
        raw, warehouse, "erasure_suppression", process_batch, every=every
    )
