"""Start streaming queries that process micro-batches with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricetide.sources.warehouse import Warehouse


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame], None],
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handle` on each batch, resuming from the checkpoint for `name`.

    With a trigger interval `every`, such as "5 minutes", the query runs until stopped. Otherwise
    it processes all currently available input and then terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(lambda batch, _: handle(batch))
        .option("checkpointLocation", warehouse.path("checkpoints", name))
        .trigger(**trigger)
        .start()
    )
