"""Start streaming queries that write to tables with ``foreachBatch``."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeweir.storage import scratch_scope


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_location: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch, load_id)`` for each micro-batch, committing the batch only after it returns.

    Load IDs are stable across replays and unique across streams. ``every`` sets the processing-time trigger
    interval. If it is omitted, the query processes all available data and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(stream.sparkSession):
            write_batch(batch, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_location)
    )
