"""Route files as their object-created notifications arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from lakeweir import zones
from lakeweir.functions import tags, utc
from lakeweir.jobs import intake
from lakeweir.lake import Lake
from lakeweir.operators.versions import last_per_key
from lakeweir.sinks.file_moves import FileMover
from lakeweir.sinks.file_tags import move_and_tag
from lakeweir.sinks.tables import Table
from lakeweir.sources import notifications as messages
from lakeweir.sources.file_listing import filter_existing_files
from lakeweir.storage import materialize
from lakeweir.streaming.batches import start_foreach_batch

_DELIVERY_KEYS = ["object_key", "event_time", "event_day"]


def find_new_deliveries(batch: DataFrame, processed_table: Table) -> DataFrame:
    """Return the batch's deliveries that are not yet in ``processed_table``, which is partitioned by ``event_day``."""
    deliveries = (
        messages.extract_deliveries(batch)
        .withColumn("event_day", utc.format_compact_date("event_time"))
        .select(*_DELIVERY_KEYS)
    )
    return (
        processed_table.unseen(materialize(deliveries), _DELIVERY_KEYS)
        if processed_table.exists()
        else deliveries
    )


def decisions_table(lake: Lake) -> Table:
    """Return the table that stores one routing decision per delivery."""
    return lake.operations("RoutedDeliveries", partition_by="event_day")


def start_routing(
    notifications: DataFrame,
    allowed_sources: DataFrame,
    lake: Lake,
    every: timedelta | None = None,
    policy: intake.IntakePolicy = intake.DEFAULT_POLICY,
    mover: FileMover | None = None,
) -> StreamingQuery:
    """Start a query that writes one routing decision per delivery, plus an error row if it is rejected.

    Duplicate notifications are ignored. If ``mover`` is given, each file is also tagged and moved, using the
    timestamp of its latest write in the batch. Files that no longer exist are skipped without an error.
    """
    routing_table = decisions_table(lake)
    errors_table = lake.operations("IntakeErrors")

    def write_batch(batch: DataFrame, load_id: str) -> None:
        routed = materialize(
            intake.route(
                find_new_deliveries(batch, routing_table),
                allowed_sources,
                policy=policy,
            )
        )
        errors_table.append(intake.build_error_rows(routed), load_id)
        if mover:
            changes = lake.journal("Routing").keep_aside(
                filter_existing_files(_build_file_changes(routed), mover.store), load_id
            )
            move_and_tag(changes, mover, lake, load_id)
        # Write the decisions last: once they are stored, a replay treats these deliveries as processed.
        routing_table.append(routed, load_id)

    return start_foreach_batch(
        notifications, write_batch, lake.progress("Routing"), every
    )


def _build_file_changes(routed: DataFrame) -> DataFrame:
    valid_path_deliveries = routed.filter(col("status") != zones.INVALID_PATH)
    return last_per_key(
        valid_path_deliveries,
        ["object_key"],
        ["event_time"],
        ["to_move", "dest_key", "status"],
    ).select(
        "object_key",
        when(col("to_move"), col("dest_key")).alias("key_to"),
        col("status").alias("new_status"),
        col("object_key").alias("precedence"),
        lit(None).cast(tags.TAGS_TYPE).alias("tags"),
    )
