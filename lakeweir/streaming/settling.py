"""Debounce file writes, releasing a file after a period of inactivity on its key.

Writes to each key are sessionized into bursts. A late event can extend a burst or merge two, so bursts are
stored in a changelog where each batch retracts the bursts it changes and appends their replacements.
"""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from lakeweir.functions import utc
from lakeweir.jobs.promotion import PROMOTION_DELAY
from lakeweir.lake import Lake
from lakeweir.sinks.tables import Table
from lakeweir.storage import materialize
from lakeweir.streaming.batches import start_foreach_batch
from lakeweir.streaming.intake import find_new_deliveries

_BURST_COLUMNS = ["object_key", "first_write", "last_write", "writes", "settled_at"]
_DAY = timedelta(days=1)


def start_settling(
    notifications: DataFrame,
    lake: Lake,
    inactivity_gap: timedelta = PROMOTION_DELAY,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that maintains the changelog read by :func:`read_bursts`.

    A burst settles once ``inactivity_gap`` has elapsed since its last write.
    """
    writes_table = lake.operations("SeenWrites", partition_by="event_day")
    changelog = _changelog_table(lake)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        new_writes = materialize(find_new_deliveries(batch, writes_table))
        # Append the write events last: once they are stored, a replay treats them as processed.
        changelog.append(
            _build_changelog_entries(new_writes, changelog, inactivity_gap), load_id
        )
        writes_table.append(new_writes, load_id)

    return start_foreach_batch(
        notifications, write_batch, lake.progress("Settling"), every
    )


def read_bursts(lake: Lake) -> DataFrame:
    """Return all current bursts, including those that have not settled yet."""
    return _current_bursts(_changelog_table(lake).read())


def read_settled_files(lake: Lake, as_of: datetime) -> DataFrame:
    """Return the keys whose latest burst has settled by ``as_of``. More recent files are deferred, not dropped."""
    latest_bursts = (
        read_bursts(lake)
        .groupBy("object_key")
        .agg(F.max("settled_at").alias("settled_at"))
    )
    return latest_bursts.filter(col("settled_at") <= utc.timestamp_literal(as_of))


def merge_bursts(intervals: DataFrame, inactivity_gap: timedelta) -> DataFrame:
    """Merge ``(object_key, first_write, last_write, writes)`` intervals less than ``inactivity_gap`` apart.

    Intervals that start in the same time bucket of width ``inactivity_gap`` always belong to the same burst.
    They are pre-aggregated before the shuffle, so the window holds one row per bucket even for hot keys.
    """
    aggregations = [
        F.min("first_write").alias("first_write"),
        F.max("last_write").alias("last_write"),
        F.sum("writes").alias("writes"),
    ]
    buckets = intervals.groupBy(
        "object_key", utc.epoch_period("first_write", inactivity_gap).alias("period")
    ).agg(*aggregations)
    key_window = Window.partitionBy("object_key").orderBy("period")
    previous_settled_at = F.max(utc.add_interval("last_write", inactivity_gap)).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("starts", col("first_write") >= previous_settled_at)
        .withColumn("burst", count_if("starts").over(key_window))
        .groupBy("object_key", "burst")
        .agg(*aggregations)
        .withColumn("settled_at", utc.add_interval("last_write", inactivity_gap))
        .select(*_BURST_COLUMNS)
    )


def _build_changelog_entries(
    new_writes: DataFrame, changelog: Table, inactivity_gap: timedelta
) -> DataFrame:
    event_time = col("event_time")
    intervals = new_writes.select(
        "object_key",
        event_time,
        event_time,
        lit(1).cast("long"),
        utc.add_interval(event_time, inactivity_gap),
    ).toDF(*_BURST_COLUMNS)
    existing_bursts = intervals.limit(0)
    if changelog.exists():
        candidate_entries = changelog.read().filter(
            _may_overlap_new_writes(new_writes, inactivity_gap)
        )
        existing_bursts = _current_bursts(
            candidate_entries.join(new_writes, "object_key", "left_semi")
        )
    merged_bursts = merge_bursts(intervals.unionByName(existing_bursts), inactivity_gap)
    entries = merged_bursts.withColumn("sign", lit(1)).unionByName(
        existing_bursts.withColumn("sign", lit(-1))
    )
    net_changes = _sum_signs(entries).filter(col("sign") != 0)
    return net_changes.withColumn("settled_day", utc.format_compact_date("settled_at"))


def _may_overlap_new_writes(new_writes: DataFrame, inactivity_gap: timedelta) -> Column:
    """Build a predicate for bursts that may overlap a contiguous range of dates with new writes.

    Earlier dates are skipped by partition pruning, and later dates by file statistics.
    """
    days = {
        row[0]
        for row in new_writes.select(utc.to_date("event_time")).distinct().collect()
    }
    start_dates, end_dates = (
        sorted(day for day in days if day + offset not in days)
        for offset in (-_DAY, _DAY)
    )
    range_predicates = [
        (col("settled_day") >= start_date.isoformat().replace("-", ""))
        & (
            col("first_write")
            < utc.timestamp_literal(
                datetime.combine(end_date, datetime.min.time()) + _DAY + inactivity_gap
            )
        )
        for start_date, end_date in zip(start_dates, end_dates)
    ]
    return reduce(or_, range_predicates, lit(False))


def _sum_signs(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_BURST_COLUMNS).agg(F.sum("sign").alias("sign"))


def _current_bursts(entries: DataFrame) -> DataFrame:
    return _sum_signs(entries).filter(col("sign") > 0).drop("sign")


def _changelog_table(lake: Lake) -> Table:
    return lake.operations("WriteBursts", partition_by="settled_day")
