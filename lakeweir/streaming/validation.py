"""Validate a stream of records and maintain running counts of the results."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    find_in_set,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakeweir.feeds import Feed
from lakeweir.functions import utc
from lakeweir.jobs.validation import FAILED_RULES, ValidationOutputs, validate_records
from lakeweir.lake import Lake
from lakeweir.sinks.tables import Table
from lakeweir.storage import cached
from lakeweir.streaming.batches import start_foreach_batch


def start_validation(
    records: DataFrame, feed: Feed, lake: Lake, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that splits records into the feed's valid and rejected outputs.

    Each batch also appends the counts used by :func:`read_hourly_counts`.
    """
    outputs = ValidationOutputs.of(lake, feed)
    counts_table = _validation_counts_table(lake, feed)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        hour = utc.truncate_to_hour("delivered_at").alias("window_start")
        with cached(batch):
            validate_records(batch, feed, outputs, load_id)
            counts = batch.groupBy(hour, feed.failed_rules.alias(FAILED_RULES)).agg(
                count("*").alias("records")
            )
            counts_table.append(counts, load_id)

    return start_foreach_batch(
        records, write_batch, lake.progress(f"RecordValidation{feed.source_id}"), every
    )


def read_hourly_counts(lake: Lake, feed: Feed) -> DataFrame:
    """Return valid and rejected record counts and the most frequently failed rule per UTC delivery hour."""
    record_count = col("records")
    failed_rules = col(FAILED_RULES)

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, record_count).otherwise(0))

    rejected_count = count_records_where(failed_rules != "")
    rule_sort_keys = [
        struct(
            -count_records_where(find_in_set(lit(rule.field), failed_rules) > 0),
            lit(rule.field).alias("rule"),
        )
        for rule in feed.rules
    ]
    return (
        _validation_counts_table(lake, feed)
        .read()
        .groupBy("window_start")
        .agg(
            count_records_where(failed_rules == "").alias("valid_records"),
            rejected_count.alias("rejected_records"),
            (rejected_count / F.sum(record_count)).alias("rejected_share"),
            when(rejected_count > 0, array_min(array(*rule_sort_keys))["rule"]).alias(
                "top_rule"
            ),
        )
    )


def _validation_counts_table(lake: Lake, feed: Feed) -> Table:
    """Return the table of per-batch record counts by hour and failed rules.

    Counts are additive, so late records do not require updates to existing rows.
    """
    return lake.operations(f"HourlyVerdicts{feed.source_id}")
