"""Deduplicate a stream of valid records, regardless of how often or how late they are redelivered."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from lakeweir.feeds import Feed
from lakeweir.functions import values
from lakeweir.lake import Lake
from lakeweir.sinks.tables import Table
from lakeweir.storage import materialize
from lakeweir.streaming.batches import start_foreach_batch

_DEDUP_KEYS = ["digest", "record_day"]


def start_deduplication(
    records: DataFrame,
    feed: Feed,
    lake: Lake,
    every: timedelta | None = None,
    time_field: str = "lastupdatedat",
) -> StreamingQuery:
    """Start a query that appends valid records, deduplicated on the fields covered by the feed's rules.

    The output table also serves as the deduplication state. Duplicates share a ``time_field`` value and
    therefore a partition, so each batch reads digests only from the partitions it affects.
    """
    output_table = _deduplicated_table(lake, feed)
    fields = [rule.field for rule in feed.rules]

    # Adding zero normalizes -0.0 to 0.0, so equal numbers serialize identically before hashing.
    float_columns = [
        name for name, data_type in records.dtypes if data_type in ("float", "double")
    ]
    content = struct(
        *[
            (col(name) + 0).alias(name) if name in float_columns else name
            for name in fields
        ]
    )
    dedup_columns = {
        "digest": unhex(sha2(to_json(content), 256)),
        "record_day": values.parse_date_prefix(time_field),
    }

    def write_batch(batch: DataFrame, load_id: str) -> None:
        deduplicated = materialize(
            batch.withColumns(dedup_columns).dropDuplicates(_DEDUP_KEYS)
        )
        output_table.append(output_table.unseen(deduplicated, _DEDUP_KEYS), load_id)

    valid_records = records.filter(feed.is_valid).select(*fields)
    return start_foreach_batch(
        valid_records,
        write_batch,
        lake.progress(f"Deduplication{feed.source_id}"),
        every,
    )


def read_deduplicated_records(lake: Lake, feed: Feed) -> DataFrame:
    """Return the deduplicated records written so far."""
    return _deduplicated_table(lake, feed).read().drop(*_DEDUP_KEYS)


def _deduplicated_table(lake: Lake, feed: Feed) -> Table:
    return lake.silver(f"FirstCopies{feed.source_id}", partition_by="record_day")
