"""Readers for the Parquet input tables that describe a lake: its listing, messages, requests and pending records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeweir.feeds import CARDS, EXPENSES
from lakeweir.sources.file_listing import LISTING_SCHEMA
from lakeweir.sources.notifications import NOTIFICATION_SCHEMA

RECORD_ORIGIN_SCHEMA = "file_key string, line_no bigint, delivered_at timestamp"
REQUEST_ORDER = ("requested_at", "request_id")
# By default a file stream ignores files more than a week older than the newest one, which would drop backfills.
_MAX_FILE_AGE = "36500d"
_FILES_SCHEMA = "object_key string, last_modified timestamp, content string"
_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp"

SCHEMAS = {
    "raw_expenses": f"{RECORD_ORIGIN_SCHEMA}, {EXPENSES.fields}",
    "raw_card_transactions": f"{RECORD_ORIGIN_SCHEMA}, {CARDS.fields}",
    "pending_files": _FILES_SCHEMA,
    "delivered_files": _FILES_SCHEMA,
    "refused_files": _FILES_SCHEMA,
    "lake_objects": LISTING_SCHEMA,
    "object_notifications": NOTIFICATION_SCHEMA,
    "tag_requests": f"{_REQUEST_SCHEMA}, object_key string, tag_key string, new_value string, if_value string",
    "move_requests": f"{_REQUEST_SCHEMA}, key_from string, key_to string",
    "allowed_sources": "source_id string",
}


@dataclass(frozen=True)
class Inputs:
    """``inputs[name]`` reads ``<folder>/<name>.parquet`` (a file or a folder) with its declared schema."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))
        num_cores = self.spark.sparkContext.defaultParallelism
        # File contents compress well but are expensive to parse, so repartition even small tables across all cores.
        if SCHEMAS[name] == _FILES_SCHEMA and df.rdd.getNumPartitions() < num_cores:
            return df.repartition(num_cores, "object_key")
        return df


def read_stream(
    spark: SparkSession, name: str, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the named table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)
