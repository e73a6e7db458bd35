"""Distributed file listing on the executors.

Spark's built-in file index is held on the driver and skips empty and hidden files, so it cannot serve as
the lake's listing. If the store publishes an inventory table, jobs can use that instead.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode, lit, timestamp_micros

from lakeweir.functions import keys, utc
from lakeweir.functions.tags import TAGS_TYPE
from lakeweir.object_store import ObjectStore
from lakeweir.operators.listing import DEFAULT_QUIET_PERIOD, filter_settled_files
from lakeweir.storage import materialize

LISTING_SCHEMA = f"""
    object_key string, last_modified timestamp, size bigint, storage_class string, etag string,
    tags {TAGS_TYPE}
"""
ENTRIES_PER_TASK = 10_000
_ENTRIES_PER_BATCH = 10_000
# Listing a folder costs one request, equivalent to fetching roughly this many entries.
_FOLDER_COST = 100
_ENTRY_TYPE = pa.struct(
    [("object_key", pa.string()), ("micros", pa.int64()), ("size", pa.int64())]
)


def list_files(
    spark: SparkSession,
    store: ObjectStore,
    prefixes: Sequence[str] = ("",),
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """List the files whose keys start with any of the prefixes, without scanning unrelated folders.

    Each task walks its folders until it has seen ``entries_per_task`` entries. Unvisited folders are then
    redistributed across the tasks of the next pass. Storage class, etag and tags are unavailable and set to null.
    """
    key_prefixes = tuple(prefixes)

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry_iter = _walk(
                store, batch["object_key"].to_pylist(), key_prefixes, entries_per_task
            )
            while chunk := list(islice(entry_iter, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_TYPE))

    parent_folders = {prefix[: prefix.rfind("/") + 1] for prefix in key_prefixes}
    root_folders = [
        folder
        for folder in parent_folders
        if not folder.startswith(tuple(parent_folders - {folder}))
    ]
    partial_listings = []
    folders = spark.range(1, numPartitions=1).select(
        explode(lit(root_folders)).alias("object_key")
    )
    while True:
        entries = materialize(
            folders.mapInArrow(
                walk_folders, "object_key string, micros bigint, size bigint"
            )
        )
        partial_listings.append(entries.filter(keys.is_file()))
        pending_folders = entries.filter(~keys.is_file()).select("object_key")
        if pending_folders.isEmpty():
            break
        folders = pending_folders.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
    return reduce(DataFrame.unionByName, partial_listings).select(
        "object_key",
        timestamp_micros("micros").alias("last_modified"),
        "size",
        lit(None).cast("string").alias("storage_class"),
        lit(None).cast("string").alias("etag"),
        lit(None).cast(TAGS_TYPE).alias("tags"),
    )


def list_folder(spark: SparkSession, store: ObjectStore, folder: str) -> DataFrame:
    """Run :func:`list_files` on a folder location, which must be under the store's root."""
    path = f"{ObjectStore.at(spark, folder).root}/"
    if not path.startswith(store.path("")):
        raise ValueError(f"{folder} does not lie under {store.root}")
    return list_files(spark, store, [path.removeprefix(store.path(""))])


def list_settled_files(
    spark: SparkSession,
    store: ObjectStore,
    prefix: str,
    as_of: datetime,
    quiet_period: timedelta = DEFAULT_QUIET_PERIOD,
) -> DataFrame:
    """List the files under a prefix that were not modified during the quiet period, adding ``last_modified_iso``."""
    settled_files = filter_settled_files(
        list_files(spark, store, [prefix]), as_of, quiet_period
    )
    return settled_files.withColumn(
        "last_modified_iso", utc.iso_millis("last_modified")
    )


def filter_existing_files(files: DataFrame, store: ObjectStore) -> DataFrame:
    """Return the rows whose ``object_key`` currently exists as a file, without listing any folders."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(
                    map(store.has_file, batch["object_key"].to_pylist()), pa.bool_()
                )
            )

    return repartition_for_io(files).mapInArrow(filter_batches, files.schema)


def repartition_for_io(files: DataFrame, key: str = "object_key") -> DataFrame:
    """Repartition to a fixed count to prevent AQE coalescing, for work whose cost is per file, not per input byte."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, key)


def with_sha256(listing: DataFrame, store: ObjectStore) -> DataFrame:
    """Add a ``sha256`` column with the checksum of each file's contents."""

    @arrow_udf("string")
    def compute_sha256(object_keys: pa.Array) -> pa.Array:
        return pa.array(
            [store.sha256(key) for key in object_keys.to_pylist()], pa.string()
        )

    return repartition_for_io(listing).withColumn(
        "sha256", compute_sha256("object_key")
    )


def _walk(
    store: ObjectStore,
    assigned_folders: list[str],
    prefixes: tuple[str, ...],
    budget: int,
) -> Iterator[tuple]:
    """Yield files from all assigned folders, recursing until the budget runs out, then yield unvisited subfolders."""
    pending_folders: list[str] = []
    while assigned_folders or (pending_folders and budget > 0):
        folder = (assigned_folders or pending_folders).pop()
        budget -= _FOLDER_COST
        for entry in store.entries(folder):
            budget -= 1
            key = folder + entry.base_name + ("" if entry.is_file else "/")
            if entry.is_file and key.startswith(prefixes):
                yield key, entry.mtime_ns // 1000, entry.size
            elif entry.type == fs.FileType.Directory and any(
                key.startswith(prefix[: len(key)]) for prefix in prefixes
            ):
                pending_folders.append(key)
    yield from ((folder, None, None) for folder in pending_folders)
