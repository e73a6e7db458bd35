"""File tags, stored in a table because not every store supports object tagging.

The table is an append-only log: a job adds rows for the files it changes and never rewrites existing rows. The
row with the highest ``version`` holds a key's current state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lakeweir import zones
from lakeweir.functions import tags
from lakeweir.lake import Lake
from lakeweir.operators.versions import last_per_key
from lakeweir.sinks.file_moves import FAILED, FileMover
from lakeweir.sinks.tables import Table

_ENTRY_SCHEMA = (
    f"object_key string, previous_key string, tags {tags.TAGS_TYPE}, version bigint"
)


def read_current_tags(lake: Lake, files: DataFrame | None = None) -> DataFrame:
    """Return each tagged file's current ``tags`` and ``previous_key`` (if moved), optionally limited to ``files``."""
    entries = _read_entries(_tag_log_table(lake))
    if files is not None:
        entries = entries.join(files, "object_key", "left_semi")
    return last_per_key(
        entries, ["object_key"], ["version"], ["previous_key", "tags"]
    ).dropna(subset="tags")


def import_tags(listing: DataFrame, lake: Lake, load_id: str) -> None:
    """Import tags from a file listing, such as the store's inventory."""
    tag_log = _tag_log_table(lake)
    null_key = lit(None).cast("string").alias("previous_key")
    tag_log.append(
        listing.dropna(subset="tags").select(
            "object_key", null_key, "tags", _next_version(tag_log)
        ),
        load_id,
    )


def move_and_tag(
    changes: DataFrame, mover: FileMover, lake: Lake, load_id: str
) -> DataFrame:
    """Move files and set their status tag, preserving other tags. Return the changes actually applied.

    ``changes`` must be materialized. It has the format used by :func:`lakeweir.operators.listing.apply_moves`, plus
    fallback ``tags`` for files missing from the log. A file that fails to move is tagged at its original key.
    """
    report = mover.run(
        changes.withColumnRenamed("object_key", "key_from"), lake, load_id
    )
    moved = report.filter(col("outcome") != FAILED).select(
        col("key_from").alias("object_key"), "key_to"
    )
    applied_changes = changes.drop("key_to").join(moved, "object_key", "left")

    tag_log = _tag_log_table(lake)
    current_tags = read_current_tags(lake, changes).select(
        "object_key", col("tags").alias("logged")
    )
    updates = applied_changes.join(current_tags, "object_key", "left").select(
        coalesce("key_to", "object_key").alias("key"),
        when(col("key_to").isNotNull(), col("object_key")).alias("previous_key"),
        tags.put(zones.STATUS_TAG, col("new_status"), coalesce("logged", "tags")).alias(
            "new_tags"
        ),
        struct(col("key_to").isNotNull().alias("moved"), "precedence").alias("rank"),
    )
    # Write a tombstone (null tags) for each moved file's old key, unless another file moves to that key.
    candidates = updates.unionByName(
        moved.select(col("object_key").alias("key")), allowMissingColumns=True
    )
    entries = last_per_key(candidates, ["key"], ["rank"], ["previous_key", "new_tags"])
    tag_log.append(
        entries.toDF("object_key", "previous_key", "tags").select(
            "*", _next_version(tag_log)
        ),
        load_id,
    )
    return applied_changes


def _tag_log_table(lake: Lake) -> Table:
    return lake.operations("FileTags")


def _read_entries(table: Table) -> DataFrame:
    return (
        table.read(_ENTRY_SCHEMA)
        if table.exists()
        else table.spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)
    )


def _next_version(table: Table) -> Column:
    return (
        _read_entries(table)
        .agg(coalesce(F.max("version"), lit(0)) + 1)
        .scalar()
        .alias("version")
    )
