"""Read and update object tags, stored as an array of ``(key, value)`` structs.

A null array is treated as empty. For duplicate keys, the first entry takes precedence.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    concat,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    size,
    struct,
    transform,
    when,
)

from lakeweir import zones
from lakeweir.functions.columns import ColumnOrName, column

TAGS = "tags"
TAGS_TYPE = "array<struct<key:string,value:string>>"


def has(key: Column | str, tags: ColumnOrName = TAGS) -> Column:
    """Check whether a tag exists. A string ``key`` is treated as a literal, not a column name."""
    return coalesce(array_contains(column(tags)["key"], lit(key)), lit(False))


def get(key: Column | str, tags: ColumnOrName = TAGS) -> Column:
    """Return the tag's value, or null if it is missing."""
    tags = column(tags)
    return F.get(tags, (array_position(tags["key"], lit(key)) - 1).cast("int"))["value"]


def get_status(tags: ColumnOrName = TAGS) -> Column:
    return get(zones.STATUS_TAG, tags)


def put(
    key: str,
    value: Column | str,
    tags: ColumnOrName = TAGS,
    expected_value: str | None = None,
) -> Column:
    """Upsert a tag, replacing it in place or appending it to the array.

    If ``expected_value`` is non-empty, update only where the tag currently has that value.
    """
    entry = struct(lit(key).alias("key"), lit(value).alias("value"))
    updated_tags = transform(
        tags, lambda tag: when(tag["key"] == key, entry).otherwise(tag)
    )
    if expected_value:
        return when(get(key, tags) == expected_value, updated_tags).otherwise(
            column(tags)
        )
    return when(has(key, tags), updated_tags).otherwise(
        concat(_tags_or_empty(tags), array(entry))
    )


def as_map(tags: ColumnOrName = TAGS) -> Column:
    """Convert the tags to a map, dropping entries with a null key."""
    tags = _tags_or_empty(tags)
    has_valid_keys = size(array_compact(array_distinct(tags["key"]))) == size(tags)
    deduped_tags = F.filter(
        tags, lambda tag, index: array_position(tags["key"], tag["key"]) == index + 1
    )
    return map_from_entries(when(has_valid_keys, tags).otherwise(deduped_tags))


def put_all(updates: ColumnOrName, tags: ColumnOrName = TAGS) -> Column:
    """Upsert every entry of the ``updates`` map into the tag array."""
    merged = map_zip_with(as_map(tags), updates, lambda _, old, new: coalesce(new, old))
    return map_entries(merged).cast(TAGS_TYPE)


def _tags_or_empty(tags: ColumnOrName) -> Column:
    return coalesce(column(tags), array().cast(TAGS_TYPE))
