"""Operations on a listing: a table with one row per stored object."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from lakeweir import zones
from lakeweir.functions import keys, tags, utc

DEFAULT_QUIET_PERIOD = timedelta(minutes=5)


def filter_settled_files(
    listing: DataFrame,
    as_of: datetime,
    quiet_period: timedelta = DEFAULT_QUIET_PERIOD,
    prefix: str = "",
) -> DataFrame:
    """Return the files under ``prefix`` that have not been modified for at least ``quiet_period``."""
    is_settled = col("last_modified") <= utc.timestamp_literal(as_of - quiet_period)
    return listing.filter(
        col("object_key").startswith(prefix) & keys.is_file() & is_settled
    )


def filter_staged_files(listing: DataFrame) -> DataFrame:
    """Return the files in a staging zone, at any depth, with their ``zone`` and ``source_id``."""
    zone = coalesce(
        *[when(keys.is_file_in_zone(name), name) for name in zones.STAGING_ZONES]
    )
    hub_objects = listing.filter(col("object_key").startswith(f"{zones.HUB}/"))
    return hub_objects.withColumns(
        {"zone": zone, "source_id": keys.source_id()}
    ).dropna(subset="zone")


@dataclass(frozen=True)
class MoveResult:
    """The updated listing and the objects overwritten by the moves, both with ``previous_key``."""

    listing: DataFrame
    replaced: DataFrame


def apply_moves(listing: DataFrame, changes: DataFrame) -> MoveResult:
    """Tag and move listed objects simultaneously, by one hop each, so two objects can swap keys.

    ``changes`` has at most one row per listed ``object_key``, with a ``key_to`` and a ``new_status``, either
    of which may be null. A moved object overwrites an unmoved object at its destination. If several
    objects move to the same key, the one with the highest ``precedence`` is kept.

    Collisions are resolved by aggregation, and the listing is joined once, on its unique key, so a hot
    destination key causes no skew.
    """
    winning_moves = (
        changes.filter(col("key_to").isNotNull())
        .groupBy("key_to")
        .agg(max_by("object_key", "precedence").alias("object_key"))
    )
    resolved_changes = (
        changes.select("object_key", "key_to", "new_status")
        .unionByName(
            winning_moves.select("object_key", lit(True).alias("wins")),
            allowMissingColumns=True,
        )
        .unionByName(
            winning_moves.select("key_to", "object_key").toDF("object_key", "taken_by"),
            allowMissingColumns=True,
        )
        .groupBy("object_key")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("key_to", "new_status", "wins", "taken_by")
            ]
        )
    )
    is_moved = col("key_to").isNotNull()
    new_status = col("new_status")
    updated = listing.join(resolved_changes, "object_key", "left").withColumns(
        {
            "object_key": coalesce("key_to", "object_key"),
            "previous_key": when(is_moved, col("object_key")),
            "tags": when(new_status.isNull(), col("tags")).otherwise(
                tags.put(zones.STATUS_TAG, new_status)
            ),
        }
    )
    is_retained = when(is_moved, col("wins").isNotNull()).otherwise(
        col("taken_by").isNull()
    )
    columns = [*listing.drop("previous_key").columns, "previous_key"]
    return MoveResult(
        updated.filter(is_retained).select(*columns),
        updated.filter(~is_retained).select(*columns),
    )
