"""Object listing reports: inventory, backlog, duplicates, tag audits and cost allocation."""

import string
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    length,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    substr,
    translate,
    try_divide,
    when,
)

from lakeweir import zones
from lakeweir.functions import keys, tags, utc
from lakeweir.functions.columns import first_matching_label, null_if_empty
from lakeweir.operators.allow_list import mark_allowed
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.listing import filter_staged_files

SMALL_FILE_BYTES = 1024 * 1024
_COST_TAGS = {"org": "Org", "cost_center": "CC", "app": "App", "env": "Env"}


def describe(listing: DataFrame) -> DataFrame:
    """Extract metadata from each object's key and tags. Key parts are null for keys with fewer than four segments."""
    key_parts = {
        "root": keys.root(),
        "zone": keys.zone(),
        "source_id": keys.source_id(),
        "name": keys.name(),
    }
    return listing.select(
        "object_key",
        keys.is_too_short().alias("bad_path"),
        *[
            when(~keys.is_too_short(), part).alias(name)
            for name, part in key_parts.items()
        ],
        keys.is_json().alias("is_json"),
        keys.is_placeholder().alias("is_placeholder"),
        tags.get_status().alias("process_status"),
    )


def summarize_backlog(
    listing: DataFrame, allow_list: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize backlog size and age by zone, source and ``blocker``, the reason a file is permanently stuck."""
    last_modified = col("last_modified")
    backlog = mark_allowed(
        filter_staged_files(
            listing.filter(last_modified <= utc.timestamp_literal(as_of))
        ),
        allow_list,
    )
    blocker = first_matching_label(
        "none",
        placeholder=keys.is_placeholder(),
        unknown_source=~col("allowed"),
        bad_extension=~keys.is_json(),
    )
    return backlog.groupBy("zone", "source_id", blocker.alias("blocker")).agg(
        count("*").alias("files"),
        F.sum("size").alias("total_bytes"),
        F.min(last_modified).alias("oldest"),
        count_if(
            last_modified < utc.timestamp_literal(as_of - timedelta(days=1))
        ).alias("over_1_day"),
        count_if(
            last_modified < utc.timestamp_literal(as_of - timedelta(days=30))
        ).alias("over_30_days"),
    )


def audit_status_tags(listing: DataFrame) -> DataFrame:
    """Find staged files left behind by an interrupted move, or whose status tag does not match their zone."""
    zone = col("zone")
    status = col("process_status")
    relative_path = substr("object_key", length(zone) + len(zones.HUB) + 2)
    files = filter_staged_files(listing.filter(~keys.is_placeholder())).select(
        "object_key",
        "zone",
        "etag",
        tags.get_status().alias("process_status"),
        relative_path.alias("path"),
    )
    in_selection_zone = zone == zones.PENDING_SELECTION
    promoted = files.filter(zone == zones.PENDING_VALIDATIONS).select(
        "path", "etag", lit(True).alias("copied")
    )
    selection_files = files.filter(in_selection_zone).join(
        promoted, ["path", "etag"], "left"
    )

    in_landing_zone = zone == zones.DELIVERED
    finding = first_matching_label(
        copied_not_deleted=col("copied"),
        tag_missing=~in_landing_zone & status.isNull(),
        tag_ahead=(
            in_landing_zone & status.isin(zones.PENDING_SELECTION, zones.REJECTED)
        )
        | (in_selection_zone & (status == zones.PENDING_VALIDATIONS)),
        tag_wrong=~status.eqNullSafe(when(~in_landing_zone, zone)),
    )
    all_files = selection_files.unionByName(
        files.filter(~in_selection_zone), allowMissingColumns=True
    )
    return all_files.select(
        "object_key", "zone", "process_status", finding.alias("finding")
    ).dropna(subset="finding")


def find_duplicate_files(listing: DataFrame) -> DataFrame:
    """Find staged files that duplicate an earlier file from the same source, and include the original's key."""
    dedup_keys = ["source_id", "etag", "size"]
    files = filter_staged_files(
        listing.filter((col("size") > 0) & col("etag").isNotNull())
    )
    duplicate_groups = (
        files.groupBy(*dedup_keys)
        .agg(
            F.min(struct("last_modified", "object_key"))["object_key"].alias(
                "original_key"
            ),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    duplicates = lookup_join(files, duplicate_groups, dedup_keys, "inner").filter(
        col("object_key") != col("original_key")
    )
    return duplicates.select(
        "object_key", "source_id", "size", "original_key", "copies"
    )


def find_missing_tags(
    listing: DataFrame, mandatory_tags: Sequence[str] = zones.MANDATORY_TAGS
) -> DataFrame:
    """Find objects with missing or empty mandatory tags, and report which of those tag keys exist in the wrong case."""

    def is_missing(name: str) -> Column:
        return null_if_empty(tags.get(name)).isNull()

    def ascii_lower(text: Column) -> Column:
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)

    def is_miscased(name: str) -> Column:
        has_case_variant = exists(
            "tags.key",
            lambda key: (key != name) & (ascii_lower(key) == ascii_lower(lit(name))),
        )
        return is_missing(name) & has_case_variant

    return listing.select(
        "object_key",
        "size",
        concat_ws(
            ",", *[when(is_missing(name), name) for name in mandatory_tags]
        ).alias("missing_tags"),
        concat_ws(
            ",", *[when(is_miscased(name), name) for name in mandatory_tags]
        ).alias("miscased_tags"),
    ).filter(col("missing_tags") != "")


def chargeback(listing: DataFrame) -> DataFrame:
    """Aggregate object count, bytes and share of total bytes by cost allocation tags and storage class."""
    cost_dimensions = [
        coalesce(null_if_empty(tags.get(tag)), lit("untagged")).alias(name)
        for name, tag in _COST_TAGS.items()
    ]
    usage = listing.groupBy(*cost_dimensions, "storage_class").agg(
        count("*").alias("objects"), F.sum("size").alias("total_bytes")
    )
    return usage.withColumn(
        "byte_share", try_divide("total_bytes", listing.agg(F.sum("size")).scalar())
    )


def folder_sizes(
    listing: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compute recursive file counts and sizes for every folder.

    Objects are pre-aggregated by parent folder, and only those totals are rolled up to ancestor folders.
    """
    is_file = keys.is_file()
    parent_totals = listing.groupBy(keys.folder().alias("holder")).agg(
        count_if(is_file).alias("files"),
        count_if(is_file & (col("size") < small_file_bytes)).alias("small_files"),
        F.sum(when(is_file, col("size")).otherwise(0)).alias("total_bytes"),
        F.max(when(is_file, col("last_modified"))).alias("newest"),
    )
    depths = sequence(lit(1), regexp_count("holder", lit("/")))
    ancestor_path = concat(
        array_join(F.slice(split("holder", "/"), 1, col("depth")), "/"), lit("/")
    )
    ancestors = parent_totals.filter(col("holder") != "").withColumn(
        "depth", explode(depths)
    )
    return (
        ancestors.withColumn("folder", ancestor_path)
        .groupBy("folder", "depth")
        .agg(
            F.sum("files").alias("files"),
            F.sum(
                when(col("folder") == col("holder"), col("files")).otherwise(0)
            ).alias("direct_files"),
            F.sum("small_files").alias("small_files"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("newest").alias("newest"),
        )
    )
