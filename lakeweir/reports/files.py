"""Reports that reconcile pending files with the records loaded from them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from lakeweir import zones
from lakeweir.feeds import Feed
from lakeweir.functions import keys
from lakeweir.functions.columns import first_matching_label
from lakeweir.operators.graphs import find_connected_components
from lakeweir.operators.joins import lookup_join
from lakeweir.storage import materialize


def audit_file_loads(
    records_by_feed: Mapping[Feed, DataFrame], listing: DataFrame
) -> DataFrame:
    """Return the listed size, record counts and audit ``finding`` for each file that is pending or has records."""
    validated = [
        records.select("file_key", feed.is_valid.alias("valid"))
        for feed, records in records_by_feed.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, validated)
        .groupBy("file_key")
        .agg(
            count_if("valid").alias("valid_records"),
            count_if(~col("valid")).alias("rejected_records"),
        )
    )
    size = col("size")
    valid_count = col("valid_records")
    rejected_count = col("rejected_records")
    files = (
        listing.select(col("object_key").alias("file_key"), "size")
        .join(counts, "file_key", "full")
        .filter(
            valid_count.isNotNull()
            | keys.is_file_in_zone(zones.PENDING_VALIDATIONS, "file_key")
        )
    )
    finding = first_matching_label(
        "clean",
        file_missing=size.isNull(),
        empty_file=valid_count.isNull() & (size == 0),
        not_loaded=valid_count.isNull(),
        all_rejected=valid_count == 0,
        some_rejected=rejected_count > 0,
    )
    return files.withColumn("finding", finding).fillna(
        0, ["valid_records", "rejected_records"]
    )


def group_overlapping_files(records: DataFrame, id_field: str = "_id.oid") -> DataFrame:
    """Group files that share record IDs, directly or transitively, into connected components.

    Each file containing an ID is linked only to that ID's minimum file key, so an ID in n files produces
    n edges rather than n^2 pairs.
    """
    id_file_pairs = records.select(col(id_field).alias("id"), "file_key").filter(
        col("id") != ""
    )
    id_file_pairs = materialize(id_file_pairs.distinct())
    shared_ids = (
        id_file_pairs.groupBy("id")
        .agg(
            F.min("file_key").alias("least_holder"),
            F.max("file_key").alias("greatest_holder"),
        )
        .filter(col("least_holder") != col("greatest_holder"))
        .drop("greatest_holder")
    )
    shared_pairs = lookup_join(id_file_pairs, materialize(shared_ids), ["id"], "inner")
    edges = materialize(shared_pairs.groupBy("file_key", "least_holder").count())

    components = find_connected_components(
        edges.select("file_key", "least_holder").toDF("a", "b")
    ).toDF("file_key", "group_key")
    component_sizes = components.groupBy("group_key").agg(
        count("*").alias("group_files")
    )
    shared_counts = edges.groupBy("file_key").agg(
        F.sum("count").alias("shared_records")
    )
    return (
        records.select("file_key")
        .distinct()
        .join(
            lookup_join(components, component_sizes, ["group_key"]), "file_key", "left"
        )
        .join(shared_counts, "file_key", "left")
        .withColumn("group_key", coalesce("group_key", "file_key"))
        .fillna({"group_files": 1, "shared_records": 0})
    )
