"""Check sources against the delivery allow list."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, collect_set, lit, sort_array

MatchMode = Literal["exact", "substring"]


def mark_allowed(
    df: DataFrame, allow_list: DataFrame, match: MatchMode = "exact"
) -> DataFrame:
    """Add an ``allowed`` column indicating whether ``source_id`` is on the allow list.

    No join hint is set, so Spark broadcasts the list if it is small enough and shuffles otherwise.
    """
    if match == "substring":
        return df.withColumn("allowed", is_allow_list_substring(allow_list))
    if match != "exact":
        raise ValueError(f"match must be 'exact' or 'substring', not {match!r}")
    allowed_sources = allow_list.select(
        "source_id", lit(True).alias("allowed")
    ).distinct()
    return df.join(allowed_sources, "source_id", "left").withColumn(
        "allowed", col("allowed").isNotNull()
    )


def is_allow_list_substring(allow_list: DataFrame) -> Column:
    """Check whether ``source_id`` is a substring of the comma-separated allow list.

    This lenient check is for deployments that store the list as a single setting. Partial names and an empty
    ``source_id`` also match.
    """
    joined_ids = allow_list.agg(array_join(sort_array(collect_set("source_id")), ","))
    return joined_ids.scalar().contains(col("source_id"))
