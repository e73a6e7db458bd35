"""Promotion: move settled files from PendingSelection to PendingValidations.

A file is settled once it is older than the promotion delay, which lets its source finish writing before it is read.
"""

import zlib
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from lakeweir import zones
from lakeweir.functions import keys, tags, utc
from lakeweir.functions.columns import first_matching_label
from lakeweir.lake import Lake
from lakeweir.object_store import ObjectStore
from lakeweir.operators.allow_list import MatchMode, mark_allowed
from lakeweir.operators.listing import apply_moves, filter_settled_files
from lakeweir.sinks.file_moves import FileMover
from lakeweir.sinks.file_tags import move_and_tag
from lakeweir.sources.file_listing import list_settled_files

PROMOTION_DELAY = timedelta(minutes=2)
PENDING_SELECTION_PREFIX = f"{zones.HUB}/{zones.PENDING_SELECTION}/"


@dataclass(frozen=True)
class PromotionResult:
    plan: DataFrame
    listing: DataFrame


def plan_promotion(
    listing_df: DataFrame,
    allow_list_df: DataFrame,
    run_time: datetime,
    delay: timedelta = PROMOTION_DELAY,
    match: MatchMode = "exact",
    prefix: str = PENDING_SELECTION_PREFIX,
) -> DataFrame:
    """Return the ``action``, ``final_key`` and ``process_status`` for each settled file.

    Source and extension are revalidated because a file may have bypassed intake; files that fail are
    ignored. The destination keeps the timestamped file name but drops any subfolders.
    """
    settled_df = filter_settled_files(listing_df, run_time, delay, prefix)
    checked_df = mark_allowed(
        settled_df.withColumn("source_id", keys.source_id()), allow_list_df, match
    ).withColumn(
        "action",
        first_matching_label(
            "moved",
            ignored=~(col("allowed") & keys.is_json()),
            tagged=keys.is_placeholder(),
        ),
    )
    action = col("action")
    destination = concat_ws(
        "/", lit(f"{zones.HUB}/{zones.PENDING_VALIDATIONS}"), "source_id", keys.name()
    )
    return checked_df.select(
        "object_key",
        "source_id",
        "action",
        when(action == "moved", destination)
        .otherwise(col("object_key"))
        .alias("final_key"),
        when(action == "ignored", tags.get_status())
        .otherwise(zones.PENDING_VALIDATIONS)
        .alias("process_status"),
    )


def listing_changes(plan_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert a plan into the tag updates and moves that :func:`apply_moves` expects."""
    return plan_df.filter(col("action") != "ignored").select(
        "object_key",
        when(col("action") == "moved", col("final_key")).alias("key_to"),
        col("process_status").alias("new_status"),
        col("object_key").alias("precedence"),
        *extra_columns,
    )


def run_promotion(
    listing_df: DataFrame,
    allow_list_df: DataFrame,
    output_lake: Lake,
    run_time: datetime,
    delay: timedelta = PROMOTION_DELAY,
    match: MatchMode = "exact",
) -> PromotionResult:
    """Write the plan and the full updated listing. Idempotent for a given ``run_time``."""
    run_id = utc.run_id(run_time)
    plan_df = plan_promotion(listing_df, allow_list_df, run_time, delay, match)
    saved_plan_df = output_lake.operations("PromotionPlan").replace(plan_df, run_id)
    updated_listing_df = apply_moves(listing_df, listing_changes(saved_plan_df)).listing
    return PromotionResult(
        saved_plan_df,
        output_lake.listing().replace(updated_listing_df, f"promotion-{run_id}"),
    )


def promote_files(
    lake: Lake,
    allow_list_df: DataFrame,
    run_time: datetime,
    delay: timedelta = PROMOTION_DELAY,
    match: MatchMode = "exact",
    prefix: str = PENDING_SELECTION_PREFIX,
    mover: FileMover | None = None,
) -> DataFrame:
    """Tag and move the settled files under an object store prefix. Only that prefix is listed.

    Returns each settled file with its ``last_modified_iso``, ``size``, ``action`` and ``final_key``. The plan is
    persisted before any file is moved, so rerunning with the same ``run_time`` produces the same files and tags.
    """
    mover = mover or FileMover(ObjectStore.at(lake.spark, lake.root))
    run_id = utc.run_id(run_time)
    settled_df = list_settled_files(lake.spark, mover.store, prefix, run_time, delay)
    plan_df = plan_promotion(
        settled_df, allow_list_df, run_time, delay, match, prefix
    ).join(settled_df, "object_key")
    # Include a hash of the prefix, because runs for different prefixes may share a run time.
    load_id = f"promotion-{run_id}-{zlib.crc32(prefix.encode()):08x}"
    saved_plan_df = lake.journal("Promotion").keep_aside(plan_df, load_id)
    move_and_tag(listing_changes(saved_plan_df, "tags"), mover, lake, load_id)
    return saved_plan_df.select(
        "object_key", "last_modified_iso", "size", "action", "final_key"
    )
