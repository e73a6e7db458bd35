"""End-to-end file ingestion: from the landing zone through intake and promotion to the valid table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, when

from lakeweir import zones
from lakeweir.feeds import EXPENSES, Feed
from lakeweir.functions import keys, utc
from lakeweir.jobs import intake, promotion
from lakeweir.jobs.validation import (
    ORIGIN,
    ORIGIN_FIELD,
    ValidationOutputs,
    validate_pending_folder,
)
from lakeweir.lake import Lake
from lakeweir.object_store import ObjectStore
from lakeweir.operators.listing import apply_moves
from lakeweir.reports.valid_table import sum_of_amounts
from lakeweir.session import run_concurrently
from lakeweir.sinks.file_moves import FileMover
from lakeweir.sinks.file_tags import move_and_tag
from lakeweir.sources.file_listing import list_files
from lakeweir.storage import materialize

_PENDING_PREFIXES = (
    f"{zones.HUB}/{zones.DELIVERED}/",
    promotion.PENDING_SELECTION_PREFIX,
)


def run_arrivals(
    lake: Lake,
    allow_list_df: DataFrame,
    run_time: datetime,
    feeds: Sequence[Feed] = (EXPENSES,),
    delay: timedelta = promotion.PROMOTION_DELAY,
    policy: intake.IntakePolicy = intake.DEFAULT_POLICY,
    mover: FileMover | None = None,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Run intake, promotion and each feed's validation on the files under the lake root.

    Returns each file's original ``object_key``, its ``final_key`` and the ``zone`` it was moved to, if any.
    Only the hub's landing zone and PendingSelection folder are listed, not historical files. Pass an
    ``inventory`` to skip that listing: it is faster for a very large folder, and may cover other hubs.

    Each stage persists its plan before moving any file, so retrying an interrupted run with the same
    ``run_time`` is idempotent. A file that cannot be moved is recorded in the ``MoveFailures`` table and
    left in place for the next run.
    """
    mover, run_id = mover or FileMover(
        ObjectStore.at(lake.spark, lake.root)
    ), utc.run_id(run_time)
    journal = lake.journal("Arrivals")

    def apply_changes(
        stage: str, listing_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        return apply_moves(
            listing_df, move_and_tag(changes_df, mover, lake, f"{stage}-{run_id}")
        ).listing

    files_df = (
        list_files(lake.spark, mover.store, _PENDING_PREFIXES)
        if inventory is None
        else inventory
    )
    files_df = journal.keep_aside(
        files_df.select("object_key", "last_modified", "tags"), f"found-{run_id}"
    )

    deliveries_df = files_df.filter(keys.is_in_landing_zone()).withColumnRenamed(
        "last_modified", "event_time"
    )
    intake_plan_df = intake.plan_intake(
        deliveries_df, files_df, allow_list_df, policy
    ).join(files_df, "object_key")
    intake_plan_df = journal.keep_aside(intake_plan_df, f"intake-{run_id}")
    after_intake_df, _ = run_concurrently(
        lake.spark,
        lambda: materialize(
            apply_changes(
                "intake", files_df, intake.build_listing_changes(intake_plan_df, "tags")
            )
        ),
        lambda: intake.record_errors(intake_plan_df, lake, run_id),
    )

    promotion_plan_df = promotion.plan_promotion(
        after_intake_df, allow_list_df, run_time, delay, policy.match
    )
    promotion_plan_df = journal.keep_aside(
        promotion_plan_df.join(after_intake_df, "object_key"), f"promotion-{run_id}"
    )
    after_promotion_df = apply_changes(
        "promotion",
        after_intake_df,
        promotion.listing_changes(promotion_plan_df, "tags"),
    )

    for feed in feeds:
        validate_pending_folder(lake, feed, run_id)

    lineage_df = files_df.select("object_key", col("object_key").alias("final_key"))
    for listing_df in (after_intake_df, after_promotion_df):
        moves_df = listing_df.select(
            col("previous_key").alias("final_key"), col("object_key").alias("next_key")
        )
        lineage_df = lineage_df.join(moves_df, "final_key", "left").select(
            "object_key", coalesce("next_key", "final_key").alias("final_key")
        )
    return lineage_df.withColumn(
        "zone", when(col("final_key") != col("object_key"), keys.zone("final_key"))
    )


def audit_delivered_files(
    lineage_df: DataFrame, outputs: ValidationOutputs
) -> DataFrame:
    """Return the final zone, record counts and sum of valid totals for each file delivered in a run."""
    is_valid = col("route") == "valid"
    records_df = outputs.read(f"{ORIGIN_FIELD}, total string")
    file_stats_df = records_df.groupBy(
        col(f"{ORIGIN}.object_key").alias("final_key")
    ).agg(
        count_if(is_valid).alias("valid_records"),
        count_if(~is_valid).alias("rejected_records"),
        sum_of_amounts(when(is_valid, col("total"))).alias("sum_total_amt"),
    )
    audit_df = lineage_df.join(file_stats_df, "final_key", "left").drop("final_key")
    return audit_df.fillna(
        {"zone": zones.DELIVERED, "valid_records": 0, "rejected_records": 0}
    )
