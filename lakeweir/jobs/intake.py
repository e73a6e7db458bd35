"""Intake: accept or reject each delivered file by its source and extension, then tag, timestamp and move it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from lakeweir import zones
from lakeweir.functions import keys
from lakeweir.functions.columns import first_matching_label
from lakeweir.lake import Lake
from lakeweir.operators.allow_list import MatchMode, mark_allowed
from lakeweir.operators.fields import with_columns_evaluated_once
from lakeweir.operators.listing import apply_moves
from lakeweir.session import run_concurrently
from lakeweir.sources import notifications as messages
from lakeweir.storage import materialize


@dataclass(frozen=True)
class IntakePolicy:
    """Intake settings: the allow-list match mode and the folder name for unknown sources."""

    match: MatchMode = "exact"
    unknown_folder: str = zones.UNKNOWN_SOURCE


DEFAULT_POLICY = IntakePolicy()


@dataclass(frozen=True)
class IntakeResult:
    plan: DataFrame
    errors: DataFrame
    listing: DataFrame


def route(
    files_df: DataFrame,
    allow_list_df: DataFrame,
    time: str = "event_time",
    policy: IntakePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Determine each file's destination. Supports both batch and streaming DataFrames.

    Adds ``source_id``, ``allowed``, the rejection ``reason``, ``status``, ``dest_prefix``, ``dest_key`` and
    ``to_move``. File names get a timestamp prefix from the ``time`` column. Files from unknown sources share
    one folder, so they also get a UUID. Nothing depends on the wall clock, so reruns are deterministic.

    A path is invalid if it is nested so deeply that its destination would also be in the landing zone,
    because moving the file would retrigger intake.
    """
    parsed_df = with_columns_evaluated_once(
        files_df, source_id=keys.source_id(), root=concat(keys.root(), lit("/"))
    )
    is_allowed = col("allowed")
    is_valid_path = ~keys.is_too_short() & ~keys.is_in_landing_zone("root")
    zone = when(is_allowed & keys.is_json(), zones.PENDING_SELECTION).otherwise(
        zones.REJECTED
    )
    source_folder = when(is_allowed, col("source_id")).otherwise(policy.unknown_folder)
    prefix = concat(
        "root", concat_ws("/", zone, source_folder, keys.build_filename_prefix(time))
    )
    routed_df = mark_allowed(parsed_df, allow_list_df, policy.match).withColumns(
        {
            "reason": first_matching_label(
                invalid_path=~is_valid_path,
                unknown_source=~is_allowed,
                bad_extension=~keys.is_json(),
            ),
            "status": when(is_valid_path, zone).otherwise(zones.INVALID_PATH),
            "dest_prefix": when(is_valid_path, prefix),
            "to_move": is_valid_path & ~keys.is_placeholder(),
        }
    )
    uuid_prefix = when(is_allowed, "").otherwise(
        concat(keys.deterministic_uuid("object_key", time), lit("_"))
    )
    return routed_df.withColumn(
        "dest_key", concat("dest_prefix", uuid_prefix, keys.name())
    ).drop("root")


def route_deliveries(
    notifications_df: DataFrame,
    allow_list_df: DataFrame,
    policy: IntakePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the deduplicated deliveries from the notifications, each with its routing decision."""
    return route(
        messages.extract_deliveries(notifications_df), allow_list_df, policy=policy
    )


def build_error_rows(routed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build an error row for each rejected delivery, so that one bad file never blocks the others."""
    rejected_df = routed_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        "object_key", "event_time", "source_id", "reason", "dest_prefix", *extra_columns
    )


def plan_intake(
    deliveries_df: DataFrame,
    listing_df: DataFrame,
    allow_list_df: DataFrame,
    policy: IntakePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the routing decision and ``action`` for each distinct ``(object_key, event_time)``.

    Only the latest delivery of a key can still exist. Earlier and unlisted deliveries are marked ``gone``.
    """
    join_keys = ["object_key", "event_time"]
    deliveries_df = deliveries_df.select(*join_keys)
    existing_df = (
        deliveries_df.groupBy("object_key")
        .agg(F.max("event_time").alias("event_time"), lit(True).alias("present"))
        .join(listing_df, "object_key", "left_semi")
    )
    action = first_matching_label(
        "moved",
        none=col("status") == zones.INVALID_PATH,
        gone=col("present").isNull(),
        tagged=keys.is_placeholder(),
    )
    routed_df = route(
        deliveries_df.join(existing_df, join_keys, "left"), allow_list_df, policy=policy
    )
    return routed_df.select(
        *join_keys,
        "source_id",
        "status",
        "dest_prefix",
        "dest_key",
        action.alias("action"),
        "reason",
    )


def build_listing_changes(plan_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert a plan into the tag updates and moves that :func:`apply_moves` expects."""
    return plan_df.filter(col("action").isin("tagged", "moved")).select(
        "object_key",
        when(col("action") == "moved", col("dest_key")).alias("key_to"),
        col("status").alias("new_status"),
        col("object_key").alias("precedence"),
        *extra_columns,
    )


def record_errors(plan_df: DataFrame, lake: Lake, run_id: str) -> None:
    """Append the plan's rejections to the error table. A file left in place is not reported again by later runs."""
    error_table = lake.operations("IntakeErrors")
    error_table.append(
        error_table.unseen(build_error_rows(plan_df), ["object_key", "event_time"]),
        run_id,
    )


def run_intake(
    notifications_df: DataFrame,
    listing_df: DataFrame,
    allow_list_df: DataFrame,
    output_lake: Lake,
    run_id: str,
    policy: IntakePolicy = DEFAULT_POLICY,
) -> IntakeResult:
    """Write the plan, the errors and the updated listing to the output lake.

    The plan is persisted first and the other outputs are derived from it. Rerunning with the same ``run_id``
    resumes an interrupted run with the same destinations and never moves a file twice.
    """
    deliveries_df = materialize(
        messages.extract_deliveries(notifications_df).select("object_key", "event_time")
    )
    plan_df = plan_intake(deliveries_df, listing_df, allow_list_df, policy)
    saved_plan_df = output_lake.operations("IntakePlan").replace(plan_df, run_id)
    updated_listing_df = apply_moves(
        listing_df, build_listing_changes(saved_plan_df)
    ).listing
    saved_listing_df, _ = run_concurrently(
        output_lake.spark,
        lambda: output_lake.listing().replace(updated_listing_df, f"intake-{run_id}"),
        lambda: record_errors(saved_plan_df, output_lake, run_id),
    )
    return IntakeResult(
        saved_plan_df, build_error_rows(saved_plan_df), saved_listing_df
    )
