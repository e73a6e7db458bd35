"""Source monitoring reports: delivery volumes, rejections, delivery gaps and file tracing.

Throughout this module, ``routed`` is the output of :func:`lakeweir.jobs.intake.route_deliveries`.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    lead,
    lit,
    struct,
    substr,
    unix_date,
    unix_seconds,
    when,
)

from lakeweir import zones
from lakeweir.functions import keys, tags, utc
from lakeweir.functions.columns import first_matching_label
from lakeweir.jobs import intake
from lakeweir.operators.allow_list import is_allow_list_substring
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.listing import DEFAULT_QUIET_PERIOD, filter_settled_files
from lakeweir.sources import notifications as messages

TIMESTAMP_TOLERANCE_SECONDS = 60


def match_sources(deliveries: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Check every observed or allowed source against the allow list, by both exact and substring match."""
    observed = deliveries.select(
        keys.source_id().alias("source_id"), lit(False).alias("listed")
    )
    combined = observed.unionByName(
        allow_list.select("source_id", lit(True).alias("listed"))
    )
    sources = combined.groupBy("source_id").agg(
        count_if(~col("listed")).alias("deliveries"),
        bool_or("listed").alias("exact_match"),
    )
    return sources.withColumn("substring_match", is_allow_list_substring(allow_list))


def daily_statistics(routed: DataFrame) -> DataFrame:
    """Aggregate delivery counts, sizes and notification delays by UTC day, source and status."""
    return routed.groupBy(
        utc.to_date("event_time").alias("day"), _reported_source(), "status"
    ).agg(
        count("*").alias("deliveries"),
        count_if(keys.is_placeholder()).alias("placeholders"),
        count_if(col("size") == 0).alias("empty_files"),
        coalesce(F.sum("size"), lit(0)).alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        F.max(utc.millis_between("event_time", "first_received")).alias("max_delay_ms"),
    )


def rejection_alarms(
    routed: DataFrame,
    lookback_days: int = 7,
    spike_factor: int = 2,
    min_rejected: int = 3,
) -> DataFrame:
    """Return daily counts per source, setting ``alarm`` when the rejection rate spikes above its trailing baseline.

    The window runs over daily aggregates, so it holds one row per day regardless of a source's delivery volume.
    """
    daily_counts = routed.groupBy(
        _reported_source(), utc.to_date("event_time").alias("day")
    ).agg(count("*").alias("deliveries"), count("reason").alias("refused"))
    lookback_window = (
        Window.partitionBy("source_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            f"prior_{name}": coalesce(F.sum(name).over(lookback_window), lit(0))
            for name in ("deliveries", "refused")
        }
    )

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(18,0)")

    # Cross-multiply to compare the rates without rounding error.
    is_spike = to_decimal("refused") * to_decimal(
        "prior_deliveries"
    ) > spike_factor * to_decimal("prior_refused") * to_decimal("deliveries")
    return with_baseline.withColumn(
        "alarm",
        (col("refused") >= min_rejected) & (is_spike | (col("prior_deliveries") == 0)),
    )


def find_delivery_gaps(
    routed: DataFrame,
    allow_list: DataFrame,
    start: datetime,
    end: datetime,
    gap_threshold: timedelta = timedelta(days=1),
) -> DataFrame:
    """Find gaps over ``gap_threshold`` in each allowed source's accepted deliveries between ``start`` and ``end``.

    No such gap fits inside a time bucket of width ``gap_threshold``, so deliveries are pre-aggregated to the
    first and last event time of each bucket, and the window holds one row per bucket.
    """
    bounds = [utc.timestamp_literal(start), utc.timestamp_literal(end)]
    accepted = routed.filter(
        (col("status") == zones.PENDING_SELECTION) & col("event_time").between(*bounds)
    )
    event_times = accepted.select("source_id", "event_time").unionByName(
        allow_list.select("source_id", explode(array(*bounds)).alias("event_time"))
    )
    buckets = event_times.groupBy(
        "source_id", utc.epoch_period("event_time", gap_threshold).alias("stretch")
    ).agg(F.min("event_time").alias("first"), F.max("event_time").alias("gap_start"))
    gaps = buckets.withColumn(
        "gap_end",
        lead("first").over(Window.partitionBy("source_id").orderBy("stretch")),
    )
    return gaps.filter(
        col("gap_end") > utc.add_interval("gap_start", gap_threshold)
    ).select(
        "source_id",
        "gap_start",
        "gap_end",
        utc.seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        (col("gap_end") == utc.timestamp_literal(end)).alias("ongoing"),
    )


def plan_catch_up_moves(
    listing: DataFrame,
    notifications: DataFrame,
    allow_list: DataFrame,
    as_of: datetime,
    quiet_period: timedelta = DEFAULT_QUIET_PERIOD,
) -> DataFrame:
    """Plan a catch-up move for each file that is overdue for intake, and report the ``cause`` of its delay."""
    overdue_files = filter_settled_files(listing, as_of, quiet_period).filter(
        keys.is_in_landing_zone() & ~keys.is_placeholder()
    )
    latest_events = (
        messages.decode(notifications)
        .filter("in_landing_zone")
        .groupBy("object_key")
        .agg(F.max("event_time").alias("last_event_time"))
    )
    cause = first_matching_label(
        "not_processed",
        never_notified=col("last_event_time").isNull(),
        move_unfinished=tags.has(zones.STATUS_TAG),
    )
    moves = intake.route(
        overdue_files.join(latest_events, "object_key", "left"),
        allow_list,
        time="last_modified",
    )
    return moves.select(
        "object_key",
        "status",
        "dest_prefix",
        "dest_key",
        "last_event_time",
        cause.alias("cause"),
    )


def trace(routed: DataFrame, listing: DataFrame) -> DataFrame:
    """Locate each accepted delivery: moved to a key timestamped up to a minute later, unmoved, or lost.

    Candidate copies are collected into one array per file and delivery minute. Keys are unique and timestamps
    have second precision, so an array has at most 240 entries, and even a hot key joins one array per delivery.
    """
    name = keys.name()
    epoch_seconds = unix_seconds(keys.stamp_time(name))
    is_pending = (
        keys.zone().isin(zones.PENDING_SELECTION, zones.PENDING_VALIDATIONS)
        & ~keys.is_too_short()
    )
    timestamped_files = (
        listing.filter(is_pending)
        .withColumn("second", epoch_seconds)
        .dropna(subset="second")
    )

    def build_join_key(file_name: Column) -> Column:
        return concat_ws("/", keys.root(), keys.source_id(), file_name).alias("file")

    minute_bucket = floor(col("second") / TIMESTAMP_TOLERANCE_SECONDS)
    copy_struct = struct(
        (keys.zone() != zones.PENDING_VALIDATIONS).alias("behind"),
        "object_key",
        "second",
    )
    candidates = (
        timestamped_files.select(
            build_join_key(substr(name, lit(keys.STAMP_LENGTH + 1))),
            explode(array(minute_bucket - 1, minute_bucket)).alias("minute"),
            copy_struct.alias("copy"),
        )
        .groupBy("file", "minute")
        .agg(collect_list("copy").alias("nearby"))
    )
    accepted = (
        routed.filter(col("status") == zones.PENDING_SELECTION)
        .withColumn("second", unix_seconds("event_time"))
        .select(
            "object_key",
            "event_time",
            "second",
            build_join_key(name),
            minute_bucket.alias("minute"),
        )
    )
    copies = F.filter(
        "nearby",
        lambda candidate: (candidate["second"] - col("second")).between(
            0, TIMESTAMP_TOLERANCE_SECONDS
        ),
    )
    with_copies = lookup_join(accepted, candidates, ["file", "minute"]).select(
        "object_key",
        "event_time",
        coalesce(array_size(copies), lit(0)).cast("long").alias("copies"),
        array_min(copies)["object_key"].alias("copy_key"),
    )
    landing_files = listing.filter(keys.is_in_landing_zone()).select(
        "object_key", lit(True).alias("listed")
    )
    is_listed = col("listed")
    return lookup_join(with_copies, landing_files, ["object_key"]).select(
        "object_key",
        "event_time",
        "copies",
        coalesce("copy_key", when(is_listed, col("object_key"))).alias("current_key"),
        coalesce(
            keys.zone("copy_key"), when(is_listed, zones.DELIVERED), lit("Lost")
        ).alias("location"),
    )


def find_destination_collisions(
    routed: DataFrame, promotion_plan: DataFrame, listing: DataFrame
) -> DataFrame:
    """Find destination keys where an intake or promotion move would overwrite another file.

    Collisions are possible because timestamps only have second precision and promotion flattens subfolders.
    Files from unknown sources include a token in their key and cannot collide.
    """
    intake_moves = routed.filter(col("allowed") & col("to_move")).select(
        lit("intake").alias("stage"), "dest_key", "object_key"
    )
    promotion_moves = promotion_plan.filter(col("action") == "moved").select(
        lit("promotion").alias("stage"),
        col("final_key").alias("dest_key"),
        "object_key",
    )
    existing_keys = listing.select(
        col("object_key").alias("dest_key"), lit(True).alias("listed")
    )
    return (
        intake_moves.unionByName(promotion_moves)
        .groupBy("stage", "dest_key")
        .agg(count("*").alias("moves"), F.min("object_key").alias("first_key"))
        .join(existing_keys, "dest_key", "left")
        .select(
            "stage",
            "dest_key",
            "moves",
            col("listed").isNotNull().alias("already_listed"),
            "first_key",
        )
        .filter((col("moves") > 1) | col("already_listed"))
    )


def _reported_source() -> Column:
    return (
        when(col("allowed"), col("source_id"))
        .otherwise(zones.UNKNOWN_SOURCE)
        .alias("source_id")
    )
