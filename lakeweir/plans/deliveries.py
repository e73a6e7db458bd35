"""Plans for delivery intake, promotion and monitoring."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeweir.feeds import EXPENSES
from lakeweir.jobs import intake, promotion, recovery
from lakeweir.lake import Lake
from lakeweir.models import forecast
from lakeweir.plans.period import RUN_ID, RUN_TIME, START
from lakeweir.reports import deliveries as reports
from lakeweir.sources import notifications as messages
from lakeweir.sources.inputs import Inputs
from lakeweir.storage import materialize

FORECAST_HORIZON = timedelta(days=14)


def decode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket, decoded key and address of every object in the notifications."""
    return messages.decode(Inputs(spark, data_dir)["object_notifications"]).drop(
        "received_at"
    )


def intake_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run intake and return each delivery's status, destination and the action taken."""
    inputs = Inputs(spark, data_dir)
    result = intake.run_intake(
        inputs["object_notifications"],
        inputs["lake_objects"],
        inputs["allowed_sources"],
        Lake.scratch(spark),
        RUN_ID,
    )
    return result.plan.drop("reason")


def route_deliveries_loosely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route deliveries with substring matching on the allow-list and an empty folder name for unknown sources."""
    inputs = Inputs(spark, data_dir)
    policy = intake.IntakePolicy(match="substring", unknown_folder="")
    routed = intake.route_deliveries(
        inputs["object_notifications"], inputs["allowed_sources"], policy
    )
    return routed.select(
        "object_key", "event_time", "source_id", "status", "dest_prefix", "to_move"
    )


def promote_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run promotion and return the action taken for each settled file."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    return promotion.run_promotion(
        inputs["lake_objects"], inputs["allowed_sources"], lake, RUN_TIME
    ).plan


def match_known_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery sources with the allow-list, reporting inactive sources and near matches."""
    inputs = Inputs(spark, data_dir)
    return reports.match_sources(
        messages.extract_deliveries(inputs["object_notifications"]),
        inputs["allowed_sources"],
    )


def delivery_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every rejected delivery with its reason and destination."""
    errors = intake.build_error_rows(
        _load_routed_deliveries(Inputs(spark, data_dir)), "messages"
    )
    return Lake.scratch(spark).operations("DeliveryErrors").replace(errors)


def delivery_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily counts, volumes and notification delays by source and status."""
    statistics = reports.daily_statistics(
        _load_routed_deliveries(Inputs(spark, data_dir))
    )
    return Lake.scratch(spark).operations("DeliveryStatistics").replace(statistics)


def rejection_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per source and day, flagging rejection rates over twice that of the previous week."""
    return reports.rejection_alarms(_load_routed_deliveries(Inputs(spark, data_dir)))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than a day in which an allowed source had no accepted deliveries."""
    inputs = Inputs(spark, data_dir)
    return reports.find_delivery_gaps(
        _load_routed_deliveries(inputs), inputs["allowed_sources"], START, RUN_TIME
    )


def sweep_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catch-up moves for files left in the landing zone."""
    inputs = Inputs(spark, data_dir)
    moves = reports.plan_catch_up_moves(
        inputs["lake_objects"],
        inputs["object_notifications"],
        inputs["allowed_sources"],
        RUN_TIME,
    )
    return (
        Lake.scratch(spark).operations("CatchUpMoves").replace(moves).drop("dest_key")
    )


def trace_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current location of each accepted delivery and identify missing ones."""
    inputs = Inputs(spark, data_dir)
    return reports.trace(_load_routed_deliveries(inputs), inputs["lake_objects"])


def destination_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations where intake or promotion would overwrite a file."""
    inputs = Inputs(spark, data_dir)
    promotions = promotion.plan_promotion(
        inputs["lake_objects"], inputs["allowed_sources"], RUN_TIME
    )
    return reports.find_destination_collisions(
        _load_routed_deliveries(inputs), promotions, inputs["lake_objects"]
    )


def triage_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recoverable expense records in each rejected file."""
    return recovery.triage_files(
        _load_rejected_files(Inputs(spark, data_dir)), EXPENSES
    )


def recover_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records of rejected CSV, XML and malformed JSON files, with each file's format and schema."""
    recovered = recovery.recover_records(_load_rejected_files(Inputs(spark, data_dir)))
    return Lake.scratch(spark).operations("RecoveredRecords").replace(recovered)


def forecast_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast file counts per source for the period's last 14 days, trained on earlier days."""
    inputs = Inputs(spark, data_dir)
    deliveries = messages.extract_deliveries(inputs["object_notifications"])
    last_day = RUN_TIME.date() - timedelta(days=1)
    daily_counts = materialize(
        forecast.daily_counts(
            deliveries, inputs["allowed_sources"], START.date(), last_day
        )
    )
    is_training = col("day") <= last_day - FORECAST_HORIZON
    return forecast.predict(
        daily_counts.filter(~is_training),
        forecast.fit(daily_counts.filter(is_training)),
    )


def _load_routed_deliveries(inputs: Inputs) -> DataFrame:
    return intake.route_deliveries(
        inputs["object_notifications"], inputs["allowed_sources"]
    )


def _load_rejected_files(inputs: Inputs) -> DataFrame:
    return recovery.refused_files(inputs["delivered_files"], inputs["allowed_sources"])
