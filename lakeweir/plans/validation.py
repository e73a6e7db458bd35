"""Plans that validate pending records, and query and repair the validation outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeweir import catalog
from lakeweir.feeds import (
    CARD_FIELDS,
    CARDS,
    EXPENSE_AMOUNT_FIELDS,
    EXPENSE_FIELDS,
    EXPENSE_TIMESTAMP_FIELDS,
    EXPENSES,
    Feed,
)
from lakeweir.functions.columns import null_if_empty
from lakeweir.jobs import recovery, replay, trimming
from lakeweir.jobs.validation import (
    FAILED_RULES,
    ORIGIN,
    ORIGIN_FIELD,
    ValidationOutputs,
    validate_lines,
    validate_table,
)
from lakeweir.lake import ARRIVAL_HUB, Lake
from lakeweir.operators.fields import OTHER_FIELDS, drop_paths
from lakeweir.operators.json_shapes import count_leaves
from lakeweir.operators.routing import Router
from lakeweir.plans.period import LOADS, RUN_ID, monthly_load_number
from lakeweir.reports import valid_table
from lakeweir.sources.inputs import SCHEMAS, Inputs
from lakeweir.sources.json_lines import CORRUPT_LINE, split_lines

# The source system's internal IDs, and fields that identify a person or a device.
PRIVATE_PATHS = ("_id.oid", "_id", "receipt.scan.device", "audit.user")
_PENDING_INPUT = {EXPENSES: "raw_expenses", CARDS: "raw_card_transactions"}


def validate_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending expense records, and read back the valid and rejected outputs."""
    records = _run_validation(spark, data_dir, EXPENSES).read(SCHEMAS["raw_expenses"])
    return records.select("file_key", "line_no", "route", FAILED_RULES, *EXPENSE_FIELDS)


def validate_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending card records, and read back the valid and rejected outputs."""
    records = _run_validation(spark, data_dir, CARDS).read(
        SCHEMAS["raw_card_transactions"]
    )
    return records.select("file_key", "line_no", "route", FAILED_RULES, *CARD_FIELDS)


def scan_valid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published valid table by its catalog name, as a SQL user would."""
    return spark.table(_run_validation(spark, data_dir, EXPENSES).valid.name)


def scan_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rejected expense records and their failed rules from the JSON output folder."""
    return _run_validation(spark, data_dir, EXPENSES).read_rejects()


def sum_valid_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount and record count of the published valid table."""
    return valid_table.total_amount(
        spark, _run_validation(spark, data_dir, EXPENSES).valid.name
    )


def preview_valid_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten arbitrary records from the published valid table."""
    return valid_table.preview(
        spark, _run_validation(spark, data_dir, EXPENSES).valid.name
    ).drop("delivered_at")


def replay_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair decimal commas and missing milliseconds in rejected records, and release those that pass revalidation."""
    outputs = _run_validation(spark, data_dir, EXPENSES)
    replayed = replay.replay_rejects(
        outputs, EXPENSES, replay.EXPENSE_REPAIRS, f"replay-{RUN_ID}"
    )
    return replayed.select(
        "file_key",
        "line_no",
        "released",
        FAILED_RULES,
        *EXPENSE_TIMESTAMP_FIELDS,
        *EXPENSE_AMOUNT_FIELDS,
    )


def validate_recovered_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from rejected CSV, XML and JSON-array exports, validate them, and read back both outputs."""
    files = Inputs(spark, data_dir)["refused_files"].withColumn(
        "reason", lit("refused")
    )
    outputs = ValidationOutputs.of(Lake.scratch(spark), EXPENSES)
    validate_lines(
        recovery.as_json_lines(recovery.recover_records(files), EXPENSES),
        EXPENSES,
        outputs,
        RUN_ID,
    )
    records = outputs.read(f"{ORIGIN_FIELD}, {EXPENSES.fields}, {CORRUPT_LINE} string")
    record_no = col(f"{ORIGIN}.position").alias("record_no")
    return records.select(
        f"{ORIGIN}.object_key",
        record_no,
        "route",
        FAILED_RULES,
        *EXPENSE_FIELDS,
        CORRUPT_LINE,
    )


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per expense record and matching route."""
    routed = _build_expense_router().route(Inputs(spark, data_dir)["raw_expenses"])
    return routed.select("route", "file_key", "line_no", "expenseid", "total")


def select_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ``refunds`` route by name and return its records."""
    refunds = _build_expense_router().groups(Inputs(spark, data_dir)["raw_expenses"])[
        "refunds"
    ]
    return drop_paths(refunds, EXPENSES.dropped)


def drop_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pending JSON records without their private fields, and count the remaining leaf values."""
    lines = split_lines(Inputs(spark, data_dir)["pending_files"].select("content"))
    folder = Lake.scratch(spark).folder(ARRIVAL_HUB, "Trimmed", EXPENSES.source_id)
    return count_leaves(trimming.write_trimmed(lines, PRIVATE_PATHS, folder))


def publish_evolving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending files in monthly loads, and report which load added each column to the table."""
    files = Inputs(spark, data_dir)["pending_files"]
    outputs = ValidationOutputs.of(Lake.scratch(spark), EXPENSES)
    for load_number in LOADS:
        monthly_files = files.filter(
            monthly_load_number("last_modified") == load_number
        )
        validate_lines(split_lines(monthly_files), EXPENSES, outputs, str(load_number))
    records = spark.table(outputs.valid.name)
    load_number = col(f"{ORIGIN}.run_id").cast("int")
    history = valid_table.column_history(
        records, records.drop(ORIGIN, OTHER_FIELDS).columns, load_number
    )
    return history.withColumnRenamed("first_load", "added_in_wave")


def _build_expense_router() -> Router:
    return Router(
        {
            "good_records": EXPENSES.is_valid,
            "refunds": col("total").startswith("-"),
            "foreign_currency": col("currency") != "EUR",
            "no_card": null_if_empty("cardtransactionid").isNull(),
        }
    )


def _run_validation(
    spark: SparkSession, data_dir: str, feed: Feed
) -> ValidationOutputs:
    """Register the feed's pending records as an external table in a scratch lake, and run the validation job on it."""
    inputs = Inputs(spark, data_dir)
    input_name = _PENDING_INPUT[feed]
    lake = Lake.scratch(spark)
    pending_table = lake.pending_table_name(feed)
    catalog.register_external_table(
        spark, pending_table, inputs.location(input_name), inputs[input_name].schema
    )
    outputs = ValidationOutputs.of(lake, feed)
    validate_table(spark, pending_table, feed, outputs, RUN_ID)
    return outputs
