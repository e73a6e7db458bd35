"""Reports on the quality of pending records and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeweir.feeds import (
    CARDS,
    EXPENSE_AMOUNT_FIELDS,
    EXPENSE_TIMESTAMP_FIELDS,
    EXPENSES,
)
from lakeweir.jobs import silver
from lakeweir.jobs.validation import FAILED_RULES, valid_records
from lakeweir.lake import Lake
from lakeweir.plans.period import RUN_ID
from lakeweir.reports import files, profiles, rejects, sketches
from lakeweir.sources.inputs import Inputs
from lakeweir.sources.json_lines import split_lines


def rule_failure_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily failure counts for each expense rule."""
    metrics = rejects.daily_failures(_load_raw_expenses(spark, data_dir), EXPENSES)
    return Lake.scratch(spark).operations("RuleFailures").replace(metrics)


def rejected_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the format patterns of timestamps and amounts that fail validation."""
    return rejects.invalid_value_patterns(
        _load_raw_expenses(spark, data_dir),
        EXPENSES,
        EXPENSE_TIMESTAMP_FIELDS + EXPENSE_AMOUNT_FIELDS,
    )


def source_fix_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a fix request for each expense with rejected records, and append open requests to the source's outbox."""
    lake = Lake.scratch(spark)
    requests = rejects.build_fix_requests(
        _load_raw_expenses(spark, data_dir), EXPENSES, "expenseid"
    )
    requests = lake.operations("FixRequests").replace(requests)
    lake.outbox(EXPENSES).append(
        requests.filter(col("status") == "open").drop("fixed_at", "status"), RUN_ID
    )
    return requests


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 rejected records per rule."""
    sample = rejects.sample_per_rule(_load_raw_expenses(spark, data_dir), EXPENSES)
    return sample.select(
        "rule", "sample_no", "file_key", "line_no", "expenseid", FAILED_RULES
    )


def profile_expense_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, empty, distinct and most frequent values per string field, split by valid and rejected records."""
    return profiles.profile_text_fields(_load_raw_expenses(spark, data_dir), EXPENSES)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when fields appear, disappear or change type in the pending JSON files."""
    return profiles.detect_schema_drift(
        split_lines(Inputs(spark, data_dir)["pending_files"]), EXPENSES.schema
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival lag and out-of-order counts for expense records."""
    return profiles.arrival_lag(
        silver.get_expense_versions(_load_raw_expenses(spark, data_dir))
    )


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the records loaded from each pending file against the object listing."""
    inputs = Inputs(spark, data_dir)
    records_by_feed = {
        EXPENSES: inputs["raw_expenses"],
        CARDS: inputs["raw_card_transactions"],
    }
    return files.audit_file_loads(records_by_feed, inputs["lake_objects"])


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share records and must be withdrawn or reloaded together."""
    return files.group_overlapping_files(_load_raw_expenses(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct expenses, cards and sellers per day, per month and overall from stored daily sketches."""
    fields = {"expenses": "expenseid", "cards": "cardprivatepan", "sellers": "seller"}
    table = Lake.scratch(spark).operations("DailySketches")
    table.append(
        sketches.daily_distinct_sketches(
            valid_records(_load_raw_expenses(spark, data_dir), EXPENSES), fields
        )
    )
    return sketches.estimate_distinct_counts(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles by currency and category."""
    return sketches.estimate_amount_quantiles(
        silver.get_expense_versions(_load_raw_expenses(spark, data_dir))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards, transaction IDs and sellers that each occur in at least 0.5% of the pending records."""
    return sketches.find_frequent_values(
        _load_raw_expenses(spark, data_dir),
        ["cardprivatepan", "cardtransactionid", "seller"],
    )


def _load_raw_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["raw_expenses"]
