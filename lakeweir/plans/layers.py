"""Plans that build the Bronze, Silver and Gold layers from the pending records of both sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeweir import zones
from lakeweir.feeds import CARDS, EXPENSES
from lakeweir.functions import tags, utc
from lakeweir.jobs import bronze, gold, reconciliation, refresh, silver, withdrawal
from lakeweir.jobs.validation import valid_records
from lakeweir.lake import Lake
from lakeweir.plans.period import (
    FEBRUARY_CLOSE,
    LOADS,
    MID_QUARTER,
    RUN_ID,
    monthly_load_number,
)
from lakeweir.sources.inputs import Inputs
from lakeweir.storage import materialize


def bronze_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both sources by delivery day and return a summary of the archive."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    bronze.archive_raw(inputs["raw_expenses"], EXPENSES, lake)
    bronze.archive_raw(inputs["raw_card_transactions"], CARDS, lake)
    return bronze.summarize_archive(EXPENSES, lake).unionByName(
        bronze.summarize_archive(CARDS, lake)
    )


def bronze_by_transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition expenses by transaction date in two loads and report which dates the second load added to."""
    records = Inputs(spark, data_dir)["raw_expenses"]
    lake = Lake.scratch(spark)
    is_first_load = col("delivered_at") < utc.timestamp_literal(FEBRUARY_CLOSE)
    bronze.load_by_transaction_date(
        records.filter(is_first_load), EXPENSES, lake, "until-february"
    )
    bronze.load_by_transaction_date(
        records.filter(~is_first_load), EXPENSES, lake, "since-march"
    )
    return bronze.summarize_by_transaction_date(lake, "since-march")


def silver_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid expense records with typed columns and return them along with the quarantined ones."""
    return silver.publish_standardized_expenses(
        Inputs(spark, data_dir)["raw_expenses"], Lake.scratch(spark)
    )


def silver_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current state of each expense."""
    return silver.publish_expenses(
        _load_expense_versions(spark, data_dir), Lake.scratch(spark)
    )


def silver_expenses_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state of each expense incrementally by upserting the monthly loads in order."""
    records = Inputs(spark, data_dir)["raw_expenses"]
    table = Lake.scratch(spark).silver("ExpenseState")
    for load in LOADS:
        versions = silver.get_expense_versions(
            records.filter(monthly_load_number("delivered_at") == load)
        )
        silver.upsert_expense_versions(versions, table, load)
    return table.read().select(
        "expense_id",
        "deleted",
        "updated_at",
        "state",
        "currency",
        "total",
        "first_load",
        "last_load",
    )


def silver_expense_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each expense's history as validity periods."""
    return silver.publish_expense_history(
        _load_expense_versions(spark, data_dir), Lake.scratch(spark)
    )


def expenses_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expense's state as of noon on 15 February, read from the history table."""
    return silver.get_expenses_as_of(
        silver_expense_history(spark, data_dir), MID_QUARTER
    )


def withdraw_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all expenses, then withdraw the files that are missing from the listing or tagged as rejected."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    records = inputs["raw_expenses"]
    valid_table = lake.valid(EXPENSES)
    valid_table.append(valid_records(records, EXPENSES), RUN_ID)
    silver.publish_expenses(silver.get_expense_versions(valid_table.read()), lake)

    accepted_objects = inputs["lake_objects"].filter(
        ~tags.get_status().eqNullSafe(zones.REJECTED)
    )
    loaded_files = records.select("file_key").distinct()
    files_to_withdraw = loaded_files.join(
        accepted_objects, col("file_key") == col("object_key"), "left_anti"
    )
    report = withdrawal.withdraw_files(
        valid_table,
        lake.silver(EXPENSES.source_id),
        materialize(files_to_withdraw),
        RUN_ID,
    )
    return report.select(
        "expense_id",
        "change",
        "withdrawn_records",
        "remaining_records",
        "updated_at",
        "state",
        "currency",
        "total",
    )


def silver_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current state of each card transaction."""
    return silver.publish_cards(
        Inputs(spark, data_dir)["raw_card_transactions"], Lake.scratch(spark)
    )


def silver_unified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish expenses and card transactions as one reconciled table that shows their discrepancies."""
    return reconciliation.publish_unified(
        *_load_current_states(spark, data_dir), Lake.scratch(spark)
    )


def match_unlinked_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the most likely card transaction for each expense that is not linked to one."""
    inputs = Inputs(spark, data_dir)
    match_cols = ["card", "currency", "spent_at"]
    expenses = materialize(
        silver.get_current_expenses(
            _load_expense_versions(spark, data_dir),
            [*match_cols, "total", "transaction_id"],
        )
    )
    cards = silver.get_current_cards(
        inputs["raw_card_transactions"], [*match_cols, "amount"]
    )
    return reconciliation.propose_transaction_matches(expenses, cards)


def gold_global_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spending from both sources by currency, month and category, with subtotals."""
    return gold.publish_global_report(
        reconciliation.reconcile_expenses(*_load_current_states(spark, data_dir)),
        Lake.scratch(spark),
    )


def gold_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving deliveries changed the totals reported at February's close."""
    return gold.compute_restatement(
        _load_expense_versions(spark, data_dir), FEBRUARY_CLOSE
    )


def gold_recoverable_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tax paid and tax recoverable by month, currency and category."""
    columns = [
        "spent_at",
        "currency",
        "category",
        "total",
        "total_without_tax",
        "tax_share",
    ]
    expenses = silver.get_current_expenses(
        _load_expense_versions(spark, data_dir), columns
    )
    return gold.publish_recoverable_tax(expenses, Lake.scratch(spark))


def gold_card_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card transaction with its card's month-to-date and trailing seven-day spending."""
    records = Inputs(spark, data_dir)["raw_card_transactions"]
    return gold.build_card_statements(
        silver.get_current_cards(records, ["card", "currency", "spent_at", "amount"])
    )


def refresh_lake_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers in one run and return the record count of each published table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    tables = refresh.refresh_layers(
        inputs["raw_expenses"], inputs["raw_card_transactions"], lake
    )
    return refresh.count_table_records(tables, lake)


def _load_expense_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.get_expense_versions(Inputs(spark, data_dir)["raw_expenses"])


def _load_current_states(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return current expenses and card transactions, materialized for reuse in downstream joins."""
    inputs = Inputs(spark, data_dir)
    return (
        materialize(
            silver.get_current_expenses(
                _load_expense_versions(spark, data_dir), reconciliation.EXPENSE_COLUMNS
            )
        ),
        materialize(
            silver.get_current_cards(
                inputs["raw_card_transactions"], reconciliation.CARD_COLUMNS
            )
        ),
    )
