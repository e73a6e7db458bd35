"""Refresh the Bronze, Silver and Gold layers with all delivered data."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import StructType

from lakeweir.feeds import CARDS, EXPENSES, Feed
from lakeweir.functions.columns import quoted
from lakeweir.jobs import bronze, gold, reconciliation, silver
from lakeweir.jobs.validation import ORIGIN, RELEASED_BY, with_origin
from lakeweir.lake import Lake
from lakeweir.object_store import ObjectStore
from lakeweir.session import run_concurrently
from lakeweir.sinks.tables import Table
from lakeweir.sources.file_listing import list_folder
from lakeweir.sources.inputs import RECORD_ORIGIN_SCHEMA
from lakeweir.sources.json_lines import read_listed_lines, to_records
from lakeweir.storage import materialize


def refresh_from_files(lake: Lake) -> list[Table]:
    """Ingest new pending files into Bronze, then refresh Silver and Gold from the valid tables."""
    expenses, cards = (
        materialize(_read_unarchived_records(lake, feed)) for feed in (EXPENSES, CARDS)
    )
    tables = refresh_bronze(expenses, cards, lake)
    valid_table = lake.valid(EXPENSES)
    if valid_table.exists() and RELEASED_BY in valid_table.read().columns:
        bronze.append_new_by_transaction_date(
            _select_declared_fields(
                valid_table.read().dropna(subset=RELEASED_BY), EXPENSES
            ),
            EXPENSES,
            lake,
        )
    return tables + refresh_silver_and_gold(
        _read_valid_records(lake, EXPENSES), _read_valid_records(lake, CARDS), lake
    )


def refresh_layers(
    expense_records: DataFrame, card_records: DataFrame, lake: Lake
) -> list[Table]:
    """Build all three layers from pending records and return their tables. Reruns create no duplicates."""
    inputs = (expense_records, card_records, lake)
    return refresh_bronze(*inputs) + refresh_silver_and_gold(*inputs)


def refresh_bronze(
    expense_records: DataFrame, card_records: DataFrame, lake: Lake
) -> list[Table]:
    """Append records that are not yet in Bronze, including rejects."""
    # Archive last, because archived files are skipped on later runs.
    bronze.append_new_by_transaction_date(expense_records, EXPENSES, lake)
    bronze.archive_raw(expense_records, EXPENSES, lake)
    bronze.archive_raw(card_records, CARDS, lake)
    return [
        lake.bronze_raw(EXPENSES),
        lake.bronze_raw(CARDS),
        *map(lake.bronze_dated, bronze.DATE_PARTITIONED_DATASETS),
    ]


def refresh_silver_and_gold(
    expense_records: DataFrame, card_records: DataFrame, lake: Lake
) -> list[Table]:
    """Incrementally update each source's Silver tables from changed files, then rebuild the downstream tables."""
    run_concurrently(
        lake.spark,
        lambda: _refresh_expenses(expense_records, lake),
        lambda: _refresh_cards(card_records, lake),
    )
    expenses, cards = (lake.silver(feed.source_id).read() for feed in (EXPENSES, CARDS))
    run_concurrently(
        lake.spark,
        lambda: gold.publish_global_report(
            reconciliation.publish_unified(expenses, cards, lake), lake
        ),
        lambda: gold.publish_recoverable_tax(expenses, lake),
    )
    silver_names = (
        "ExpenseVersions",
        "ExpenseHistory",
        EXPENSES.source_id,
        CARDS.source_id,
        "Unified",
    )
    return [
        *map(lake.silver, silver_names),
        silver.get_rejected_table(lake),
        *map(lake.gold, ("RecoverableTax", "GlobalReport")),
    ]


def count_table_records(tables: list[Table], lake: Lake) -> DataFrame:
    """Return each table's row count as ``records``, including empty tables, for reconciliation between layers."""
    counts = [
        lake.spark.table(table.name).agg(
            lit(table.name.removeprefix(f"{lake.catalog_prefix}_")).alias("table_name"),
            count("*").alias("records"),
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def _refresh_expenses(records: DataFrame, lake: Lake) -> None:
    with _track_changed_files(records, EXPENSES, lake) as changed_files:
        if changed_files is None:
            silver.publish_standardized_expenses(records, lake)
            silver.publish_expense_history(silver.read_expense_versions(lake), lake)
            silver.publish_expenses(silver.read_expense_versions(lake), lake)
        elif not changed_files.isEmpty():
            silver.update_expenses(records, changed_files, lake)


def _refresh_cards(records: DataFrame, lake: Lake) -> None:
    with _track_changed_files(records, CARDS, lake) as changed_files:
        if changed_files is None:
            silver.publish_cards(records, lake)
        elif not changed_files.isEmpty():
            silver.update_cards(records, changed_files, lake)


@contextmanager
def _track_changed_files(
    records: DataFrame, feed: Feed, lake: Lake
) -> Iterator[DataFrame | None]:
    """Yield the files whose record count differs from what Silver has ingested, or None on the initial load.

    The count deltas are appended to the intake log only if the block succeeds.
    """
    intake_log = lake.operations(f"SilverIntake{feed.source_id}")
    counts = records.select("file_key", lit(1).cast("long").alias("records"))
    if intake_log.exists():
        counts = counts.union(intake_log.read().select("file_key", -col("records")))
    count_deltas = materialize(
        counts.groupBy("file_key")
        .agg(F.sum("records").alias("records"))
        .filter("records != 0")
    )
    yield count_deltas if intake_log.exists() else None
    intake_log.append(count_deltas)


def _read_unarchived_records(lake: Lake, feed: Feed) -> DataFrame:
    """Read every line of the feed's unarchived pending files, keeping all fields."""
    store = ObjectStore.at(lake.spark, lake.root)
    archive = lake.bronze_raw(feed)
    files = list_folder(lake.spark, store, lake.pending_folder(feed))
    if archive.exists():
        files = files.join(
            archive.read().select(col("file_key").alias("object_key")).distinct(),
            "object_key",
            "left_anti",
        )
    lines = read_listed_lines(files, store).select(
        struct("object_key", "position").alias(ORIGIN), "line"
    )
    return with_origin(to_records(lines, feed.schema))


def _read_valid_records(lake: Lake, feed: Feed) -> DataFrame:
    """Read the feed's valid records, or return an empty DataFrame if it has not been validated yet."""
    if lake.valid(feed).exists():
        return _select_declared_fields(lake.valid(feed).read(), feed)
    return lake.spark.createDataFrame([], f"{RECORD_ORIGIN_SCHEMA}, {feed.fields}")


def _select_declared_fields(valid_records: DataFrame, feed: Feed) -> DataFrame:
    """Select only the origin columns and the feed's declared fields, excluding dropped fields."""
    fields = [quoted(name) for name in feed.schema.names if name not in feed.dropped]
    return with_origin(valid_records).select(
        *StructType.fromDDL(RECORD_ORIGIN_SCHEMA).names, *fields
    )
