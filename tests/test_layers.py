"""Tests for the output and idempotency of the Bronze, Silver and Gold jobs."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, get_json_object, lit

from lakeweir import catalog
from lakeweir.feeds import EXPENSES
from lakeweir.jobs import bronze, refresh, silver, withdrawal
from lakeweir.jobs.validation import valid_records
from lakeweir.plans import sql
from lakeweir.sinks.tables import Table
from lakeweir.sources.inputs import Inputs
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    make_expenses_df,
    rows,
    crash_on_call,
    values,
)


def version(day: int, **overrides) -> dict:
    return {"lastupdatedat": f"2024-02-{day:02d}T00:00:00.000Z"} | overrides


def test_archive_raw_rerun_adds_only_missing_records(spark, lake):
    records_df = make_expenses_df(
        spark, {}, {"total": None}, {"delivered_at": at("2024-02-05 00:30")}
    )
    for batch_df in (
        records_df.filter("line_no = 1"),
        records_df,
        records_df.filter("line_no = 2"),
    ):
        bronze.archive_raw(batch_df, EXPENSES, lake)
    archived_df = spark.table(lake.bronze_raw(EXPENSES).name)
    assert rows(archived_df.drop("dlv_dt")) == rows(records_df)
    assert values(archived_df, "dlv_dt") == ["20240204", "20240204", "20240205"]


def test_late_arriving_load_updates_only_its_partitions_and_is_idempotent(spark, lake):
    initial_df = make_expenses_df(spark, {}, {"time": "2024-01-01T00:00:00.000Z"})
    late_df = make_expenses_df(
        spark, {}, {"time": "2024-02-30T00:00:00.000Z"}, {"time": "2024-02-03"}
    )
    bronze.load_by_transaction_date(initial_df, EXPENSES, lake, "first")
    for _ in range(2):
        bronze.load_by_transaction_date(late_df, EXPENSES, lake, "late")

    assert rows(bronze.summarize_by_transaction_date(lake, "late")) == [
        ("RejectedData", "20240203", 1, 1),
        ("ValidatedData", "20240101", 1, 0),
        ("ValidatedData", "20240203", 2, 1),
        ("ValidatedData", "unknown", 1, 1),
    ]
    files = lake.bronze_dated("ValidatedData").read().inputFiles()
    assert sum("/Bronze/ValidatedData/txn_dt=20240101/" in file for file in files) == 1


def test_upsert_ignores_stale_versions_and_recovers_from_crash(
    spark, lake, monkeypatch
):
    table = lake.silver("State")
    loads = [
        [
            version(2, expenseid="updated"),
            version(3, expenseid="deleted", eventtype="DELETED"),
        ],
        [
            version(4, expenseid="updated", total="99"),
            version(1, expenseid="deleted"),
            version(1, expenseid="new"),
        ],
    ]
    first_df, second_df = (
        silver.get_expense_versions(make_expenses_df(spark, *load)) for load in loads
    )
    silver.upsert_expense_versions(first_df, table, 1)
    crash_on_call(monkeypatch, catalog, "set_option", 2)
    with pytest.raises(SimulatedCrash):
        silver.upsert_expense_versions(second_df, table, 2)
    assert values(spark.table(table.name), "last_load") == [1, 1]

    for load_no in (2, 2, 3):
        merged_df = silver.upsert_expense_versions(second_df, table, load_no)
        assert rows(
            merged_df, "expense_id", "deleted", "total", "first_load", "last_load"
        ) == [
            ("deleted", True, Decimal("12.50"), 1, 1),
            ("new", False, Decimal("12.50"), 2, 2),
            ("updated", False, Decimal("99.00"), 1, 2),
        ]


def test_small_upsert_rewrites_only_affected_state_files(spark, lake, many_tasks):
    table = lake.silver("State")
    initial_df = make_expenses_df(
        spark, *[version(day, expenseid=f"EX{day}") for day in range(1, 17)]
    )
    files_before = set(
        silver.upsert_expense_versions(
            silver.get_expense_versions(initial_df), table, 1
        ).inputFiles()
    )
    merged_df = silver.upsert_expense_versions(
        silver.get_expense_versions(
            make_expenses_df(spark, version(20, expenseid="EX16"))
        ),
        table,
        2,
    )
    assert (
        len(files_before) > 2 and len(files_before - set(merged_df.inputFiles())) == 1
    )
    assert values(merged_df, "last_load") == [1] * 15 + [2]


def test_validity_interval_includes_start_and_excludes_end(spark):
    records_df = make_expenses_df(
        spark,
        version(2),
        version(4, eventtype="DELETED"),
        version(5, expenseid="later"),
    )
    history_df = silver.build_expense_history(silver.get_expense_versions(records_df))
    snapshot_df = silver.get_expenses_as_of(history_df, at("2024-02-04"))
    assert rows(snapshot_df, "expense_id", "version_no", "deleted") == [
        ("EX1", 2, True)
    ]


def test_file_withdrawal_rolls_back_versions_and_recovers_from_crash(
    spark, lake, monkeypatch
):
    good_records = [
        version(1, expenseid=name)
        for name in ("copied", "deleted", "updated", "untouched")
    ]
    bad_records = [
        good_records[0],
        good_records[1] | version(2, eventtype="DELETED"),
        good_records[2] | version(2, total="9"),
        {"expenseid": "new"},
    ]
    valid_table = lake.valid(EXPENSES)
    state_table = lake.silver(EXPENSES.source_id)
    valid_table.append(
        valid_records(
            make_expenses_df(
                spark,
                *good_records,
                *[record | {"file_key": "bad"} for record in bad_records],
            ),
            EXPENSES,
        )
    )
    silver.publish_expenses(silver.get_expense_versions(valid_table.read()), lake)

    job_args = (
        valid_table,
        state_table,
        spark.createDataFrame([("bad",), ("bad",)], "file_key string"),
        "run",
    )
    crash_on_call(monkeypatch, Table, "swap", 2)
    with pytest.raises(SimulatedCrash):
        withdrawal.withdraw_files(*job_args)
    for _ in range(2):
        report_df = withdrawal.withdraw_files(*job_args)
        assert rows(
            report_df, "expense_id", "change", "withdrawn_records", "remaining_records"
        ) == [
            ("copied", "kept", 1, 1),
            ("deleted", "restored", 1, 1),
            ("new", "removed", 1, 0),
            ("untouched", "kept", 0, 1),
            ("updated", "reverted", 1, 1),
        ]
    assert rows(spark.table(valid_table.name)) == rows(
        valid_records(make_expenses_df(spark, *good_records), EXPENSES)
    )
    assert rows(spark.table(state_table.name)) == rows(
        silver.get_current_expenses(
            silver.get_expense_versions(make_expenses_df(spark, *good_records))
        )
    )


def test_invalid_records_are_quarantined_once_with_raw_json(spark, lake):
    records_df = make_expenses_df(
        spark,
        {},
        {"expenseid": ""},
        {"time": "2024-02-30T00:00:00.000Z"},
        {"total": "9" * 17},
    )
    for _ in range(2):
        silver.publish_standardized_expenses(records_df, lake)
    raw_total = get_json_object("raw_record", "$.total").alias("total")
    assert rows(
        silver.get_rejected_table(lake).read(), "line_no", "reject_reason", raw_total
    ) == [
        (2, "no_id", "12.50"),
        (3, "bad_time", "12.50"),
        (4, "bad_amount", "9" * 17),
    ]
    assert values(silver.read_expense_versions(lake), "line_no") == [1]


def test_refresh_after_adding_and_removing_files_matches_full_rebuild(
    spark, lake, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    is_before_cutoff = col("delivered_at") < lit(at("2024-03-01"))
    expenses_df = inputs["raw_expenses"]
    card_transactions_df = inputs["raw_card_transactions"]
    erroneous_df = expenses_df.withColumns(
        {"file_key": lit("withdrawn later"), "total": lit("999")}
    )
    refresh.refresh_silver_and_gold(
        expenses_df.filter(is_before_cutoff).union(erroneous_df),
        card_transactions_df.filter(is_before_cutoff),
        lake,
    )
    refresh.refresh_layers(expenses_df, card_transactions_df, lake)
    for table, query_name in [
        (lake.silver("ExpenseHistory"), "silver_expense_history"),
        (lake.silver("Unified"), "silver_unified_transactions"),
        (lake.gold("RecoverableTax"), "gold_recoverable_tax"),
        (lake.gold("GlobalReport"), "gold_global_report"),
    ]:
        assert_matches_sql(
            spark.table(table.name), sql.load_statement(query_name), awkward_dir
        )
