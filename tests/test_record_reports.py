"""Test record-level reports against hand-computed results. All records and card tokens are synthetic."""

import hashlib
import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from lakeweir.feeds import EXPENSES
from lakeweir.jobs import gold, reconciliation, recovery, silver
from lakeweir.lake import Lake
from lakeweir.models import amounts
from lakeweir.plans import quality
from lakeweir.reports import files, profiles, rejects, valid_table
from lakeweir.sources.inputs import SCHEMAS
from tests.support import (
    HUB_PREFIX,
    at,
    make_expense_line,
    make_expenses_df,
    listing,
    rows,
    values,
)

SPENT = at("2024-02-03 08:00")
TICK = timedelta(milliseconds=1)


def format_iso_timestamp(timestamp) -> str:
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def make_version_on_day(day: int, **overrides) -> dict:
    """Return the fields of an expense version updated and delivered at the start of the given day in February."""
    midnight = at(f"2024-02-{day:02d}")
    return {
        "lastupdatedat": format_iso_timestamp(midnight),
        "delivered_at": midnight,
    } | overrides


def make_current_expenses_df(spark, *overrides: dict):
    records = [
        {"expenseid": f"EX{index}"} | fields for index, fields in enumerate(overrides)
    ]
    return silver.get_current_expenses(
        silver.get_expense_versions(make_expenses_df(spark, *records))
    )


def make_card_transactions_df(spark, *transactions: tuple):
    """Build a DataFrame of current transactions for one card from ``(id, time, amount)`` tuples."""
    records = [
        (
            "cards.json",
            line_no,
            SPENT,
            transaction_id,
            "PAN-1",
            "SHOP",
            "SETTLED",
            "EUR",
            amount,
            format_iso_timestamp(time),
            format_iso_timestamp(SPENT),
        )
        for line_no, (transaction_id, time, amount) in enumerate(transactions)
    ]
    return silver.get_current_cards(
        spark.createDataFrame(records, SCHEMAS["raw_card_transactions"])
    )


def test_rolling_sum_excludes_transaction_exactly_168_hours_old(spark):
    week = timedelta(hours=168)
    transactions_df = make_card_transactions_df(
        spark,
        ("A", SPENT - week, "1"),
        ("B", SPENT - week + TICK, "2"),
        ("C", SPENT, "4"),
        ("D", SPENT, "-8"),
    )
    actual = rows(
        gold.build_card_statements(transactions_df),
        "transaction_id",
        "month_to_date",
        "last_7_days",
    )
    assert actual == [("A", 1, 1), ("B", 3, 3), ("C", 4, -2), ("D", -4, -2)]


def test_matching_includes_72_hour_boundary_and_breaks_ties_by_lowest_id(spark):
    match_window = timedelta(hours=72)
    expenses_df = make_current_expenses_df(
        spark,
        *[{"cardtransactionid": "", "total": total} for total in "12"],
        {"cardtransactionid": "TAKEN"},
    )
    transactions = [
        ("B", SPENT - match_window, "1"),
        ("A", SPENT + match_window, "1"),
        ("C", SPENT + match_window + TICK, "2"),
        ("TAKEN", SPENT, "2"),
    ]
    matches_df = reconciliation.propose_transaction_matches(
        expenses_df, make_card_transactions_df(spark, *transactions)
    )
    assert rows(matches_df) == [("EX0", 2, "A", 259_200_000), ("EX1", 0, None, None)]


def test_reconciled_totals_do_not_double_count_matches(spark):
    expenses_df = make_current_expenses_df(
        spark,
        *[
            {"cardtransactionid": transaction_id, "total": "10"}
            for transaction_id in ("SAME", "TIP", "ABSENT", "")
        ],
    )
    reconciled_df = reconciliation.reconcile_expenses(
        expenses_df,
        make_card_transactions_df(
            spark, ("SAME", SPENT, "10"), ("TIP", SPENT, "11"), ("FREE", SPENT, "5")
        ),
    )
    assert [link for _, link in rows(reconciled_df, "expense_id", "link")] == [
        "card_only",
        "matched",
        "mismatch",
        "card_missing",
        "expense_only",
    ]
    assert rows(gold.build_global_report(reconciled_df)) == [
        ("category", "EUR", "2024-02", None, 1, 5, 5, 0, 1),
        ("category", "EUR", "2024-02", "meals", 4, 40, 0, 1, 1),
        ("currency", "EUR", None, None, 5, 45, 5, 1, 1),
        ("month", "EUR", "2024-02", None, 5, 45, 5, 1, 1),
    ]


def test_recoverable_tax_is_rounded_per_expense(spark):
    half_cent_case = {"total": "1.01", "totalwithouttax": "1.00"}
    report_df = gold.recoverable_tax(
        make_current_expenses_df(spark, half_cent_case, half_cent_case)
    )
    assert rows(report_df, "expenses", "tax", "recoverable_tax") == [
        (2, Decimal("0.02"), Decimal("0.02"))
    ]


def test_delivery_exactly_at_period_close_restates_month(spark):
    late_arrival = {
        "lastupdatedat": format_iso_timestamp(at("2024-02-28")),
        "delivered_at": at("2024-03-01"),
    }
    reported = [
        make_version_on_day(4, expenseid="changed", total="1"),
        make_version_on_day(4, expenseid="removed", total="2"),
    ]
    late_changes = [
        {"expenseid": "changed", "total": "4"},
        {"expenseid": "removed", "eventtype": "DELETED"},
        {"total": "8"},
    ]
    versions_df = silver.get_expense_versions(
        make_expenses_df(
            spark, *reported, *[late_arrival | change for change in late_changes]
        )
    )
    assert rows(gold.compute_restatement(versions_df, at("2024-03-01"))) == [
        ("2024-02", "EUR", 3, 12, 1, 1, 1)
    ]


def test_scd2_history_ignores_untracked_changes_and_breaks_ties_by_last_line(spark):
    records_df = make_expenses_df(
        spark,
        make_version_on_day(1),
        make_version_on_day(2, seller="Renamed"),
        make_version_on_day(3, state="PAID"),
        make_version_on_day(3, state="REFUSED"),
    )
    assert rows(
        silver.build_expense_history(silver.get_expense_versions(records_df)),
        "version_no",
        "valid_to",
        "state",
    ) == [
        (1, at("2024-02-03"), "DRAFT"),
        (2, None, "REFUSED"),
    ]


def test_arrival_lag_of_exactly_one_day_is_not_late(spark):
    delivered_at = at("2024-02-05")
    lagged_records = [
        {
            "lastupdatedat": format_iso_timestamp(
                delivered_at - timedelta(seconds=lag)
            ),
            "delivered_at": delivered_at,
        }
        for lag in (-5, 86_400, 86_401)
    ]
    report_df = profiles.arrival_lag(
        silver.get_expense_versions(
            make_expenses_df(spark, make_version_on_day(4), *lagged_records)
        )
    ).filter("day = '2024-02-05'")
    assert rows(report_df.drop("day")) == [(3, 1, 1, 86_400, 86_401, 86_401)]


def test_failures_are_counted_by_rule_and_grouped_by_pattern(spark):
    records_df = make_expenses_df(
        spark,
        {},
        {"total": "7,1"},
        {"total": "12,50", "seller": None},
        {"total": None, "file_key": "b"},
    )
    failures_df = (
        rejects.daily_failures(records_df, EXPENSES).filter("failed > 0").drop("day")
    )
    assert rows(failures_df) == [("seller", 4, 1, 1, 0, 1), ("total", 4, 3, 1, 2, 2)]
    patterns_df = rejects.invalid_value_patterns(records_df, EXPENSES, ["total"])
    assert rows(patterns_df, "shape", "records", "example") == [("9,9", 2, "12,50")]

    profile_df = profiles.profile_text_fields(records_df, EXPENSES).filter(
        "field = 'total'"
    )
    assert rows(
        profile_df, "route", "nulls", "distinct_values", "max_length", "top_value"
    ) == [
        ("rejected", 1, 2, 5, "12,50"),
        ("valid", 0, 1, 5, "12.50"),
    ]


def test_sampling_selects_rejects_with_lowest_hashes(spark):
    sample_df = rejects.sample_per_rule(
        make_expenses_df(spark, *[{"total": None}] * 9), EXPENSES, size=2
    )
    lines_by_hash = sorted(
        range(1, 10),
        key=lambda line_no: hashlib.sha256(f"a.json:{line_no}".encode()).digest(),
    )
    assert rows(sample_df, "sample_no", "line_no") == list(
        enumerate(lines_by_hash[:2], 1)
    )


def test_only_unresolved_fix_requests_are_written_to_outbox(
    spark, lake, tmp_path, monkeypatch
):
    resolved = [make_version_on_day(1, total="x"), make_version_on_day(2)]
    unresolved = [
        make_version_on_day(1, time="x"),
        make_version_on_day(2, total="x"),
        make_version_on_day(2),
    ]
    records_df = make_expenses_df(
        spark, *resolved, *[version | {"expenseid": "EX2"} for version in unresolved]
    )
    records_df.write.parquet(f"{tmp_path}/raw_expenses.parquet")
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    assert values(quality.source_fix_requests(spark, str(tmp_path)), "fixed_at") == [
        None,
        at("2024-02-02"),
    ]

    outbox_files = Path(lake.outbox(EXPENSES).location).glob("part-*.json")
    assert [
        json.loads(line)
        for file in outbox_files
        for line in file.read_text().splitlines()
    ] == [
        {
            "expenseid": "EX2",
            "rejected_records": 2,
            "first_rejected_at": "2024-02-01T00:00:00.000000Z",
            "last_rejected_at": "2024-02-02T00:00:00.000000Z",
            "failed_rules": "time,total",
        }
    ]


def test_load_audit_classifies_every_pending_file(spark):
    def make_key(name: str) -> str:
        return f"{HUB_PREFIX}/PendingValidations/ExpenseApp/{name}"

    totals = [
        ("all_rejected", "x"),
        ("clean", "1"),
        ("file_missing", "1"),
        ("some_rejected", "1"),
        ("some_rejected", "x"),
    ]
    sizes = {
        "all_rejected": 1,
        "clean": 1,
        "empty_file": 0,
        "not_loaded": 1,
        "some_rejected": 1,
    }
    records_df = make_expenses_df(
        spark, *[{"file_key": make_key(name), "total": total} for name, total in totals]
    )
    audit_df = files.audit_file_loads(
        {EXPENSES: records_df},
        listing(
            spark,
            *[
                {"object_key": make_key(name), "size": size}
                for name, size in sizes.items()
            ],
        ),
    )
    assert rows(audit_df, "file_key", "finding") == [
        (make_key(name), name) for name in sorted([*sizes, "file_missing"])
    ]


def test_file_overlap_is_transitive_and_ignores_duplicates_within_file(spark):
    file_oids = [
        ("c", "1"),
        ("b", "1"),
        ("b", "1"),
        ("b", "2"),
        ("a", "2"),
        ("d", "3"),
        ("d", "3"),
    ]
    records_df = make_expenses_df(
        spark,
        *[{"file_key": file_key, "_id": {"oid": oid}} for file_key, oid in file_oids],
    )
    actual = rows(
        files.group_overlapping_files(records_df),
        "file_key",
        "group_key",
        "group_files",
        "shared_records",
    )
    assert actual == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 1, 0),
    ]


def test_schema_drift_distinguishes_undeclared_fields_from_type_mismatches(spark):
    lines = [
        ("a", SPENT, line)
        for line in (
            '{"total":"1","new":[]}',
            '{"total":1}',
            '{"total":null}',
            '{"cut":',
        )
    ]
    drift_df = profiles.detect_schema_drift(
        spark.createDataFrame(lines, ["object_key", "last_modified", "line"]),
        EXPENSES.schema,
    )
    assert rows(drift_df, "field", "json_type", "finding") == [
        ("new", "array", "undeclared"),
        ("total", "null", "ok"),
        ("total", "number", "wrong_type"),
        ("total", "string", "ok"),
    ]


def test_triage_classifies_rejected_files_and_counts_records(spark):
    contents = {
        "empty": " \n",
        "json_lines": f"{make_expense_line()}\r\n{{}}",
        "mixed": "{}\nx",
        "not_json": "a,b\n[1]",
    }
    rejected_df = spark.createDataFrame(
        [(name, "", text) for name, text in contents.items()],
        ["object_key", "reason", "content"],
    )
    assert rows(
        recovery.triage_files(rejected_df, EXPENSES),
        "content_kind",
        "lines",
        "json_lines",
        "valid_records",
    ) == [
        ("empty", 0, 0, 0),
        ("json_lines", 2, 2, 1),
        ("mixed", 2, 1, 0),
        ("not_json", 2, 0, 0),
    ]


def test_outlier_limits_use_standard_deviation_of_log_amounts(spark):
    limits_df = amounts.fit_limits(
        make_current_expenses_df(
            spark, *[{"total": total} for total in ("1", "-10", "100", "0")]
        ),
        1,
        min_rows=3,
    )
    assert rows(limits_df, "training_rows", "usual_low", "usual_high") == [
        pytest.approx((3, 1, 100))
    ]
    test_df = make_current_expenses_df(
        spark, {"total": "99"}, {"total": "-101"}, {"total": "101", "currency": "USD"}
    )
    assert rows(amounts.flag_outliers(test_df, limits_df), "expense_id", "unusual") == [
        ("EX0", False),
        ("EX1", True),
        ("EX2", False),
    ]


def test_leading_zeros_do_not_affect_sum_of_amounts(spark):
    records = [
        (zeros, total)
        for zeros in ("", "0000")
        for total in (f"{zeros}1234567890.01", "-1234567890")
    ]
    amounts_df = spark.createDataFrame(records, "zeros string, total string")
    sums_df = amounts_df.groupBy("zeros").agg(
        valid_table.sum_of_amounts(amounts_df.total).alias("sum")
    )
    assert values(sums_df, "sum") == [0.01, 0.01]
