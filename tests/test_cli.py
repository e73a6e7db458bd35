"""End-to-end tests of the CLI commands against a small lake of real files."""

import os
from pathlib import Path

import pytest

from lakeweir import cli
from lakeweir.feeds import EXPENSES
from lakeweir.functions import tags
from lakeweir.lake import Lake
from lakeweir.sinks.file_tags import read_current_tags, import_tags
from tests.support import (
    HUB_PREFIX,
    at,
    make_expense_line,
    listing,
    notifications,
    read_files,
    rows,
    write_files,
)


@pytest.fixture
def run(spark, lake, capsys):
    def run_command(
        *arguments: str, catalog_prefix: str = lake.catalog_prefix
    ) -> list[list[str]]:
        """Run a CLI command and return the sorted rows of its printed report, without the header."""
        cli.main(
            [*arguments, "--root", lake.root, "--catalog-prefix", catalog_prefix], spark
        )
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return sorted(
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        )

    return run_command


def test_delivered_file_reaches_gold_report(lake: Lake, run):
    key = f"{HUB_PREFIX}/Delivered/ExpenseApp/a.json"
    conflicting_fields = dict.fromkeys(
        ["file_key", "position", "failed_rules", "delivered_at"], "theirs"
    )
    lines = [
        make_expense_line(total="1"),
        make_expense_line(total="2", **conflicting_fields),
        make_expense_line(expenseid="EX2", total="0,5"),
    ]
    write_files(lake.root, {key: "\n".join(lines)})
    os.utime(Path(lake.root, key), (0, at("2024-02-04").timestamp()))

    assert run("arrivals", "--sources", "ExpenseApp,CardFeed") == [
        ["PendingValidations", "1"]
    ]
    assert run("validate") == [["rejected", "1"], ["valid", "2"]]
    assert ["_id.oid", "string"] in run("crawl")
    assert run("replay") == [["true", "1"]]
    assert [record_count for _, record_count in run("compact")] == ["3"]
    row_counts = dict(run("layers"))
    bronze_tables = [
        "raw_expenseapp",
        "raw_cardfeed",
        "validated_data",
        "rejected_data",
    ]
    assert [row_counts[f"bronze.{table}"] for table in bronze_tables] == [
        "3",
        "0",
        "3",
        "1",
    ]
    assert rows(lake.bronze_raw(EXPENSES).read(), "_id.oid") == [("oid-1",)] * 3
    assert [row[0] for row in run("as-of", "2024-02-04")] == ["EX1", "EX2"]

    new_prefix = f"{lake.catalog_prefix}_fresh"
    query = f"SELECT currency, transactions, total_amount FROM {new_prefix}_gold.global_report WHERE level = 'currency'"
    assert run("sql", query, catalog_prefix=new_prefix) == [["EUR", "2", "2.50"]]


def test_route_is_idempotent_and_move_zone_empties_source_zone(
    spark, lake, run, tmp_path
):
    keys = [f"{HUB_PREFIX}/Delivered/ExpenseApp/{name}" for name in ("a.json", "b.csv")]
    write_files(lake.root, dict.fromkeys(keys, "content"))
    for _ in range(2):
        notifications(spark, *[(key, at("2024-02-04")) for key in keys]).write.parquet(
            f"{tmp_path}/in", "append"
        )
        report = run(
            "route", "--notifications", f"{tmp_path}/in", "--sources", "ExpenseApp"
        )
        assert report == [["PendingSelection", "1"], ["Rejected", "1"]]

    assert run("move-zone", "--from-zone", "Rejected", "--to-zone", "Held") == [
        ["moved", "1"]
    ]
    assert set(read_files(f"{lake.root}/{HUB_PREFIX}")) == {
        "PendingSelection/ExpenseApp/20240204_000000_a.json",
        "Held/ExpenseApp/20240204_000000_b.csv",
    }


def test_routing_promotion_and_validation_run_as_separate_jobs(
    spark, lake, run, tmp_path
):
    key, placeholder_key = (
        f"{HUB_PREFIX}/Delivered/ExpenseApp/{name}"
        for name in ("a.json", "PlaceHolder.json")
    )
    write_files(lake.root, dict.fromkeys([key, placeholder_key], make_expense_line()))
    import_tags(
        listing(spark, {"object_key": key, "tags": [("Org", "Finance")]}),
        lake,
        "inventory",
    )
    for day in ("2024-02-04", "2024-02-03"):
        events = [
            (object_key, at(day))
            for object_key in (
                key,
                placeholder_key,
                f"{HUB_PREFIX}/Delivered/ExpenseApp/absent.json",
            )
        ]
        notifications(spark, *events).write.parquet(f"{tmp_path}/in", "append")
        run("route", "--notifications", f"{tmp_path}/in", "--sources", "ExpenseApp")
    assert not lake.operations("MoveFailures").exists()

    assert run("promote", "--sources", "ExpenseApp", "--run-time", "2100-01-01") == [
        ["moved", "1"]
    ]
    assert run("validate") == [["valid", "1"]]
    assert rows(
        read_current_tags(lake),
        "object_key",
        tags.get_status().alias("status"),
        tags.get("Org").alias("org"),
    ) == [
        (placeholder_key, "PendingSelection", None),
        (
            f"{HUB_PREFIX}/PendingValidations/ExpenseApp/20240204_000000_a.json",
            "PendingValidations",
            "Finance",
        ),
    ]


def test_intake_and_promotion_run_on_tables(run, awkward_dir):
    common_args = [
        "--listing",
        f"{awkward_dir}/lake_objects.parquet",
        "--sources",
        "ExpenseApp",
        "--run-time",
        "2024-04-01",
    ]
    report = run(
        "intake",
        "--notifications",
        f"{awkward_dir}/object_notifications.parquet",
        *common_args,
    )
    assert {status for status, *_ in report} == {
        "InvalidPath",
        "PendingSelection",
        "Rejected",
    }
    assert [action for action, _ in run("promote", "--delay", "0", *common_args)] == [
        "ignored",
        "moved",
        "tagged",
    ]


def test_plan_command_writes_full_report(spark, awkward_dir, tmp_path):
    cli.main(
        ["plan", "describe_objects", awkward_dir, "--output", str(tmp_path / "report")],
        spark,
    )
    listing_df = spark.read.parquet(f"{awkward_dir}/lake_objects.parquet")
    assert rows(spark.read.parquet(str(tmp_path / "report")), "object_key") == rows(
        listing_df, "object_key"
    )
