"""Tests for validation and replay. All records and corrupt lines are synthetic."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from lakeweir.feeds import EXPENSES, Feed
from lakeweir.jobs import replay, validation
from lakeweir.jobs.validation import ORIGIN_FIELD, validate_pending_folder
from lakeweir.operators import rules
from lakeweir.operators.fields import get_field_case_sensitive
from lakeweir.sinks.tables import Table
from lakeweir.sources.inputs import SCHEMAS
from lakeweir.sources.json_lines import register_json_table
from tests.support import (
    SimulatedCrash,
    at,
    get_executed_plan,
    make_expense_line,
    make_expenses_df,
    rows,
    crash_on_call,
    values,
    write_files,
)


@pytest.fixture
def outputs(lake):
    return validation.ValidationOutputs.of(lake, EXPENSES)


def read_rejected_records(outputs) -> list[dict]:
    files = Path(outputs.rejects.location).glob("part-*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_union_of_valid_and_rejected_outputs_equals_input(spark, outputs):
    edge_case = {
        "seller": 'a"\\\n\u2028😀',
        "delivered_at": at("2024-02-04 00:00:00.123456"),
    }
    records = make_expenses_df(
        spark,
        {},
        {},
        edge_case,
        edge_case | {"taxrecoverable": float("inf")},
        {"total": None, "state": ""},
    )
    records.createOrReplaceTempView("pending_expenses")
    validation.validate_table(spark, "pending_expenses", EXPENSES, outputs, "run")
    spark.catalog.dropTempView("pending_expenses")

    actual = outputs.read(SCHEMAS["raw_expenses"])
    assert rows(actual.drop("_id", "route", "failed_rules")) == rows(
        records.drop("_id")
    )
    assert rows(actual.filter("route = 'rejected'"), "line_no", "failed_rules") == [
        (4, "taxrecoverable"),
        (5, "total"),
    ]
    assert "_id" not in spark.table(outputs.valid.name).columns
    assert not any("_id" in record for record in read_rejected_records(outputs))


@pytest.mark.parametrize("write", [1, 2])
def test_run_commits_only_after_both_writes_and_retries_are_idempotent(
    spark, outputs, monkeypatch, write
):
    records = make_expenses_df(spark, {}, {"total": "x"})
    crash_on_call(monkeypatch, Table, "append", write)
    with pytest.raises(SimulatedCrash):
        validation.validate_records(records, EXPENSES, outputs, "run")
    assert not outputs.is_committed("run")

    for _ in range(2):
        validation.validate_records(records, EXPENSES, outputs, "run")
    assert outputs.is_committed("run")
    assert rows(outputs.read("line_no bigint")) == [
        (1, "", "valid"),
        (2, "total", "rejected"),
    ]


def test_validate_json_lines_parses_once_without_shuffle_or_python_udf(spark):
    lines = spark.range(2).select(
        concat(lit(make_expense_line()), repeat(lit("x"), col("id"))).alias("line")
    )
    plan = get_executed_plan(
        validation.validate_json_lines(lines, EXPENSES).filter("failed_rules = ''")
    )
    assert plan.count("json_object_keys") + plan.count("jsonObjectKeys") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_preserves_undeclared_fields_and_raw_text_of_corrupt_lines(
    spark, outputs, tmp_path
):
    lines = [
        make_expense_line(expenseid="1", costcenter="CC-1", receipt={"pages": 2}),
        make_expense_line(expenseid="2", CostCenter="CC-2", Total="other"),
        make_expense_line(expenseid="3", taxrecoverable="1", note="only in a reject"),
        '{"expenseid": "4", "tot',
    ]
    write_files(tmp_path / "in", {"sub/a.json": "\n".join(lines)})
    validation.validate_folder(spark, str(tmp_path / "in"), EXPENSES, outputs, "run")

    valid_df = spark.table(outputs.valid.name).withColumn(
        "exact", get_field_case_sensitive("costcenter")
    )
    assert rows(
        valid_df,
        "_origin.object_key",
        "total",
        "costcenter",
        "exact",
        "receipt",
        "_other_fields",
    ) == [
        ("sub/a.json", "12.50", "CC-1", "CC-1", '{"pages": 2}', None),
        (
            "sub/a.json",
            "12.50",
            "CC-2",
            None,
            None,
            [("CostCenter", "CC-2"), ("Total", "other")],
        ),
    ]
    type_mismatch, corrupt = read_rejected_records(outputs)
    assert (type_mismatch["failed_rules"], type_mismatch["note"]) == (
        "taxrecoverable",
        "only in a reject",
    )
    assert type_mismatch["_other_fields"]["taxrecoverable"] == "1"
    assert (corrupt["failed_rules"], corrupt["corrupt_line"], corrupt["expenseid"]) == (
        "corrupt",
        lines[3],
        None,
    )
    assert "oid-1" not in json.dumps(type_mismatch)


def test_new_feed_requires_only_schema_and_rules(spark, lake):
    toll_feed = Feed(
        "Toll Feed",
        "plate string, axles int, paid boolean, gate struct<name: string, operator: string>, `lane.no` array<int>",
        (rules.matches("plate", "[A-Z0-9-]+"), rules.between("axles", 2, 9)),
        dropped=("gate.operator",),
    )
    record = {
        "plate": "AB-1",
        "axles": 2,
        "paid": True,
        "gate": {"name": "North", "operator": "x"},
        "lane.no": [1],
    }
    lines = [json.dumps(record), json.dumps(record | {"plate": "ab", "axles": 2.5})]
    write_files(lake.pending_folder(toll_feed), {"a.json": "\n".join(lines)})
    outputs = validation.ValidationOutputs.of(lake, toll_feed)
    validation.validate_folder(
        spark, lake.pending_folder(toll_feed), toll_feed, outputs, "run"
    )

    valid_df = spark.table(f"{lake.catalog_prefix}_arrival_hub.valid_toll_feed_v1")
    assert rows(valid_df, "plate", "axles", "paid", "gate", "`lane.no`") == [
        ("AB-1", 2, True, {"name": "North"}, [1])
    ]
    assert rows(outputs.read_rejects(), "failed_rules", "_other_fields.axles") == [
        ("axles,plate", "2.5")
    ]


def test_every_undeclared_field_becomes_a_column_regardless_of_name(
    spark, lake, outputs
):
    colliding_names = [
        "object_key",
        "position",
        "run_id",
        "failed_rules",
        "corrupt_line",
        "file_key",
        "line",
        "members",
    ]
    fields = {
        name: name
        for name in [*colliding_names, *(f"field_{index}" for index in range(1001))]
    }
    write_files(lake.pending_folder(EXPENSES), {"a.json": make_expense_line(**fields)})
    validate_pending_folder(lake, EXPENSES, "run")
    assert fields.items() < spark.table(outputs.valid.name).first().asDict().items()


def test_json_table_validation_is_strict_and_processes_each_file_once(
    spark, lake, outputs
):
    lines = [
        f"{make_expense_line()} junk",
        make_expense_line(taxrecoverable=True),
        '{"cut off',
    ]
    folder = lake.pending_folder(EXPENSES)
    table_name = lake.pending_table_name(EXPENSES)
    write_files(folder, dict(zip(["_b.json", ".c.json", "_sub/d.json"], lines)))
    register_json_table(spark, table_name, folder, EXPENSES.schema)
    validation.validate_table(spark, table_name, EXPENSES, outputs, "by-name")
    validation.validate_table(spark, table_name, EXPENSES, outputs, "again")
    validate_pending_folder(lake, EXPENSES, "by-folder")
    records = outputs.read(f"{ORIGIN_FIELD}, corrupt_line string")
    assert rows(records, "_origin.object_key", "route", "corrupt_line") == [
        (".c.json", "valid", None),
        ("_b.json", "rejected", lines[0]),
        ("_sub/d.json", "rejected", lines[2]),
    ]


def test_backlog_is_split_into_loads_and_next_run_resumes_after_crash(
    spark, outputs, tmp_path, monkeypatch
):
    folder = str(tmp_path / "in")
    line = make_expense_line()
    write_files(folder, {f"{index}.json": line for index in range(6)})
    crash_on_call(monkeypatch, validation, "validate_lines", 2)
    with pytest.raises(SimulatedCrash):
        validation.validate_folder(
            spark, folder, EXPENSES, outputs, "first", bytes_per_load=3 * len(line)
        )
    write_files(folder, {"new.json": line})
    validation.validate_folder(spark, folder, EXPENSES, outputs, "second")
    assert rows(
        validation.summarize_validated_files(outputs), "run_id", "valid_records"
    ) == [("first", 1)] * 6 + [("second", 1)]


def test_incremental_runs_process_only_new_files_and_recover_from_crash(
    lake, outputs, monkeypatch
):
    folder = lake.pending_folder(EXPENSES)
    content = f"{make_expense_line()}\nstray\n"
    validate_pending_folder(lake, EXPENSES, "0")
    assert outputs.read(ORIGIN_FIELD).isEmpty()

    write_files(folder, {"a.json": content})
    validate_pending_folder(lake, EXPENSES, "1")
    write_files(folder, {"old/same content.json": content})
    os.utime(Path(folder, "old/same content.json"), (1e9, 1e9))
    crash_on_call(monkeypatch, Table, "append", 2)
    with pytest.raises(SimulatedCrash):
        validate_pending_folder(lake, EXPENSES, "2")
    validate_pending_folder(lake, EXPENSES, "2")
    validate_pending_folder(lake, EXPENSES, "3")

    actual = rows(outputs.read(ORIGIN_FIELD), "_origin.run_id", "route")
    assert actual == [
        ("1", "rejected"),
        ("1", "valid"),
        ("2", "rejected"),
        ("2", "valid"),
    ]


def test_replay_releases_repaired_records_once(spark, outputs):
    records = make_expenses_df(
        spark,
        {},
        {"total": "-12,5", "time": "2024-02-03T08:00:00Z"},
        {"total": "1,500"},
        {"total": "1,5", "seller": None},
        {"total": "1,5\n"},
    )
    validation.validate_records(records, EXPENSES, outputs, "run")
    replayed_df = replay.replay_rejects(
        outputs, EXPENSES, replay.EXPENSE_REPAIRS, "first"
    )
    assert rows(replayed_df, "line_no", "released", "failed_rules", "total") == [
        (2, True, "", "-12.5"),
        (3, False, "total", "1,500"),
        (4, False, "seller", "1.5"),
        (5, False, "total", "1,5\n"),
    ]
    for run_id in ("first", "second"):
        replay.replay_rejects(outputs, EXPENSES, replay.EXPENSE_REPAIRS, run_id)
    assert rows(outputs.valid.read(), "line_no", "_released_by") == [
        (1, None),
        (2, "first"),
    ]
    assert values(replay.read_quarantined_records(outputs), "line_no") == [3, 4, 5]
    assert rows(outputs.read("line_no bigint"), "line_no", "route") == list(
        enumerate(["valid"] * 2 + ["rejected"] * 3, 1)
    )


def test_replay_preserves_undeclared_fields_from_source_files(lake, outputs):
    lines = [
        make_expense_line(total="1,5", note="kept"),
        make_expense_line(total="1,5"),
        "stray",
    ]
    write_files(lake.pending_folder(EXPENSES), {"a.json": "\n".join(lines)})
    validate_pending_folder(lake, EXPENSES, "run")
    for run_id in ("first", "second"):
        replay.replay_rejects(outputs, EXPENSES, replay.EXPENSE_REPAIRS, run_id)
    assert rows(outputs.valid.read(), "total", "note") == [
        ("1.5", None),
        ("1.5", "kept"),
    ]
    assert values(replay.read_quarantined_records(outputs), "corrupt_line") == ["stray"]
    assert rows(
        validation.summarize_validated_files(outputs),
        "valid_records",
        "rejected_records",
    ) == [(2, 1)]
