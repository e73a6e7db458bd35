"""Helpers for building test inputs and comparing results."""

import json
import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from lakeweir.sources.inputs import SCHEMAS

HUB_PREFIX = "DataLakeV1/ArrivalHub"

# A synthetic expense that passes all validation rules; its card token is not a real card number.
VALID_EXPENSE = {
    "_id": {"oid": "oid-1"},
    "cardprivatepan": "PAN-1",
    "cardtransactionid": "TX1",
    "category": "meals",
    "createdat": "2024-02-03T08:15:00.123Z",
    "currency": "EUR",
    "eventtype": "CREATED",
    "expenseid": "EX1",
    "lastupdatedat": "2024-02-03T08:15:00.123Z",
    "seller": "Corner Bistro",
    "state": "DRAFT",
    "taxrecoverable": 0.5,
    "time": "2024-02-03T08:00:00.000Z",
    "total": "12.50",
    "totalwithouttax": "10.00",
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_expense_line(**overrides) -> str:
    return json.dumps(VALID_EXPENSE | overrides)


def make_expenses_df(spark, *overrides: dict) -> DataFrame:
    """Build a raw expenses DataFrame with one pending record per dict of overrides to ``VALID_EXPENSE``."""
    file_metadata = {"file_key": "a.json", "delivered_at": at("2024-02-04")}
    records = [
        file_metadata | {"line_no": line_no} | VALID_EXPENSE | override
        for line_no, override in enumerate(overrides, 1)
    ]
    return spark.createDataFrame(records, SCHEMAS["raw_expenses"])


def listing(spark, *objects: dict) -> DataFrame:
    defaults = {
        "last_modified": at("2024-02-04"),
        "size": 1,
        "storage_class": "STANDARD",
    }
    return spark.createDataFrame(
        [defaults | obj for obj in objects], SCHEMAS["lake_objects"]
    )


def notifications(spark, *events: tuple[str, datetime]) -> DataFrame:
    """Build a notifications DataFrame with one message per (encoded key, event time) pair."""
    messages = [
        (
            message_id,
            event_time,
            [("ObjectCreated:Put", event_time, (("bucket",), (key, 1, "etag")))],
        )
        for message_id, (key, event_time) in enumerate(events)
    ]
    return spark.createDataFrame(messages, SCHEMAS["object_notifications"])


def sources(spark, *names: str) -> DataFrame:
    return spark.createDataFrame(
        [(name,) for name in names], SCHEMAS["allowed_sources"]
    )


def write_files(root, files: dict[str, str]) -> None:
    for key, content in files.items():
        path = Path(root, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


def read_files(root) -> dict[str, str]:
    paths = [path for path in Path(root).rglob("*") if path.is_file()]
    return {
        path.relative_to(root).as_posix(): path.read_bytes().decode() for path in paths
    }


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def values(df: DataFrame, column) -> list:
    return [value for (value,) in rows(df, column)]


def evaluate_column_function(
    spark, function, inputs: list, data_type: str = "string"
) -> list:
    """Apply a column function to each input and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, value {data_type}")
    return [
        result for _, result in rows(df, "place", function(df["value"]).alias("result"))
    ]


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, _sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert (
        expected
    ), "the statement gives no rows, so the comparison would prove nothing"
    assert Counter(map(_normalize_row, rows(df))) == Counter(
        map(_normalize_row, expected)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_call(
    monkeypatch: pytest.MonkeyPatch, target, method_name: str, call_number: int = 1
) -> None:
    """Patch a method so its nth call raises :class:`SimulatedCrash` instead of running. Other calls run normally."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(method_name)
        if len(calls) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def _sort_rows(records) -> list[tuple]:
    def sort_key(value) -> tuple:
        return (
            value is not None,
            str(value) if isinstance(value, (list, dict)) or value is None else value,
        )

    utc_rows = [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in records
    ]
    return sorted(utc_rows, key=lambda row: [sort_key(value) for value in row])


def _normalize_row(row: tuple) -> tuple:
    """Round the row's floats to ten significant digits, since summation order differs between engines."""
    return tuple(
        ("nan" if math.isnan(v) else float(f"{v:.10g}")) if isinstance(v, float) else v
        for v in row
    )
