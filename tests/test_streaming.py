"""Test each stream with out-of-order batches of edge-case input and a simulated mid-batch crash."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from lakeweir.feeds import EXPENSE_FIELDS, EXPENSES
from lakeweir.jobs import intake as batch_intake
from lakeweir.jobs.validation import ValidationOutputs, valid_records
from lakeweir.sinks.tables import Table
from lakeweir.sources.inputs import SCHEMAS, Inputs
from lakeweir.streaming import card_matches, intake, redelivery, settling, validation
from tests.support import (
    VALID_EXPENSE,
    HUB_PREFIX,
    at,
    make_expenses_df,
    notifications,
    rows,
    crash_on_call,
    values,
)

START = at("2024-02-03 23:57")


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    def run_batches(start_query, *inputs, crash_on_write):
        """Append one batch per input, run a new query on the available data, and repeat."""
        folders = [str(tmp_path / f"inbox-{index}") for index in range(len(inputs))]
        crash_on_call(monkeypatch, Table, "append", crash_on_write)
        crash_count = 0
        for batches in zip(*inputs):
            for batch, folder in zip(batches, folders):
                batch.write.mode("append").parquet(folder)
            streams = [
                spark.readStream.schema(batch.schema).parquet(f)
                for batch, f in zip(batches, folders)
            ]
            try:
                start_query(*streams).awaitTermination()
            except StreamingQueryException:
                crash_count += 1
                start_query(*streams).awaitTermination()
        assert crash_count == 1

    return run_batches


def split_into_batches(df, column: str) -> list:
    return [df.filter(pmod(F.hash(column), lit(3)) == bucket) for bucket in range(3)]


def test_streaming_routing_matches_batch_job(spark, lake, feed, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    messages = inputs["object_notifications"]
    allowlist = inputs["allowed_sources"]
    feed(
        lambda stream: intake.start_routing(stream, allowlist, lake),
        split_into_batches(messages, "message_id"),
        crash_on_write=4,
    )

    expected = batch_intake.route_deliveries(messages, allowlist)
    columns = ["object_key", "event_time", "status", "dest_key", "to_move"]
    assert rows(intake.decisions_table(lake).read(), *columns) == rows(
        expected, *columns
    )
    assert rows(lake.operations("IntakeErrors").read()) == rows(
        batch_intake.build_error_rows(expected)
    )


def test_late_event_merges_bursts_across_midnight_and_unsettled_files_are_excluded(
    spark, lake, feed
):
    def make_batch(*events):
        return notifications(
            spark,
            *[
                (f"{HUB_PREFIX}/Delivered/A/{name}", at_offset(seconds))
                for name, seconds in events
            ],
        )

    def at_offset(seconds):
        return START + timedelta(seconds=seconds)

    batches = [
        make_batch(("joined", 0), ("joined", 200), ("apart", 0)),
        make_batch(("joined", 100), ("joined", 0), ("apart", 120)),
        make_batch(("joined", 100), ("joined", 150)),
        make_batch(("joined", 150)),
    ]
    feed(
        lambda stream: settling.start_settling(stream, lake), batches, crash_on_write=4
    )

    assert rows(settling.read_bursts(lake)) == [
        (
            f"{HUB_PREFIX}/Delivered/A/apart",
            at_offset(0),
            at_offset(0),
            1,
            at_offset(120),
        ),
        (
            f"{HUB_PREFIX}/Delivered/A/apart",
            at_offset(120),
            at_offset(120),
            1,
            at_offset(240),
        ),
        (
            f"{HUB_PREFIX}/Delivered/A/joined",
            at_offset(0),
            at_offset(200),
            4,
            at_offset(320),
        ),
    ]
    assert values(settling.read_settled_files(lake, at_offset(240)), "object_key") == [
        f"{HUB_PREFIX}/Delivered/A/apart"
    ]


def test_hourly_counts_include_late_records_and_match_outputs(spark, lake, feed):
    earlier = {"delivered_at": at("2024-02-03 08:59:59")}
    later = {"delivered_at": at("2024-03-03 09:00")}
    batches = [
        make_expenses_df(spark, later),
        make_expenses_df(spark, earlier, earlier | {"total": "x", "time": "x"}),
        make_expenses_df(
            spark, earlier | {"total": None, "time": None, "seller": None}, earlier
        ),
    ]
    feed(
        lambda stream: validation.start_validation(stream, EXPENSES, lake),
        batches,
        crash_on_write=5,
    )

    assert rows(validation.read_hourly_counts(lake, EXPENSES)) == [
        (at("2024-02-03 08:00"), 2, 2, 0.5, "time"),
        (at("2024-03-03 09:00"), 1, 0, 0.0, None),
    ]
    output_df = ValidationOutputs.of(lake, EXPENSES).read("line_no bigint")
    assert rows(output_df.groupBy("route").count()) == [("rejected", 2), ("valid", 3)]


def test_deduplication_emits_each_valid_record_once(spark, lake, feed):
    redelivery_metadata = {
        "_id": {"oid": "other"},
        "file_key": "again.json",
        "delivered_at": at("2031-01-01"),
    }
    invalid_date = {"lastupdatedat": "2024-99-99T00:00:00.000Z"}
    originals = [
        {"total": "5.0"},
        {"total": "5.00"},
        invalid_date,
        {"taxrecoverable": 0.0},
        {"seller": "", "state": "x"},
    ]
    batches = [
        make_expenses_df(spark, *originals[:3], originals[0]),
        make_expenses_df(spark, *originals, {"total": "invalid"}),
        make_expenses_df(
            spark,
            *[record | redelivery_metadata for record in originals],
            {"taxrecoverable": -0.0},
        ),
    ]
    feed(
        lambda stream: redelivery.start_deduplication(stream, EXPENSES, lake),
        batches,
        crash_on_write=2,
    )

    expected = valid_records(make_expenses_df(spark, *originals), EXPENSES)
    assert rows(redelivery.read_deduplicated_records(lake, EXPENSES)) == rows(
        expected, *EXPENSE_FIELDS
    )


def test_running_query_processes_batches_as_they_arrive(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")
    make_expenses_df(spark).write.parquet(input_dir)
    stream = spark.readStream.schema(SCHEMAS["raw_expenses"]).parquet(input_dir)
    query = redelivery.start_deduplication(
        stream, EXPENSES, lake, every=timedelta(milliseconds=200)
    )
    try:
        for totals in (["1"], ["1", "2"]):
            make_expenses_df(spark, *[{"total": total} for total in totals]).write.mode(
                "append"
            ).parquet(input_dir)
            query.processAllAvailable()
            assert (
                values(redelivery.read_deduplicated_records(lake, EXPENSES), "total")
                == totals
            )
    finally:
        query.stop()


def test_card_matching_joins_in_either_arrival_order_within_seven_days_inclusive(
    spark, lake, feed
):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)

    def make_expense_batch(*events):
        overrides = [
            {"expenseid": e, "cardtransactionid": t, "delivered_at": START + offset}
            for e, t, offset in events
        ]
        return make_expenses_df(spark, *overrides)

    def make_card_batch(*events):
        fields = (
            "PAN-1",
            "M",
            "SETTLED",
            "EUR",
            "1",
            VALID_EXPENSE["time"],
            VALID_EXPENSE["time"],
        )
        records = [
            ("cards.json", line_no, START + offset, txn_id, *fields)
            for line_no, (txn_id, offset) in enumerate(events)
        ]
        return spark.createDataFrame(records, SCHEMAS["raw_card_transactions"])

    no_offset = timedelta()
    expense_batches = [
        make_expense_batch(
            ("waits", "T1", no_offset),
            ("too early", "T2", no_offset),
            ("no id", "", no_offset),
        ),
        make_expense_batch(
            ("comes late", "T3", week), ("too late", "T3", week + microsecond)
        ),
        make_expense_batch(("second claim", "T1", week)),
    ]
    card_batches = [
        make_card_batch(("T3", no_offset), ("", no_offset)),
        make_card_batch(("T1", week), ("T2", week + microsecond)),
        make_card_batch(("T1", microsecond)),
    ]
    feed(
        lambda *streams: card_matches.start_matching(*streams, lake),
        expense_batches,
        card_batches,
        crash_on_write=4,
    )

    assert rows(card_matches.matches(lake)) == [
        ("comes late", "T3", START + week),
        ("second claim", "T1", START + week),
        ("waits", "T1", START + microsecond),
    ]
