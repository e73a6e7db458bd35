"""Tests for running intake and promotion on an object listing."""

import re
from datetime import timedelta

import pytest

from lakeweir.functions import tags
from lakeweir.jobs import intake, promotion
from lakeweir.sinks.tables import Table
from tests.support import (
    HUB_PREFIX,
    SimulatedCrash,
    at,
    listing,
    notifications,
    rows,
    sources,
    crash_on_call,
)

NOON = at("2024-02-03 12:00:00.900")
TIMESTAMP_PREFIX = "20240203_120000_"
LENIENT_POLICY = intake.IntakePolicy(match="substring", unknown_folder="")


@pytest.fixture
def allowed(spark):
    return sources(spark, "ExpenseApp", "CardFeed", "CardFeed")


def get_routing_decisions(spark, allowed, names, policy=intake.DEFAULT_POLICY) -> dict:
    files_df = spark.createDataFrame(
        [(f"{HUB_PREFIX}/Delivered/{name}", NOON) for name in names],
        ["object_key", "event_time"],
    )
    decisions = rows(
        intake.route(files_df, allowed, policy=policy),
        "object_key",
        "reason",
        "dest_key",
        "to_move",
    )
    return {
        key.removeprefix(f"{HUB_PREFIX}/Delivered/"): (
            reason,
            dest_key and re.sub("[0-9a-f-]{36}", "<uuid>", dest_key),
            should_move,
        )
        for key, reason, dest_key, should_move in decisions
    }


def test_files_are_routed_by_source_extension_and_depth(spark, allowed):
    expected = {
        "ExpenseApp/a.json": (
            None,
            f"{HUB_PREFIX}/PendingSelection/ExpenseApp/{TIMESTAMP_PREFIX}a.json",
            True,
        ),
        "ExpenseApp/a.JSON": (
            "bad_extension",
            f"{HUB_PREFIX}/Rejected/ExpenseApp/{TIMESTAMP_PREFIX}a.JSON",
            True,
        ),
        "Card/a.csv": (
            "unknown_source",
            f"{HUB_PREFIX}/Rejected/Unknown/{TIMESTAMP_PREFIX}<uuid>_a.csv",
            True,
        ),
        "CardFeed/PlaceHolder.json": (
            None,
            f"{HUB_PREFIX}/PendingSelection/CardFeed/{TIMESTAMP_PREFIX}PlaceHolder.json",
            False,
        ),
        "a.json": (
            "unknown_source",
            f"DataLakeV1/Rejected/Unknown/{TIMESTAMP_PREFIX}<uuid>_a.json",
            True,
        ),
        "x/ExpenseApp/a.json": ("invalid_path", None, False),
    }
    assert get_routing_decisions(spark, allowed, expected) == expected


def test_lenient_policy_accepts_substrings_of_source_allowlist(spark, allowed):
    expected = {
        "Card/a.json": (
            None,
            f"{HUB_PREFIX}/PendingSelection/Card/{TIMESTAMP_PREFIX}a.json",
            True,
        ),
        "d,E/a.json": (
            None,
            f"{HUB_PREFIX}/PendingSelection/d,E/{TIMESTAMP_PREFIX}a.json",
            True,
        ),
        "Other/a.json": (
            "unknown_source",
            f"{HUB_PREFIX}/Rejected//{TIMESTAMP_PREFIX}<uuid>_a.json",
            True,
        ),
    }
    assert get_routing_decisions(spark, allowed, expected, LENIENT_POLICY) == expected


def test_intake_tags_moves_and_reports_errors_idempotently(
    spark, lake, allowed, monkeypatch
):
    landing_prefix = f"{HUB_PREFIX}/Delivered/ExpenseApp"
    dest_key = f"{HUB_PREFIX}/PendingSelection/ExpenseApp/{TIMESTAMP_PREFIX}a b.json"
    listing_df = listing(
        spark,
        {
            "object_key": f"{landing_prefix}/a b.json",
            "etag": "moved",
            "tags": [("Env", "dev")],
        },
        {
            "object_key": f"{landing_prefix}/PlaceHolder.txt",
            "etag": "held",
            "tags": [("ProcessStatus", "old")],
        },
        {"object_key": f"{landing_prefix}/unannounced.json", "etag": "untouched"},
        {"object_key": dest_key, "etag": "replaced"},
    )
    notifications_df = notifications(
        spark,
        *[
            (f"{landing_prefix}/{name}", NOON)
            for name in ("a+b.json", "a%20b.json", "PlaceHolder.txt", "gone.json")
        ],
        (f"{landing_prefix}/a+b.json", NOON - timedelta(hours=1)),
    )
    crash_on_call(monkeypatch, Table, "replace", 2)
    with pytest.raises(SimulatedCrash):
        intake.run_intake(notifications_df, listing_df, allowed, lake, "run")
    first_run = intake.run_intake(notifications_df, listing_df, allowed, lake, "run")
    rerun = intake.run_intake(notifications_df, first_run.listing, allowed, lake, "run")

    assert rows(rerun.plan.groupBy("action").count()) == [
        ("gone", 2),
        ("moved", 1),
        ("tagged", 1),
    ]
    assert rows(
        lake.listing().read(),
        "etag",
        "object_key",
        tags.get_status().alias("s"),
        tags.get("Env").alias("e"),
    ) == [
        ("held", f"{landing_prefix}/PlaceHolder.txt", "Rejected", None),
        ("moved", dest_key, "PendingSelection", "dev"),
        ("untouched", f"{landing_prefix}/unannounced.json", None, None),
    ]
    errors_df = lake.operations("IntakeErrors").read()
    assert rows(errors_df, "object_key", "reason") == [
        (f"{landing_prefix}/PlaceHolder.txt", "bad_extension")
    ]


def test_promotion_flattens_folders_and_keeps_greatest_key_on_collision(
    spark, lake, allowed
):
    pending_prefix = f"{HUB_PREFIX}/PendingSelection"
    dest_key = f"{HUB_PREFIX}/PendingValidations/ExpenseApp/a.json"
    keys = {
        "lost": f"{pending_prefix}/ExpenseApp/a.json",
        "won": f"{pending_prefix}/old/ExpenseApp/a.json",
        "replaced": dest_key,
        "held": f"{pending_prefix}/ExpenseApp/PlaceHolder.json",
        "stray": f"{pending_prefix}/Other/a.json",
    }
    listing_df = listing(
        spark,
        *[
            {"object_key": key, "etag": etag, "last_modified": NOON}
            for etag, key in keys.items()
        ],
        {
            "object_key": f"{pending_prefix}/ExpenseApp/b.json",
            "etag": "young",
            "last_modified": NOON + timedelta(seconds=1),
        },
    )
    for _ in range(2):
        listing_df = promotion.run_promotion(
            listing_df, allowed, lake, NOON + timedelta(minutes=2)
        ).listing
        assert rows(
            listing_df, "etag", "object_key", tags.get_status().alias("status")
        ) == [
            ("held", keys["held"], "PendingValidations"),
            ("stray", keys["stray"], None),
            ("won", dest_key, "PendingValidations"),
            ("young", f"{pending_prefix}/ExpenseApp/b.json", None),
        ]
