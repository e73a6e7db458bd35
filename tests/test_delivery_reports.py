"""Tests for the delivery and listing reports, with hand-computed results and mostly boundary values."""

from datetime import date, timedelta

import pytest

from lakeweir.jobs import intake, promotion
from lakeweir.reports import deliveries, objects
from tests.support import HUB_PREFIX, at, listing, notifications, rows, sources

NOON = at("2024-02-10 12:00")
LANDED, WAITING, PROMOTED = (
    f"{HUB_PREFIX}/{zone}"
    for zone in ("Delivered", "PendingSelection", "PendingValidations")
)


@pytest.fixture
def allowed(spark):
    return sources(spark, "App", "Cards")


@pytest.fixture
def routed(spark, allowed):
    def route_events(*events):
        return intake.route_deliveries(
            notifications(
                spark, *[(f"{LANDED}/{key}", event_time) for key, event_time in events]
            ),
            allowed,
        )

    return route_events


def make_listing_df(spark, metadata_by_key: dict[str, dict]):
    return listing(
        spark,
        *[{"object_key": key} | metadata for key, metadata in metadata_by_key.items()],
    )


def make_status_tags(status: str) -> dict:
    return {"tags": [("ProcessStatus", status)]}


def test_partial_source_id_matches_only_as_substring(routed, allowed):
    matches_df = deliveries.match_sources(
        routed(("App/a.json", NOON), ("Card/a.json", NOON), ("X/a.json", NOON)), allowed
    )
    assert rows(matches_df) == [
        ("App", 1, True, True),
        ("Card", 1, False, True),
        ("Cards", 0, True, True),
        ("X", 1, False, False),
    ]


def test_daily_statistics_deduplicate_notifications_and_split_at_midnight(routed):
    midnight = at("2024-02-11")
    events = [
        ("App/a.json", NOON),
        ("App/a.json", NOON),
        ("App/PlaceHolder.json", NOON),
        ("X/a.json", midnight),
    ]
    assert rows(deliveries.daily_statistics(routed(*events))) == [
        (date(2024, 2, 10), "App", "PendingSelection", 2, 1, 0, 2, 1, 0),
        (date(2024, 2, 11), "Unknown", "Rejected", 1, 0, 0, 1, 1, 0),
    ]


def test_exactly_double_rejection_rate_does_not_trigger_alarm(routed):
    def make_daily_events(
        source: str, days_ago: int, num_rejected: int, num_accepted: int
    ) -> list:
        names = [f"{n}.csv" for n in range(num_rejected)] + [
            f"{n}.json" for n in range(num_accepted)
        ]
        return [(f"{source}/{name}", NOON - timedelta(days=days_ago)) for name in names]

    events = [
        *make_daily_events("App", 7, 1, 3),
        *make_daily_events("App", 0, 3, 3),
        *make_daily_events("Cards", 7, 1, 3),
        *make_daily_events("Cards", 0, 3, 2),
    ]
    report_df = deliveries.rejection_alarms(
        routed(*events, *make_daily_events("Cards", 8, 9, 0))
    ).filter("day = '2024-02-10'")
    assert rows(report_df.drop("day")) == [
        ("App", 6, 3, 4, 1, False),
        ("Cards", 5, 3, 4, 1, True),
    ]


def test_delivery_gaps_must_exceed_24_hours_and_ignore_rejected_files(routed, allowed):
    day = timedelta(days=1)
    end = NOON + 2 * day + timedelta(seconds=1)
    gaps_df = deliveries.find_delivery_gaps(
        routed(("App/a.json", NOON + day), ("Cards/a.csv", NOON + day)),
        allowed,
        NOON,
        end,
    )
    assert rows(gaps_df) == [
        ("App", NOON + day, end, 86_401, True),
        ("Cards", NOON, end, 172_801, True),
    ]


def test_trace_matches_timestamp_prefix_up_to_60_seconds_after_delivery(spark, routed):
    copies = [
        f"{WAITING}/App/20240210_120100_a.json",
        f"{WAITING}/App/20240210_120101_b.json",
        f"{LANDED}/App/c.json",
    ]
    copies += [
        f"{WAITING}/App/20240210_115959_c.json",
        *(f"{zone}/App/20240210_120000_d.json" for zone in (WAITING, PROMOTED)),
    ]
    traced_df = deliveries.trace(
        routed(*[(f"App/{name}.json", NOON) for name in "abcd"]),
        make_listing_df(spark, dict.fromkeys(copies, {})),
    )
    assert [row[1:] for row in rows(traced_df, "object_key", "copies", "location")] == [
        (1, "PendingSelection"),
        (0, "Lost"),
        (0, "Delivered"),
        (2, "PendingValidations"),
    ]


def test_catch_up_plan_reports_cause_for_each_unmoved_file(spark, allowed):
    recently_modified = {"last_modified": NOON - timedelta(seconds=299)}
    files = {
        "a.json": {},
        "b.json": make_status_tags("PendingSelection"),
        "c.csv": {},
        "d.json": recently_modified,
        "PlaceHolder.json": {},
    }
    notifications_df = notifications(
        spark, *[(f"{LANDED}/App/{name}", NOON) for name in ("a.json", "b.json")]
    )
    listing_df = make_listing_df(
        spark, {f"{LANDED}/App/{name}": metadata for name, metadata in files.items()}
    )
    assert rows(
        deliveries.plan_catch_up_moves(listing_df, notifications_df, allowed, NOON),
        "dest_key",
        "cause",
    ) == [
        (f"{WAITING}/App/20240204_000000_a.json", "not_processed"),
        (f"{WAITING}/App/20240204_000000_b.json", "move_unfinished"),
        (f"{HUB_PREFIX}/Rejected/App/20240204_000000_c.csv", "never_notified"),
    ]


def test_same_second_writes_and_flattened_folders_cause_destination_collisions(
    spark, routed, allowed
):
    routed_df = routed(
        *[
            ("App/a.json", NOON + timedelta(milliseconds=offset_ms))
            for offset_ms in (0, 999, 1000)
        ]
    )
    listing_df = make_listing_df(
        spark, {f"{WAITING}/App/b.json": {}, f"{WAITING}/old/App/b.json": {}}
    )
    collisions_df = deliveries.find_destination_collisions(
        routed_df, promotion.plan_promotion(listing_df, allowed, NOON), listing_df
    )
    assert rows(collisions_df, "dest_key", "moves") == [
        (f"{WAITING}/App/20240210_120000_a.json", 2),
        (f"{PROMOTED}/App/b.json", 2),
    ]


def test_key_parsing_requires_at_least_four_segments(spark):
    assert rows(
        objects.describe(
            make_listing_df(
                spark,
                {"a/b/c.JSON": {}, "a/b/c//PlaceHolder.json": make_status_tags("x")},
            )
        )
    ) == [
        ("a/b/c.JSON", True, None, None, None, None, False, False, None),
        (
            "a/b/c//PlaceHolder.json",
            False,
            "a/b",
            "c",
            "",
            "PlaceHolder.json",
            True,
            True,
            "x",
        ),
    ]


def test_backlog_age_threshold_is_exclusive(spark, allowed):
    ages = {
        "a.json": timedelta(days=1),
        "b.json": timedelta(days=30, seconds=1),
        "c.csv": timedelta(),
        "d.json": -timedelta(1),
    }
    listing_df = make_listing_df(
        spark,
        {
            f"{WAITING}/App/{name}": {"last_modified": NOON - age}
            for name, age in ages.items()
        },
    )
    actual = rows(
        objects.summarize_backlog(listing_df, allowed, NOON),
        "blocker",
        "files",
        "over_1_day",
        "over_30_days",
    )
    assert actual == [("bad_extension", 1, 0, 0), ("none", 2, 1, 1)]


def test_audit_classifies_mismatches_between_status_tag_and_zone(spark):
    files = {
        f"{LANDED}/App/ahead": make_status_tags("Rejected"),
        f"{WAITING}/App/copied": {"etag": "1"},
        f"{WAITING}/App/untagged": {},
        f"{PROMOTED}/App/copied": {"etag": "1"}
        | make_status_tags("PendingValidations"),
        f"{PROMOTED}/App/untagged": make_status_tags(""),
    }
    findings = [
        finding
        for _, finding in rows(
            objects.audit_status_tags(make_listing_df(spark, files)),
            "object_key",
            "finding",
        )
    ]
    assert findings == ["tag_ahead", "copied_not_deleted", "tag_missing", "tag_wrong"]


def test_duplicate_detection_treats_earliest_file_per_source_as_original(spark):
    original = {"etag": "1"}
    later_copy = {"etag": "1", "last_modified": NOON}
    files = {
        "App/a": later_copy,
        "App/b": original,
        "Cards/a": original,
        "App/empty": original | {"size": 0},
        "App/void": original | {"size": 0},
    }
    duplicates_df = objects.find_duplicate_files(
        make_listing_df(
            spark, {f"{LANDED}/{key}": metadata for key, metadata in files.items()}
        )
    )
    assert rows(duplicates_df) == [(f"{LANDED}/App/a", "App", 1, f"{LANDED}/App/b", 2)]


def test_empty_or_wrong_case_tags_are_reported_missing_and_charged_as_untagged(spark):
    required_tags = [("App", "a"), ("CC", "c"), ("Env", "e"), ("Org", "o")]
    listing_df = make_listing_df(
        spark,
        {
            "a": {"tags": required_tags, "size": 3},
            "b": {"tags": [("App", ""), ("cc", "c"), *required_tags[2:]]},
        },
    )
    assert rows(objects.find_missing_tags(listing_df)) == [("b", 1, "App,CC", "CC")]
    assert rows(objects.chargeback(listing_df), "cost_center", "app", "byte_share") == [
        ("c", "a", 0.75),
        ("untagged", "untagged", 0.25),
    ]


def test_folder_sizes_count_files_recursively_and_exclude_folder_markers(spark):
    listing_df = make_listing_df(
        spark,
        {"top": {}, "a/x": {"size": 2**20}, "a/b/y": {"size": 2**20 - 1}, "a/c/": {}},
    )
    assert rows(objects.folder_sizes(listing_df).drop("newest")) == [
        ("a/", 1, 2, 1, 1, 2**21 - 1),
        ("a/b/", 2, 1, 1, 1, 2**20 - 1),
        ("a/c/", 2, 0, 0, 0, 0),
    ]
