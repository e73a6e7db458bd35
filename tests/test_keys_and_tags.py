"""Tests for object keys, tags and notifications. The malformed keys and messages are synthetic test data."""

import random
from datetime import timedelta
from urllib.parse import unquote_plus
from uuid import RFC_4122, UUID

import pytest
from pyspark.sql.functions import array, lit

from lakeweir.functions import keys, tags, utc
from lakeweir.operators.listing import filter_settled_files
from lakeweir.sources import notifications as messages
from tests.support import at, evaluate_column_function, listing, rows, values

FIXED_TIME = at("2023-05-03 08:54:17.999")


@pytest.mark.parametrize(
    ("date", "time", "token", "separator", "expected"),
    [
        (False, False, None, "_", ""),
        (True, False, None, "_", "20230503_"),
        (False, True, None, "_", "085417_"),
        (False, False, "abcd-1234", "_", "abcd-1234_"),
        (True, True, "abcd-1234", "#", "20230503#085417#abcd-1234#"),
    ],
)
def test_filename_prefix_contains_selected_parts_in_order(
    spark, date, time, token, separator, expected
):
    def build_prefix(timestamp):
        return keys.build_filename_prefix(
            timestamp,
            date=date,
            time=time,
            token=token and lit(token),
            separator=separator,
        )

    assert evaluate_column_function(spark, build_prefix, [FIXED_TIME], "timestamp") == [
        expected
    ]


def test_parses_only_valid_timestamp_prefixes(spark):
    names = [
        "20240229_235959_a",
        "20230229_000000_a",
        "20240101_240000_a",
        "20240101_000000a",
        "a.json",
    ]
    assert evaluate_column_function(spark, keys.stamp_time, names) == [
        at("2024-02-29 23:59:59"),
        None,
        None,
        None,
        None,
    ]


def test_deterministic_uuid_is_valid_and_depends_only_on_key_and_time(spark):
    first_uuid, repeated_uuid, other_uuid = evaluate_column_function(
        spark,
        lambda key: keys.deterministic_uuid(key, utc.timestamp_literal(FIXED_TIME)),
        ["a", "a", "b"],
    )
    assert first_uuid == repeated_uuid != other_uuid
    assert (
        str(UUID(first_uuid)),
        UUID(first_uuid).variant,
        UUID(first_uuid).version,
    ) == (first_uuid, RFC_4122, 8)


def test_key_splits_into_root_zone_source_and_name(spark):
    object_keys = ["r/z/s/n", "a/b/z/s/n", "///", "é/z//", "/z/s/n\n"]
    extractors = (keys.root, keys.zone, keys.source_id, keys.name)
    actual = evaluate_column_function(
        spark, lambda key: array(*[extract(key) for extract in extractors]), object_keys
    )
    assert actual == [key.rsplit("/", 3) for key in object_keys]
    assert evaluate_column_function(
        spark, keys.is_too_short, ["", "z/s/n", "//", "///"]
    ) == [True, True, True, False]


def test_form_decode_matches_unquote_plus(spark):
    fragments = "a + % é 😀 4 f %25 %2b %C3 %a9 %C0 %E0 %E2 %82 %ED %A0 %9F %F0 %F4 %90 %80 %FF %00".split()
    rng = random.Random(7)
    encoded_keys = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(20_000)
    ]
    assert evaluate_column_function(spark, keys.form_decode, encoded_keys) == [
        unquote_plus(key) for key in encoded_keys
    ]


def test_utc_formatting_ignores_session_time_zone_and_dst(spark):
    timestamps = [
        at("2024-03-10 02:30:00.123999"),
        at("2024-11-03 04:00"),
        at("1969-12-31 23:59:59.999999"),
    ]
    assert evaluate_column_function(spark, utc.iso_millis, timestamps, "timestamp") == [
        "2024-03-10T02:30:00.123Z",
        "2024-11-03T04:00:00.000Z",
        "1969-12-31T23:59:59.999Z",
    ]


def test_decodes_all_records_in_message_body(spark):
    record_template = '{"eventTime":"2024-02-03T08:15:00.123Z","s3":{"bucket":{"name":"b"},"object":{"key":"%s"}}}'
    bodies = [
        '{"Records":['
        + record_template % "a+b"
        + ","
        + record_template % "c%2Bd"
        + "]}",
        "not a message",
    ]
    received_df = spark.createDataFrame(
        [(1, FIXED_TIME, body) for body in bodies],
        ["message_id", "received_at", "body"],
    )
    decoded_df = messages.decode(
        received_df.withColumn("records", messages.parse_body("body"))
    )
    event_time = at("2024-02-03 08:15:00.123")
    assert rows(decoded_df, "record_no", "uri", "event_time") == [
        (0, "s3://b/a b", event_time),
        (1, "s3://b/c+d", event_time),
    ]


TAG_LISTS = [
    [("a", "1"), ("b", "2"), ("b", "3")],
    [("B", "2")],
    [None, (None, "x"), ("b", None)],
    [],
    None,
]


def tags_to_tuples(tag_lists):
    return [[tag and tuple(tag.values()) for tag in tag_list] for tag_list in tag_lists]


def test_get_returns_first_exact_key_match(spark):
    assert evaluate_column_function(
        spark, lambda tags_col: tags.get("b", tags_col), TAG_LISTS, tags.TAGS_TYPE
    ) == ["2", *[None] * 4]
    assert evaluate_column_function(
        spark, lambda tags_col: tags.has("b", tags_col), TAG_LISTS, tags.TAGS_TYPE
    ) == [1, 0, 1, 0, 0]


def test_put_upserts_tag_and_preserves_other_tags(spark):
    assert tags_to_tuples(
        evaluate_column_function(
            spark,
            lambda tags_col: tags.put("b", "new", tags_col),
            TAG_LISTS,
            tags.TAGS_TYPE,
        )
    ) == [
        [("a", "1"), ("b", "new"), ("b", "new")],
        [("B", "2"), ("b", "new")],
        [None, (None, "x"), ("b", "new")],
        [("b", "new")],
        [("b", "new")],
    ]


@pytest.mark.parametrize(
    ("only_if", "expected"),
    [("2", ["new", *[None] * 4]), ("3", ["2", *[None] * 4]), ("", ["new"] * 5)],
)
def test_conditional_put_requires_matching_current_value(spark, only_if, expected):
    def get_value_after_put(tags_col):
        return tags.get("b", tags.put("b", "new", tags_col, only_if))

    assert (
        evaluate_column_function(spark, get_value_after_put, TAG_LISTS, tags.TAGS_TYPE)
        == expected
    )


def test_minimum_file_age_is_inclusive_to_the_microsecond_and_allows_zero(spark):
    modified_times = {
        "p/early": "08:57:59",
        "p/limit": "08:58:00",
        "p/late": "08:58:00.000001",
        "p/": "01:00",
        "q/x": "01:00",
    }
    listing_df = listing(
        spark,
        *[
            {"object_key": key, "last_modified": at(f"2024-01-01 {t}")}
            for key, t in modified_times.items()
        ],
    )
    now = at("2024-01-01 09:00")
    assert values(
        filter_settled_files(listing_df, now, timedelta(minutes=2), "p/"), "object_key"
    ) == ["p/early", "p/limit"]
    assert filter_settled_files(listing_df, now, timedelta(0), "p/").count() == 3
    assert values(filter_settled_files(listing_df, now), "object_key") == ["q/x"]
