"""Test applying tag and move requests to an object listing."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import inline

from lakeweir.jobs import relocation, tagging
from lakeweir.sources.inputs import SCHEMAS
from tests.support import at, listing, rows, values

START = at("2024-01-01")


def make_ordered_requests_df(spark, table_name: str, requests: list[tuple]):
    records = [
        (-n, START + timedelta(seconds=n), *request)
        for n, request in enumerate(requests)
    ]
    return spark.createDataFrame(records + records[:2], SCHEMAS[table_name])


def collect_tags(objects_df) -> list[tuple]:
    return rows(objects_df, "object_key", inline("tags"))


def test_upserts_preserve_other_tags_and_are_idempotent(spark, lake):
    objects_df = listing(
        spark,
        {"object_key": "a", "tags": [("k", "1"), ("other", "2")]},
        {"object_key": "b"},
    )
    writes = [("a", "k", "x", None), ("a", "k", "y", ""), ("a", "k", "z", "y")]
    writes += [("b", "k", "", None), ("unlisted", "k", "x", None)]
    requests_df = make_ordered_requests_df(spark, "tag_requests", writes)

    first_run = tagging.run_upserts(objects_df, requests_df, lake, "first")
    assert rows(first_run.report) == [
        ("a", "k", "y", "replaced"),
        ("a", "other", "2", "kept"),
        ("b", "k", "", "added"),
    ]
    second_run = tagging.run_upserts(first_run.listing, requests_df, lake, "second")
    assert rows(second_run.listing) == rows(first_run.listing)
    assert set(values(second_run.report, "change")) == {"kept"}


def test_conditional_writes_are_evaluated_sequentially(spark, lake):
    objects_df = listing(
        spark, {"object_key": "a", "tags": [("k", "1"), ("other", "2")]}
    )
    writes = [("a", "k", "2", "1"), ("a", "k", "x", "1"), ("a", "k", "3", "2")]
    writes += [("a", "new", "x", "1"), ("unlisted", "k", "x", None)]
    result = tagging.run_conditional_writes(
        objects_df, make_ordered_requests_df(spark, "tag_requests", writes), lake, "run"
    )
    assert [
        row[1:] for row in rows(result.report, "requested_at", "outcome", "value_after")
    ] == [
        ("applied", "2"),
        ("skipped", "2"),
        ("applied", "3"),
        ("skipped", None),
        ("no_object", None),
    ]
    assert collect_tags(result.listing) == [("a", "k", "3"), ("a", "other", "2")]


@pytest.mark.parametrize("short_history", [0, 40, 1000])
def test_long_and_short_histories_match_sequential_replay(
    spark, many_tasks, short_history
):
    rng = random.Random(5)
    field_choices = ["aaaabcx", "kkl", [*"123", ""], [*"123" * 5, None, ""]]
    writes = [tuple(map(rng.choice, field_choices)) for _ in range(300)]
    writes += [("counter", "k", str(n + 1), str(n)) for n in range(70)]
    state = {("a", "k"): "1", ("b", "k"): "", ("counter", "k"): "0"}
    tagged_objects = [
        {"object_key": key, "tags": [(tag, value)]}
        for (key, tag), value in state.items()
    ]
    objects_df = listing(spark, *tagged_objects, {"object_key": "c"})

    expected = []
    for key, tag, new_value, if_value in writes:
        should_apply = key != "x" and (
            not if_value or state.get((key, tag)) == if_value
        )
        if should_apply:
            state[key, tag] = new_value
        expected.append(
            (
                "no_object" if key == "x" else "applied" if should_apply else "skipped",
                state.get((key, tag)),
            )
        )

    outcomes_df = tagging.resolve_request_outcomes(
        objects_df,
        make_ordered_requests_df(spark, "tag_requests", writes),
        short_history,
    )
    assert [
        row[1:] for row in rows(outcomes_df, "requested_at", "outcome", "value_after")
    ] == expected


def test_relocation_handles_swaps_and_reports_overwritten_objects(spark, lake):
    objects_df = listing(
        spark,
        *[{"object_key": key, "etag": key, "tags": [("was", key)]} for key in "abcdef"]
    )
    moves = [
        ("a", "a"),
        ("a", "b"),
        ("b", "a"),
        ("a", "z"),
        ("d", "e"),
        ("c", "e"),
        ("unlisted", "f"),
    ]
    result = relocation.run_relocation(
        objects_df, make_ordered_requests_df(spark, "move_requests", moves), lake, "run"
    )
    assert rows(result.listing, "object_key", "previous_key") == [
        ("a", "b"),
        ("b", "a"),
        ("e", "c"),
        ("f", None),
    ]
    assert collect_tags(result.listing) == [
        ("a", "was", "b"),
        ("b", "was", "a"),
        ("e", "was", "c"),
        ("f", "was", "f"),
    ]
    assert rows(result.replaced, "etag", "object_key") == [("d", "e"), ("e", "e")]
