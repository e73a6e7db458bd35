"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from lakeweir.plans import deliveries, layers, objects, quality, validation
from lakeweir.session import default_settings
from lakeweir.storage import materialize
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, awkward_dir):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda query: get_executed_plan(query(spark, awkward_dir))


def test_prefix_and_age_filters_are_pushed_down_to_listing_scan(plan_of):
    plan = plan_of(objects.list_settled_objects)
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(object_key.*LessThanOrEqual\(last_modified",
        plan,
    )
    assert "tags" not in plan


def test_sum_valid_total_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<total:string>" in plan_of(validation.sum_valid_total)


@pytest.mark.parametrize(
    "query", [validation.route_records, deliveries.decode_notifications]
)
def test_row_level_transforms_use_single_scan_without_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_reject_sampling_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit.*Partial", plan_of(quality.sample_rejects)
    )


@pytest.mark.parametrize(
    "query", [layers.match_unlinked_expenses, deliveries.trace_deliveries]
)
def test_time_range_joins_avoid_nested_loops(plan_of, query):
    assert not re.search("NestedLoop|Cartesian|Python", plan_of(query))


def test_allowlist_join_falls_back_to_shuffle_above_broadcast_threshold(spark, plan_of):
    assert "BroadcastHashJoin" in plan_of(objects.zone_backlog)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in plan_of(objects.zone_backlog)


def test_deduplication_reads_only_partitions_in_batch(spark, lake):
    table = lake.operations("Seen", partition_by="day")
    table.append(spark.sql("SELECT id, string(id) AS day FROM range(3)"))
    new_rows_df = table.unseen(spark.sql("SELECT id, '1' AS day FROM range(3)"), ["id"])
    assert [re.search("day=[0-9]", file)[0] for file in new_rows_df.inputFiles()] == [
        "day=1"
    ]


def test_deduplicating_small_batch_does_not_shuffle_existing_rows(spark, lake, plan_of):
    table = lake.operations("Seen")
    table.append(spark.range(100_000))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = plan_of(
            lambda *_: table.unseen(materialize(spark.range(99_999, 100_002)), ["id"])
        )
    between_join_and_scan = plan.partition("Seen")[0].rpartition("BroadcastHashJoin")[2]
    assert (
        "LeftSemi" in between_join_and_scan and "Exchange" not in between_join_and_scan
    )
