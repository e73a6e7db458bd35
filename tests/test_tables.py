"""Tests for idempotent table writes, catalog registration and scratch directories."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lpad, raise_error, when
from pyspark.sql.types import StructType

from lakeweir import catalog, storage
from lakeweir.feeds import EXPENSES
from lakeweir.jobs.compaction import compact
from lakeweir.lake import Lake
from lakeweir.sinks import tables
from lakeweir.storage import StoragePath
from tests.support import SimulatedCrash, rows, crash_on_call, values


def make_failing_df(spark):
    df = spark.range(0, 100, 1, 4)
    return df.select(
        when(col("id") < 90, col("id")).otherwise(raise_error("lost")).alias("id")
    )


def inject_partial_rename_failure(monkeypatch, call_number: int) -> None:
    """Make the given call to `rename_files` crash after renaming at most three files."""
    rename_files = tables.rename_files
    call_counter = count(1)

    def rename_with_failure(files, *args):
        should_crash = next(call_counter) == call_number
        rename_files(files.orderBy("file").limit(3) if should_crash else files, *args)
        if should_crash:
            raise SimulatedCrash

    monkeypatch.setattr(tables, "rename_files", rename_with_failure)


def test_append_is_idempotent_and_writes_snappy_files_to_table_root(spark, lake):
    table = lake.valid(EXPENSES)
    for load_id in ("a", "a", "b"):
        table.append(spark.range(2), load_id)
    assert (
        values(spark.table(table.name), "id")
        == values(spark.read.parquet(table.location), "id")
        == [0, 0, 1, 1]
    )
    footers = [
        pq.read_metadata(path) for path in Path(table.location).glob("part-*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}


def test_failed_append_publishes_no_rows_and_can_be_retried(spark, lake):
    table = lake.valid(EXPENSES)
    table.append(spark.range(1), "first")
    with pytest.raises(Exception, match="lost"):
        table.append(make_failing_df(spark), "second")
    assert table.read().count() == 1
    table.append(spark.range(100), "second")
    assert table.read().count() == 101


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(tables, "rename_files", 1), (catalog, "add_partitions", 1)],
)
def test_retry_completes_interrupted_publish(
    spark, lake, monkeypatch, owner, step, call
):
    table = lake.operations("Numbers", partition_by="day")
    df = spark.range(20).withColumn("day", lpad(col("id") % 5, 2, "0"))
    table.append(df.limit(1), "first")
    crash_on_call(monkeypatch, owner, step, call)
    with pytest.raises(SimulatedCrash):
        table.append(df, "second")
    table.append(df, "second")
    assert rows(spark.table(table.name)) == [(0, "00"), *rows(df)]


def test_retry_completes_load_after_partial_rename(spark, lake, monkeypatch):
    table = lake.valid(EXPENSES)
    inject_partial_rename_failure(monkeypatch, 1)
    with pytest.raises(SimulatedCrash):
        table.append(spark.range(0, 8, 1, 8), "load")
    monkeypatch.setattr(StoragePath, "move_to", None)
    table.append(spark.range(0, 8, 1, 8), "load")
    assert values(spark.table(table.name), "id") == list(range(8))


def test_schema_evolution_adds_columns_without_rewriting_files(spark, lake):
    table = lake.valid(EXPENSES)
    table.append(spark.sql("SELECT 1 AS id, 'x' AS old"), "a")
    original_files = set(table.read().inputFiles())
    table.append(spark.sql("SELECT 'y' AS `new, odd`, 2 AS id"), "b")
    assert rows(spark.table(table.name)) == [(1, "x", None), (2, None, "y")]
    assert original_files < set(table.read().inputFiles())
    with pytest.raises(TypeError, match="id is int, not string"):
        table.append(spark.sql("SELECT 'three' AS id"), "c")
    assert table.read().count() == 2


def test_new_catalog_discovers_existing_tables(spark, lake):
    lake.valid(EXPENSES).append(spark.sql("SELECT 1 AS id"), "a")
    lake.valid(EXPENSES).append(spark.sql("SELECT 2 AS id, 'x' AS extra"), "b")
    lake.bronze_raw(EXPENSES).append(
        spark.sql("SELECT 3 AS id, '00010101' AS dlv_dt"), "a"
    )
    lake.gold("Report").replace(spark.range(1))

    reopened_lake = Lake(spark, lake.root, f"{lake.catalog_prefix}_later")
    actual = {
        table.name.partition(".")[2]: rows(table.read())
        for table in reopened_lake.tables()
    }
    assert actual == {
        "valid_expenseapp_v1": [(1, None), (2, "x")],
        "raw_expenseapp": [(3, "00010101")],
        "report": [(0,)],
    }


def test_replace_publishes_only_complete_snapshots(spark, lake):
    table = lake.gold("Report")
    table.replace(spark.range(2), "one")
    with pytest.raises(Exception, match="lost"):
        table.replace(make_failing_df(spark), "two")
    assert values(spark.table(table.name), "id") == [0, 1]

    table.replace(table.read().select((col("id") + 10).alias("id")), "two")
    assert values(table.replace(spark.range(50), "one"), "id") == [0, 1]
    assert values(spark.table(table.name), "id") == [10, 11]
    assert [Path(path).name for path in table.superseded()] == [
        "000000001-one",
        "000000002-two",
    ]


@pytest.mark.parametrize("call", [1, 2], ids=["before the switch", "after the switch"])
def test_compaction_preserves_table_name_and_rows_and_recovers_from_crash(
    spark, lake, monkeypatch, call
):
    table = lake.valid(EXPENSES)
    for load_id in range(3):
        table.append(spark.range(0, 10, 1, 4), str(load_id))
    inject_partial_rename_failure(monkeypatch, call)
    with pytest.raises(SimulatedCrash):
        compact(table, records_per_file=20)
    spark.catalog.refreshTable(table.name)
    assert spark.table(table.name).count() == 30

    compacted_files = compact(table, records_per_file=20).inputFiles()
    assert len(compacted_files) == 2
    assert compact(table, records_per_file=20).inputFiles() == compacted_files

    table.append(spark.range(0, 10), "2")
    table.append(spark.range(10, 11), "3")
    assert values(spark.table(table.name), "id") == sorted([*range(10)] * 3 + [10])
    assert values(spark.read.parquet(table.location), "id") == values(
        spark.table(table.name), "id"
    )


def test_compaction_skips_files_at_target_size(spark, lake):
    table = lake.valid(EXPENSES)
    table.append(spark.range(0, 20, 1, 1))
    full_files = set(table.read().inputFiles())
    table.append(spark.range(20, 26, 1, 3))
    table.append(spark.range(0))
    compacted_df = compact(table, records_per_file=20)
    assert (
        full_files < set(compacted_df.inputFiles())
        and len(compacted_df.inputFiles()) == 2
    )
    assert values(compacted_df, "id") == list(range(26))


def test_compaction_runs_per_partition_and_allows_later_appends(spark, lake):
    table = lake.operations("Numbers", partition_by="day")
    df = spark.range(6).withColumn("day", lpad(col("id") % 3, 2, "0"))
    for load_id in "abc":
        table.append(df, load_id)
    assert len(compact(table).inputFiles()) == 3
    table.append(df, "d")
    assert rows(spark.table(table.name)) == sorted(rows(df) * 4)


def test_schema_round_trips_through_catalog(spark, lake):
    schema = StructType.fromDDL(
        """a timestamp, b timestamp_ntz, c date, d decimal(18,2), e binary, f boolean, g double, h bigint,
        `odd, name` array<struct<`x y`: map<string, int>>>"""
    )
    name = lake.table_name("Gold", "typed")
    catalog.register_external_table(spark, name, f"{lake.root}/a b%20é", schema)
    assert catalog.describe_table(spark, name) == catalog.TableMetadata(
        schema, f"file:{lake.root}/a b%20é", True
    )
    assert catalog.describe_table(spark, f"{name}_absent") is None


def test_register_external_table_does_not_overwrite_managed_table(spark, lake):
    name = lake.table_name("Gold", "managed")
    spark.range(1).write.saveAsTable(name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_external_table(spark, name, lake.root, spark.range(1).schema)
    assert spark.table(name).count() == 1


def test_append_rejects_path_traversal_in_load_id(spark, lake):
    with pytest.raises(ValueError, match="load id"):
        lake.valid(EXPENSES).append(spark.range(1), "../../elsewhere")


def test_materialize_uses_checkpoint_dir_and_scratch_scope_deletes_only_its_own_files(
    spark,
):
    unscoped_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        scoped_file = storage.materialize(spark.range(3)).inputFiles()[0]
        assert StoragePath(spark, scoped_file).exists()
    checkpoint_dir = (
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert str(StoragePath(spark, scoped_file)).startswith(
        str(StoragePath(spark, checkpoint_dir))
    )
    assert not StoragePath(spark, scoped_file).exists()
    assert unscoped_df.count() == 3
