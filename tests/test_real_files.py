"""Test file listing, file moves and ingestion from the landing zone to the valid table, using files on disk."""

import hashlib
import os
from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pytest
from pyarrow import fs

from lakeweir.feeds import EXPENSES
from lakeweir.functions import tags
from lakeweir.jobs import arrivals, promotion, relocation
from lakeweir.jobs.validation import ValidationOutputs
from lakeweir.lake import OPERATIONS
from lakeweir.object_store import ObjectStore
from lakeweir.sinks.file_moves import REPLACED_FILES, FileMover, _move_with_retries
from lakeweir.sinks.file_tags import read_current_tags
from lakeweir.sinks.tables import Table
from lakeweir.sources.file_listing import (
    _walk,
    list_files,
    list_settled_files,
    with_sha256,
)
from tests.support import (
    HUB_PREFIX,
    SimulatedCrash,
    at,
    make_expense_line,
    read_files,
    rows,
    sources,
    crash_on_call,
    write_files,
)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "files with spaces é"


@pytest.fixture
def mover(spark, root):
    return FileMover(ObjectStore.at(spark, str(root)), pause_seconds=0)


def read_replaced_files(lake) -> list[str]:
    return sorted(read_files(lake.folder(OPERATIONS, REPLACED_FILES)).values())


@pytest.mark.parametrize("entries_per_task", [1, 50_000])
def test_listing_is_complete_regardless_of_task_size(
    spark, root, mover, entries_per_task
):
    files = {
        "top": "1",
        "a/_hidden": "",
        "a/.dot": "é",
        "a/b/c/d+%20:.gz": "4",
        "a/e/f": "5",
    }
    write_files(root, files | {"skipped/x": ""})
    listing_df = with_sha256(
        list_files(spark, mover.store, ["to", "a/", "a/b/"], entries_per_task),
        mover.store,
    )
    expected = [
        (key, len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        for key, text in files.items()
    ]
    assert rows(listing_df, "object_key", "size", "sha256") == sorted(expected)


def test_listing_skips_directories_outside_prefix(root, mover):
    write_files(root, {"zone/a1/x": "", "zone/b/x": "", "other/x": ""})
    store = Mock(wraps=mover.store)
    assert [key for key, *_ in _walk(store, ["zone/"], ("zone/a",), 10_000)] == [
        "zone/a1/x"
    ]
    assert [call.args for call in store.entries.call_args_list] == [
        ("zone/",),
        ("zone/a1/",),
    ]


def test_promotion_respects_minimum_file_age_and_resumes_after_crash(
    spark, root, mover, lake, monkeypatch
):
    pending_prefix = f"{promotion.PENDING_SELECTION_PREFIX}ExpenseApp"
    now = at("2024-02-03 12:00")
    for name, time in [
        ("_old.json", "11:55"),
        ("b.txt", "11:58"),
        ("just.json", "11:58"),
        ("young.json", "11:58:01"),
    ]:
        write_files(root, {f"{pending_prefix}/{name}": "x"})
        os.utime(
            root / pending_prefix / name, (0, at(f"2024-02-03 {time}").timestamp())
        )
    settled_df = list_settled_files(spark, mover.store, pending_prefix, now)
    assert rows(settled_df, "object_key", "last_modified_iso", "size") == [
        (f"{pending_prefix}/_old.json", "2024-02-03T11:55:00.000Z", 1)
    ]

    crash_on_call(monkeypatch, Table, "append")
    with pytest.raises(SimulatedCrash):
        promotion.promote_files(lake, sources(spark, "ExpenseApp"), now, mover=mover)
    promotion.promote_files(lake, sources(spark, "ExpenseApp"), now, mover=mover)
    promoted_keys = [
        f"{HUB_PREFIX}/PendingValidations/ExpenseApp/{name}"
        for name in ("_old.json", "just.json")
    ]
    assert sorted(read_files(root)) == [
        f"{pending_prefix}/b.txt",
        f"{pending_prefix}/young.json",
        *promoted_keys,
    ]
    assert rows(
        read_current_tags(lake), "object_key", tags.get_status().alias("s")
    ) == [(key, "PendingValidations") for key in promoted_keys]


def test_listing_and_moves_support_non_local_filesystem(spark, tmp_path, lake):
    write_files(tmp_path / "bucket", {"x/Delivered/a": "A", "x/Delivered/sub/b": "B"})
    store = ObjectStore(
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "bucket"
    )
    relocation.ZoneMove(FileMover(store), "Delivered", "Next", lake, "x/").run("run")
    assert rows(list_files(spark, store), "object_key", "size") == [
        ("x/Next/a", 1),
        ("x/Next/sub/b", 1),
    ]


def test_interrupted_zone_move_resumes_from_saved_plan(root, mover, lake):
    names = ["done", "copied", "half copied", "untouched", "Delivered/twice"]
    write_files(root, {f"x/Delivered/{name}": name for name in [*names, "PlaceHolder"]})
    job = relocation.ZoneMove(mover, "Delivered", "Next", lake, "x/")
    job.plan("run")
    write_files(root, {"x/Next/copied": "copied", "x/Next/half copied": "ha"})
    for name in ("done", "Delivered"):
        (root / "x/Delivered" / name).rename(root / "x/Next" / name)

    expected = {f"x/Next/{name}": name for name in names} | {
        "x/Delivered/PlaceHolder": "PlaceHolder"
    }
    for _ in range(2):
        report_df = job.run("run")
        assert rows(report_df.groupBy("outcome").count()) == [
            ("already_moved", 2),
            ("moved", 3),
        ]
        assert read_files(root) == expected
        assert read_replaced_files(lake) == ["ha"]


def test_swapped_chained_and_colliding_moves_lose_no_data(
    spark, root, mover, lake, monkeypatch
):
    write_files(root, {key: key.upper() for key in "abcdfgh"})
    moves_df = spark.createDataFrame(
        map(tuple, ["ab", "ba", "cd", "de", "fh", "gh"]), ["key_from", "key_to"]
    )
    crash_on_call(monkeypatch, Table, "keep_aside", 2)
    with pytest.raises(SimulatedCrash):
        mover.run(moves_df, lake, "run")
    mover.run(moves_df, lake, "run")

    assert read_files(root) == {"a": "B", "b": "A", "d": "C", "e": "D", "h": "G"}
    assert read_replaced_files(lake) == ["F", "H"]


def test_failed_move_is_attempted_three_times_without_blocking_others(
    spark, root, mover, lake
):
    write_files(root, {"a": "A", "b": "B", "c": "C", "not a folder": ""})
    moves = [
        ("a", "ok/a"),
        ("b", "not a folder/b"),
        ("c", "../outside"),
        ("missing", "ok/m"),
    ]
    report_df = mover.run(
        spark.createDataFrame(moves, ["key_from", "key_to"]), lake, "run"
    )
    assert rows(report_df, "key_from", "outcome", "tries") == [
        ("a", "moved", 1),
        ("b", "failed", 3),
        ("c", "failed", 3),
        ("missing", "failed", 3),
    ]
    assert read_files(root) == {"ok/a": "A", "b": "B", "c": "C", "not a folder": ""}
    assert lake.operations("MoveFailures").read().count() == 3


@pytest.mark.parametrize(
    ("refusals", "expected"), [(0, ("moved", 1)), (2, ("moved", 3)), (3, ("failed", 3))]
)
def test_move_retries_on_transient_store_errors(root, mover, refusals, expected):
    write_files(root, {"a": "A"})
    mock_fs = Mock(wraps=mover.store.files)
    mock_fs.move.side_effect = [*[OSError("slow down")] * refusals, DEFAULT]
    [result] = _move_with_retries(
        ObjectStore(mock_fs, mover.store.root),
        mover.store,
        [("a", "b")],
        tries=3,
        pause_seconds=0,
    )
    assert result[:2] == expected
    assert read_files(root) == {"b" if expected[0] == "moved" else "a": "A"}


DELIVERED_PREFIX = f"{HUB_PREFIX}/Delivered"
DELIVERIES = {
    f"{DELIVERED_PREFIX}/ExpenseApp/a é+.json": f"{make_expense_line(total='1.25')}\n{make_expense_line(total='2')}\nstray\n",
    f"{DELIVERED_PREFIX}/ExpenseApp/empty.json": "",
    f"{DELIVERED_PREFIX}/ExpenseApp/young.json": make_expense_line(total="4"),
    f"{DELIVERED_PREFIX}/ExpenseApp/PlaceHolder.json": make_expense_line(),
    f"{DELIVERED_PREFIX}/ExpenseApp/b.txt": make_expense_line(total="x"),
    f"{DELIVERED_PREFIX}/deep/ExpenseApp/c.json": make_expense_line(),
    f"{DELIVERED_PREFIX}/CardFeed/d.json": "{}",
}


def write_deliveries(lake) -> None:
    write_files(lake.root, DELIVERIES)
    for key in DELIVERIES:
        mtime = at(
            "2024-02-03 11:59" if "young" in key else "2024-02-03 11:58"
        ).timestamp()
        os.utime(Path(lake.root, key), (mtime, mtime))


@pytest.mark.parametrize(
    ("method", "call"),
    [("append", 2), ("append", 3), ("append", 5)],
    ids=[
        "after the moves of intake",
        "after the moves of promotion",
        "between the writes of validation",
    ],
)
def test_arrivals_job_reaches_same_state_when_rerun_after_crash(
    spark, lake, monkeypatch, method, call
):
    write_deliveries(lake)
    job_args = (lake, sources(spark, "ExpenseApp", "CardFeed"), at("2024-02-03 12:00"))
    crash_on_call(monkeypatch, Table, method, call)
    with pytest.raises(SimulatedCrash):
        arrivals.run_arrivals(*job_args)
    lineage_df = arrivals.run_arrivals(*job_args)

    assert rows(
        arrivals.audit_delivered_files(lineage_df, ValidationOutputs.of(lake, EXPENSES))
    ) == [
        (f"{DELIVERED_PREFIX}/CardFeed/d.json", "PendingValidations", 0, 0, None),
        (f"{DELIVERED_PREFIX}/ExpenseApp/PlaceHolder.json", "Delivered", 0, 0, None),
        (f"{DELIVERED_PREFIX}/ExpenseApp/a é+.json", "PendingValidations", 2, 1, 3.25),
        (f"{DELIVERED_PREFIX}/ExpenseApp/b.txt", "Rejected", 0, 0, None),
        (f"{DELIVERED_PREFIX}/ExpenseApp/empty.json", "PendingValidations", 0, 0, None),
        (f"{DELIVERED_PREFIX}/ExpenseApp/young.json", "PendingSelection", 0, 0, None),
        (f"{DELIVERED_PREFIX}/deep/ExpenseApp/c.json", "Delivered", 0, 0, None),
    ]
    for key, final_key in rows(lineage_df, "object_key", "final_key"):
        assert Path(lake.root, final_key).read_text(encoding="utf-8") == DELIVERIES[key]
        assert Path(lake.root, key).exists() == (key == final_key)
    assert rows(lake.operations("IntakeErrors").read(), "reason") == [
        ("bad_extension",),
        ("invalid_path",),
    ]


def test_next_run_ingests_deferred_file_and_preserves_tags(spark, lake):
    write_deliveries(lake)
    for run_time in ("2024-02-03 12:00", "2024-02-03 12:05"):
        arrivals.run_arrivals(
            lake, sources(spark, "ExpenseApp", "CardFeed"), at(run_time)
        )

    assert rows(lake.valid(EXPENSES).read(), "total") == [("1.25",), ("2",), ("4",)]
    assert rows(
        read_current_tags(lake), "object_key", tags.get_status().alias("status")
    ) == [
        (f"{DELIVERED_PREFIX}/ExpenseApp/PlaceHolder.json", "PendingSelection"),
        (
            f"{HUB_PREFIX}/PendingValidations/CardFeed/20240203_115800_d.json",
            "PendingValidations",
        ),
        (
            f"{HUB_PREFIX}/PendingValidations/ExpenseApp/20240203_115800_a é+.json",
            "PendingValidations",
        ),
        (
            f"{HUB_PREFIX}/PendingValidations/ExpenseApp/20240203_115800_empty.json",
            "PendingValidations",
        ),
        (
            f"{HUB_PREFIX}/PendingValidations/ExpenseApp/20240203_115900_young.json",
            "PendingValidations",
        ),
        (f"{HUB_PREFIX}/Rejected/ExpenseApp/20240203_115800_b.txt", "Rejected"),
    ]
    assert lake.operations("IntakeErrors").read().count() == 2
