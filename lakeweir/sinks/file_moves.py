"""Distributed file moves that can be resumed after an interruption at any point.

Moves use the store's native operation: a rename on a file system, or a full copy followed by a delete
on an object store. They are idempotent, because a file that is already at its target key is treated as
moved. Replaced files are backed up alongside the run's records, so no data is lost.
"""

import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from lakeweir.lake import OPERATIONS, Lake
from lakeweir.object_store import ObjectStore
from lakeweir.operators.joins import lookup_join
from lakeweir.sinks.tables import Table
from lakeweir.sources.file_listing import repartition_for_io

log = logging.getLogger(__name__)

FAILED = "failed"
REPLACED_FILES = "_replaced"
_REPORT_SCHEMA = (
    "key_from string, key_to string, outcome string, tries int, error string"
)
_RESULT_TYPE = pa.struct(
    [("outcome", pa.string()), ("tries", pa.int32()), ("error", pa.string())]
)


@dataclass(frozen=True)
class FileMover:
    """Moves files within a single store, attempting each move up to ``tries`` times."""

    store: ObjectStore
    tries: int = 3
    pause_seconds: float = 5.0

    def run(self, moves: DataFrame, lake: Lake, run_id: str) -> DataFrame:
        """Execute ``(key_from, key_to)`` moves, one per file, as if they were simultaneous.

        Returns each move's ``outcome`` (``moved``, ``already_moved`` or ``failed``), number of ``tries`` and
        last ``error``. Failures do not block other moves and are appended to the ``MoveFailures`` table.

        ``moves`` must come from a persisted plan, since a fresh listing would no longer include moved files.
        Calling again with the same ``run_id`` resumes an interrupted run.
        """
        backups = ObjectStore.at(lake.spark, lake.folder(OPERATIONS, REPLACED_FILES))
        report = self._carry_out(moves, lake.journal("FileMoves"), backups, run_id)
        failures = report.filter(col("outcome") == FAILED)
        if not failures.isEmpty():
            table = lake.operations("MoveFailures")
            table.append(failures.withColumn("run_id", lit(run_id)), run_id)
            log.warning("Some moves of run %s failed; see %s", run_id, table.location)
        return report

    def _carry_out(
        self, moves: DataFrame, journal: Table, backups: ObjectStore, run_id: str
    ) -> DataFrame:
        """Move files in phases where no two moves share a key, so any task can execute any move.

        If several files have the same target key, the one with the greatest ``key_from`` is moved there and
        the rest go directly to the backup store. Phases whose report is already in the journal are skipped.
        """
        key_from = col("key_from")
        key_to = col("key_to")
        staging_key = concat(lit(f"_parked/{run_id}/"), key_from)
        moves = moves.filter(key_from != key_to).select(key_from, key_to)
        source_per_target = moves.groupBy(key_to).agg(F.max(key_from).alias("winner"))
        plan = lookup_join(moves, source_per_target, ["key_to"]).withColumns(
            {"source": key_from, "target": when(key_from == col("winner"), key_to)}
        )

        # For chained moves and swaps, first stage any file that occupies another move's target key.
        blocking_moves = moves.join(
            moves.select(key_to.alias("key_from")), "key_from", "left_semi"
        )
        if blocking_moves.isEmpty():
            return journal.keep_aside(self._execute(plan, backups), run_id)
        staging = self._execute(
            blocking_moves.withColumns({"source": key_from, "target": staging_key}),
            backups,
        )
        staged = journal.keep_aside(staging, f"{run_id}.parked")
        is_failed = col("outcome").eqNullSafe(FAILED)
        final_moves = (
            plan.join(staged.select(key_from, "outcome"), "key_from", "left")
            .filter(~is_failed)
            .withColumn(
                "source", when(col("outcome").isNull(), key_from).otherwise(staging_key)
            )
        )
        return journal.keep_aside(
            self._execute(final_moves, backups).unionByName(staged.filter(is_failed)),
            run_id,
        )

    def _execute(self, plan: DataFrame, backups: ObjectStore) -> DataFrame:
        """Move each file from ``source`` to ``target`` (or to the backup store if null) and return a report.

        The result is lazy: files are moved only when it is evaluated.
        """
        store = self.store
        tries = self.tries
        pause_seconds = self.pause_seconds

        def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch["source"].to_pylist(), batch["target"].to_pylist())
                results = pa.array(
                    _move_with_retries(
                        store, backups, list(pairs), tries, pause_seconds
                    ),
                    _RESULT_TYPE,
                )
                columns = [batch["key_from"], batch["key_to"], *results.flatten()]
                yield pa.record_batch(
                    columns, names=["key_from", "key_to", *_RESULT_TYPE.names]
                )

        repartitioned = repartition_for_io(
            plan.select("key_from", "key_to", "source", "target"), "key_from"
        )
        return repartitioned.mapInArrow(move_batches, _REPORT_SCHEMA)


def _move_with_retries(
    store: ObjectStore,
    backups: ObjectStore,
    pairs: list[tuple[str, str | None]],
    tries: int,
    pause_seconds: float,
) -> list[tuple]:
    """Execute the moves and return their results. Failures are retried as a batch, with one delay per round."""
    results, remaining = {}, pairs
    for attempt in range(1, tries + 1):
        if remaining and attempt > 1:
            time.sleep(pause_seconds)
        for pair in remaining:
            try:
                results[pair] = (_move(store, backups, *pair), attempt, None)
            except (OSError, ValueError) as error:
                results[pair] = (FAILED, attempt, str(error))
        remaining = [pair for pair in remaining if results[pair][0] == FAILED]
    return [results[pair] for pair in pairs]


def _move(
    store: ObjectStore, backups: ObjectStore, key_from: str, key_to: str | None
) -> str:
    if not store.has_file(key_from):
        if key_to is None or store.has_file(key_to):
            return "already_moved"
        raise FileNotFoundError(f"No file at {key_from}")
    if key_to is None:
        if not store.files.equals(backups.files):
            raise ValueError(
                "A replaced file can be moved only to records in the same store"
            )
        store.files.move(
            store.path(key_from),
            backups.path_for_writing(f"{store.sha256(key_from)}/{key_from}"),
        )
        return "moved"
    # A target with the same checksum is the completed copy from an interrupted move and needs no backup.
    if store.has_file(key_to) and (digest := store.sha256(key_to)) != store.sha256(
        key_from
    ):
        backup = backups.path_for_writing(f"{digest}/{key_to}")
        fs.copy_files(
            store.path(key_to),
            backup,
            source_filesystem=store.files,
            destination_filesystem=backups.files,
        )
    store.files.move(store.path(key_from), store.path_for_writing(key_to))
    return "moved"
