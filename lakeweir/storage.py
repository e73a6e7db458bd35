"""Path utilities for Hadoop-compatible file systems, and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_enclosing_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class StoragePath:
    """A fully qualified path, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        path = self._hadoop.Path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> StoragePath:
        return self._at(self._path.suffix(f"/{child}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The path with special characters percent-encoded."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self, pattern: str = "*") -> list[StoragePath]:
        """List direct children matching a glob, sorted by name, excluding the hidden paths that Spark skips."""
        paths = [self._at(status.getPath()) for status in self._list(pattern)]
        paths_by_name = {path.name: path for path in paths}
        return [
            paths_by_name[name]
            for name in sorted(paths_by_name)
            if not name.startswith(("_", "."))
        ]

    def has_child(self, pattern: str) -> bool:
        return len(self._list(pattern)) > 0

    def count_files(self) -> int:
        return self._files.getContentSummary(self._path).getFileCount()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.createNewFile(self._path)

    def move_to(self, target: StoragePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def _list(self, pattern: str):
        return (
            self._files.listStatus(self._path, self._hadoop.GlobFilter(pattern))
            if self.exists()
            else []
        )

    def _at(self, path) -> StoragePath:
        other = copy(self)
        other._path = path
        return other


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the cluster's shared checkpoint directory.

    If no checkpoint directory is configured, only a local session falls back to a temporary directory.
    """
    if scope := _enclosing_scope.get():
        return f"{scope}/{label}-{uuid4().hex}"
    sc = spark.sparkContext
    if not (spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()):
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeweir-"))
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lakeweir-{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store intermediate results in a new scratch directory that is deleted when the context exits.

    DataFrames created inside the context must not be read after it exits. Outside a scope, intermediate
    results are retained because the caller may still be reading them.
    """
    scratch_dir = StoragePath(spark, new_scratch_folder(spark, "scope"))
    token = _enclosing_scope.set(str(scratch_dir))
    try:
        yield
    finally:
        _enclosing_scope.reset(token)
        _delete_scratch_folder(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed only once.

    The result survives executor loss, has its lineage truncated, and provides size statistics that Spark
    can use to choose a join strategy.
    """
    return _write_and_read(rows, new_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def filed_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame partitioned by ``column`` to enable partition pruning, and delete it on exit."""
    scratch_dir = StoragePath(
        rows.sparkSession, new_scratch_folder(rows.sparkSession, "filed")
    )
    try:
        rows.write.partitionBy(column).parquet(str(scratch_dir))
        yield rows.sparkSession.read.schema(rows.schema).parquet(str(scratch_dir))
    finally:
        _delete_scratch_folder(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class LoopCheckpointer:
    """Checkpoints a loop's state at each iteration and deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession):
        self._folder = StoragePath(spark, new_scratch_folder(spark, "loop"))
        self._step = 0

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint and return the DataFrame. The previous checkpoint can no longer be read."""
        previous_dir = self._folder / f"step-{self._step}"
        self._step += 1
        checkpointed_df = _write_and_read(
            rows, str(self._folder / f"step-{self._step}")
        )
        _delete_scratch_folder(previous_dir)
        return checkpointed_df


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_scratch_folder(scratch_dir: StoragePath) -> None:
    """Recursively delete a scratch directory created by this module. This is the library's only delete operation."""
    scratch_dir._files.delete(scratch_dir._path, True)
