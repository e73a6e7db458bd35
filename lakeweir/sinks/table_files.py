"""Helpers for listing and renaming a table's data files on the executors."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from lakeweir.functions import keys
from lakeweir.object_store import ObjectStore
from lakeweir.storage import StoragePath

FILES_PER_TASK = 50


def list_data_files(spark: SparkSession, folder: StoragePath) -> DataFrame:
    """List each data ``file`` in a Spark output folder as a relative path, including any partition directory.

    The folder is listed again each time the result is evaluated.
    """
    store = ObjectStore.of(folder)

    def iter_part_files(partition: str) -> Iterator[str]:
        for entry in store.entries(partition):
            if entry.is_file and entry.base_name.startswith("part-"):
                yield partition + entry.base_name
            elif entry.type == fs.FileType.Directory and "=" in entry.base_name:
                yield from iter_part_files(f"{partition}{entry.base_name}/")

    def build_listing(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"file": pa.array(iter_part_files(""), pa.string())})

    return spark.range(1, numPartitions=1).mapInArrow(build_listing, "file string")


def build_file_path(folder: StoragePath, name_prefix: str = "") -> Column:
    """Build the full path of each ``file`` under ``folder``, in the format :func:`rename_files` expects."""
    return concat(
        lit(ObjectStore.of(folder).path("")),
        keys.folder("file"),
        lit(name_prefix),
        keys.name("file"),
    )


def rename_files(
    files: DataFrame, root: StoragePath, source: Column, target: Column, count: int
) -> None:
    """Rename about ``count`` files under a table's root. Missing source files are treated as already renamed."""
    filesystem = ObjectStore.of(root).files

    def rename_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for src, dst in zip(
                filesystem.get_file_info(batch["source"].to_pylist()),
                batch["target"].to_pylist(),
            ):
                if src.is_file:
                    filesystem.create_dir(dst.rpartition("/")[0])
                    filesystem.move(src.path, dst)
            yield batch.slice(0, 0)

    paths = files.select(source.alias("source"), target.alias("target"))
    num_tasks = min(
        math.ceil(count / FILES_PER_TASK),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    (paths.repartition(num_tasks, "source") if num_tasks > 1 else paths).mapInArrow(
        rename_batches, paths.schema
    ).collect()
