"""Parquet and JSON tables with idempotent, resumable writes.

Spark first writes to a hidden staging folder under the table's location, and no data is visible until that
write completes. The executors then move the files into place. Retrying with the same load ID resumes the write
without duplicating it. Data is never deleted or overwritten. A table supports only one writer at a time.
"""

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, url_decode, when
from pyspark.sql.types import StructType

from lakeweir import catalog
from lakeweir.functions.columns import quoted
from lakeweir.session import default_settings
from lakeweir.sinks.table_files import list_data_files, build_file_path, rename_files
from lakeweir.storage import StoragePath, materialize

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
# Prefixes for old and new files during a swap. The catalog's glob filter exposes only one set at a time.
_OUTGOING, _INCOMING = "outgoing-", "incoming-"
_GLOB_FILTER_OPTION = "pathGlobFilter"
# Opening a file per partition takes longer than writing its rows, so keep parallelism high for small loads.
_SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    },
}


@dataclass(frozen=True)
class Table:
    """A file-based table, registered in the catalog as an external table if it has a ``name``.

    ``partition_by`` names a low-cardinality string column, such as a date.
    """

    spark: SparkSession
    location: str
    name: str | None = None
    file_format: Literal["parquet", "json"] = "parquet"
    partition_by: str | None = None

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append rows, once per load ID. New columns are added to the schema; type changes are rejected."""
        metadata = self.register()
        new_columns = metadata and _added_columns(metadata.schema, rows.schema)
        staged = self._staged(rows, load_id)
        folder = self._data_folder()
        rename_files(
            list_data_files(self.spark, staged),
            self._root,
            build_file_path(staged),
            build_file_path(folder),
            staged.count_files(),
        )
        if metadata:
            catalog.add_columns(self.spark, self.name, new_columns)
            self._add_partitions(staged)
            self.spark.catalog.refreshTable(self.name)
        elif self.name:
            self._point_catalog_at(folder, rows.schema)

    def replace(self, rows: DataFrame, load_id: str | None = None) -> DataFrame:
        """Write the rows as the table's new snapshot, once per load ID, and read them back.

        The rows may be derived from the table itself. Readers see the previous snapshot until the
        write completes.
        """
        snapshot = self._snapshot_of(load_id)
        if snapshot is None:
            version = (
                max(
                    (int(path.name.partition("-")[0]) for path in self._snapshots()),
                    default=0,
                )
                + 1
            )
            snapshot = self._write(
                rows,
                self._root / "_snapshots" / f"{version:09d}-{_folder_name(load_id)}",
            )
        if not self.name or str(snapshot) != str(self._data_folder()):
            return self._read_folder(snapshot, rows.schema)
        self._point_catalog_at(snapshot, rows.schema)
        return self.spark.table(self.name)

    def swap(
        self, files: DataFrame, rows: DataFrame, load_id: str | None = None
    ) -> None:
        """Replace a subset of the table's :meth:`files` with ``rows``, once per load ID. Other files are unchanged.

        The swap is atomic for catalog readers, who see either the old files or the new ones. The data folder holds
        both during the swap and only the new ones afterwards. The old files are moved to ``_replaced``.
        """
        self.register()
        load_name = _folder_name(load_id)
        if (self._root / "_swapped" / load_name).exists():
            return
        attempt = self._root / "_loads" / load_name / uuid4().hex
        incoming = list_data_files(self.spark, self._write(rows, attempt / "rows"))
        plan = files.select("file", lit(True).alias("leaves")).union(
            incoming.withColumn("leaves", lit(False))
        )
        plan.write.parquet(str(attempt / "plan"))
        (self._root / "_swapping" / load_name / attempt.name).touch()
        self.register()

    def replace_matching(
        self, keys: DataFrame, on: str | Column, rows: DataFrame | None = None
    ) -> None:
        """Delete rows matching ``keys`` and insert ``rows`` in one :meth:`swap`. ``keys`` must be materialized."""
        affected_files = self.files_with(keys, on)
        unmatched_rows = self.read_files(affected_files).join(keys, on, "left_anti")
        self.swap(
            affected_files,
            unmatched_rows if rows is None else unmatched_rows.unionByName(rows),
        )

    def keep_aside(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Stage rows under a load ID without appending them, and return the rows first committed under that ID.

        Jobs use this to checkpoint a plan or a report. The cost does not grow with the number of loads.
        """
        return self._read_folder(self._staged(rows, load_id), rows.schema)

    def files(self) -> DataFrame:
        """List the name of each data ``file``, including empty files."""
        return list_data_files(self.spark, self._data_folder())

    def file_of_row(self) -> Column:
        """Return a column with the source ``file`` of each row from :meth:`read`."""
        return url_decode(
            substring_index("_metadata.file_path", "/", -2 if self.partition_by else -1)
        ).alias("file")

    def files_with(self, keys: DataFrame, on: str | Column) -> DataFrame:
        """Return the :meth:`files` containing at least one row that matches ``keys``. Only join columns are read."""
        matched_rows = (
            self.read()
            .withColumn("_file", self.file_of_row())
            .join(keys, on, "left_semi")
        )
        return materialize(matched_rows.select(col("_file").alias("file")).distinct())

    def read_files(self, files: DataFrame) -> DataFrame:
        """Read a subset of the table's :meth:`files` without opening any others."""
        folder = str(self._data_folder())
        schema = self.read().schema
        reader = self.spark.read.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format], basePath=folder
        )
        paths = [f"{folder}/{row.file}" for row in files.select("file").collect()]
        return reader.load(paths, schema=schema) if paths else self.read().limit(0)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows. If a schema is given, select only its columns and fill missing ones with null."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.register():
            return self._read_folder(self._data_folder(), schema)
        rows = self.spark.table(self.name)
        if schema is None:
            return rows
        missing_columns = {
            f.name: lit(None).cast(f.dataType)
            for f in schema
            if f.name not in rows.columns
        }
        return rows.withColumns(missing_columns).select(*map(quoted, schema.names))

    def read_snapshot(self, load_id: str) -> DataFrame | None:
        """Read the snapshot that :meth:`replace` committed under this load ID, or return None if there is none."""
        snapshot = self._snapshot_of(load_id)
        return snapshot and self._read_folder(snapshot)

    def exists(self) -> bool:
        """Return whether the table has any data files."""
        return self._data_folder().has_child(self._data_pattern())

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose keys are not yet in the table. ``rows`` is read three times, so materialize or cache it.

        Only the affected partitions are scanned. If Spark can broadcast ``rows``, they are not shuffled either.
        """
        if not self.exists():
            return rows
        existing_rows = self.read()
        if self.partition_by:
            partition_values = [
                row[0] for row in rows.select(self.partition_by).distinct().collect()
            ]
            existing_rows = existing_rows.filter(
                col(self.partition_by).isin(partition_values)
            )
        existing_keys = existing_rows.select(*keys).join(
            rows.select(*keys), list(keys), "left_semi"
        )
        return rows.join(existing_keys, list(keys), "left_anti").select(
            *map(quoted, rows.columns)
        )

    def register(self) -> catalog.TableMetadata | None:
        """Finish pending swaps and sync the catalog with the files, e.g. after an interruption or in a new catalog."""
        for swap in (self._root / "_swapping").children():
            for attempt in swap.children():
                self._finish_swap(
                    swap, self._root / "_loads" / swap.name / attempt.name
                )
        if not self.name:
            return None
        folder = self._data_folder()
        metadata = catalog.describe_table(self.spark, self.name)
        if metadata and metadata.location == str(folder):
            return metadata
        if not self.exists():
            return None
        self._point_catalog_at(folder, self._read_folder(folder).schema)
        return catalog.describe_table(self.spark, self.name)

    def superseded(self) -> list[str]:
        """List the files and snapshots no longer visible to new readers, so a retention policy can expire them."""
        current = self._current_snapshot()
        replaced = (self._root / "_replaced").children()
        if current is None:
            return [str(path) for path in replaced]
        appended = self._root.children(self._data_pattern())
        older_snapshots = [
            path for path in self._snapshots() if path.name < current.name
        ]
        return [str(path) for path in replaced + appended + older_snapshots]

    @cached_property
    def _root(self) -> StoragePath:
        return StoragePath(self.spark, self.location)

    def _snapshots(self) -> list[StoragePath]:
        return (self._root / "_snapshots").children()

    def _snapshot_of(self, load_id: str | None) -> StoragePath | None:
        return _first_committed_folder(
            path for path in self._snapshots() if path.name.partition("-")[2] == load_id
        )

    def _current_snapshot(self) -> StoragePath | None:
        return _first_committed_folder(reversed(self._snapshots()))

    def _data_folder(self) -> StoragePath:
        return self._current_snapshot() or self._root

    def _data_pattern(self) -> str:
        return (
            f"{self.partition_by}=*"
            if self.partition_by
            else f"{{part-,{_OUTGOING},{_INCOMING}}}*"
        )

    def _write(self, rows: DataFrame, folder: StoragePath) -> StoragePath:
        writer, settings = rows.write, {}
        if self.partition_by:
            # Rebalancing coalesces a small partition into one file and splits a skewed one across many tasks.
            writer = rows.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
            settings = _SMALL_PARTITIONS_CONF
        with default_settings(rows.sparkSession, settings):
            writer.format(self.file_format).options(
                **_FORMAT_OPTIONS[self.file_format]
            ).save(str(folder))
        (folder / _SUCCESS_MARKER).touch()
        log.info("Wrote %s", folder)
        return folder

    def _staged(self, rows: DataFrame, load_id: str | None) -> StoragePath:
        load_folder = self._root / "_loads" / _folder_name(load_id)
        return _first_committed_folder(load_folder.children()) or self._write(
            rows, load_folder / uuid4().hex
        )

    def _finish_swap(self, swap: StoragePath, attempt: StoragePath) -> None:
        """Run or resume a swap. Renames are invisible to catalog readers; a single glob filter update commits it."""
        plan = self.spark.read.schema("file string, leaves boolean").parquet(
            str(attempt / "plan")
        )
        folder = self._data_folder()
        is_outgoing = col("leaves")
        num_files = plan.count()
        source = when(is_outgoing, build_file_path(folder)).otherwise(
            build_file_path(attempt / "rows")
        )
        prefixed = when(is_outgoing, build_file_path(folder, _OUTGOING)).otherwise(
            build_file_path(folder, _INCOMING)
        )
        target = when(
            is_outgoing, build_file_path(self._root / "_replaced" / swap.name)
        ).otherwise(build_file_path(folder))
        if not (swap / "_marked").exists():
            self._show(_OUTGOING, attempt / "rows")
            rename_files(plan, self._root, source, prefixed, num_files)
            (swap / "_marked").touch()
        self._show(_INCOMING, attempt / "rows")
        rename_files(plan, self._root, prefixed, target, num_files)
        self._show(_OUTGOING, attempt / "rows")
        (self._root / "_swapped").make_folder()
        swap.move_to(self._root / "_swapped" / swap.name)

    def _show(self, prefix: str, staged: StoragePath) -> None:
        """Register the staged partitions and set the glob filter to match unprefixed files and those with ``prefix``."""
        if self.name and self.spark.catalog.tableExists(self.name):
            self._add_partitions(staged)
            self.spark.catalog.refreshTable(self.name)
            catalog.set_option(
                self.spark, self.name, _GLOB_FILTER_OPTION, self._visible(prefix)
            )

    def _visible(self, prefix: str) -> str:
        return f"{{part-,{prefix}part-}}*.{self.file_format}"

    def _read_folder(
        self, folder: StoragePath, schema: StructType | None = None
    ) -> DataFrame:
        # The folder may contain other files: rejected input files are stored alongside rejected records.
        reader = self.spark.read.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format],
            pathGlobFilter=self._visible(_OUTGOING),
            mergeSchema="true",
        )
        if schema is None and self.partition_by:
            schema = (
                reader.load(str(folder))
                .drop(self.partition_by)
                .schema.add(self.partition_by, "string")
            )
        return reader.load(str(folder), schema=schema)

    def _point_catalog_at(self, folder: StoragePath, schema: StructType) -> None:
        metadata = catalog.describe_table(self.spark, self.name)
        schema_matches = (
            metadata and metadata.schema.simpleString() == schema.simpleString()
        )
        if schema_matches and metadata.is_external and not self.partition_by:
            catalog.set_location(self.spark, self.name, str(folder))
            return
        layout = (schema, self.file_format, self.partition_by)
        options = _FORMAT_OPTIONS[self.file_format] | {
            _GLOB_FILTER_OPTION: self._visible(_OUTGOING)
        }
        catalog.register_external_table(
            self.spark, self.name, str(folder), *layout, **options
        )
        self._add_partitions(folder)

    def _add_partitions(self, folder: StoragePath) -> None:
        if self.partition_by:
            values = [
                unquote(partition.name.partition("=")[2])
                for partition in folder.children()
            ]
            catalog.add_partitions(self.spark, self.name, self.partition_by, values)


def _added_columns(existing_schema: StructType, new_schema: StructType) -> StructType:
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing_schema
    }
    for field in new_schema:
        new_type = field.dataType.simpleString()
        if existing_types.get(field.name.lower(), new_type) != new_type:
            raise TypeError(
                f"The column {field.name} is {existing_types[field.name.lower()]}, not {new_type}"
            )
    return StructType(
        [field for field in new_schema if field.name.lower() not in existing_types]
    )


def _first_committed_folder(folders: Iterable[StoragePath]) -> StoragePath | None:
    return next(
        (folder for folder in folders if (folder / _SUCCESS_MARKER).exists()), None
    )


def _folder_name(load_id: str | None) -> str:
    """Validate and return the load ID, or generate one if none is given."""
    if load_id is None:
        return uuid4().hex
    if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
        raise ValueError(
            f"A load id has letters, digits, '_', '.' and '-' only, unlike {load_id!r}"
        )
    return load_id
