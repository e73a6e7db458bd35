"""Readers for JSON Lines files (one JSON object per line).

Lines end with LF, CRLF or CR. Blank lines are skipped. A line is corrupt if it is not exactly one JSON object or
starts with a byte-order mark. Corrupt lines are preserved as text and never affect other lines.

Reads are driven by a file listing, because Spark's text source skips file names that start with ``_`` or ``.``.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    make_valid_utf8,
    map_filter,
    posexplode_outer,
    sequence,
    transform_values,
    when,
)
from pyspark.sql.types import StringType, StructType

from lakeweir import catalog
from lakeweir.functions import json_text
from lakeweir.functions.columns import ColumnOrName, all_of
from lakeweir.object_store import ObjectStore
from lakeweir.operators.fields import (
    OTHER_FIELDS,
    drop_json_paths,
    with_columns_evaluated_once,
)
from lakeweir.sources.file_listing import list_folder

CORRUPT_LINE = "corrupt_line"
BYTES_PER_TASK = 64 * 2**20
_BYTES_PER_READ = 4 * 2**20
# Opening a file takes about as long as reading this many bytes.
_OPENING_COST = 64 * 2**10
_LINE_SCHEMA = pa.schema(
    {"object_key": pa.string(), "position": pa.int64(), "line": pa.binary()}
)


def read_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Read a folder recursively with :func:`read_listed_lines`. Object keys are relative to ``root``."""
    store = ObjectStore.at(spark, root or folder)
    return read_listed_lines(list_folder(spark, store, folder), store)


def read_listed_lines(
    files: DataFrame, store: ObjectStore, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read each ``line`` and its byte offset (``position``) from the files given by ``object_key`` and ``size``.

    Small files share a task, and large files are split across tasks. Invalid UTF-8 is replaced with U+FFFD.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (
            split for batch in batches for split in zip(*batch.to_pydict().values())
        )
        return _to_record_batches(
            (key, *line)
            for key, start in splits
            for line in _read_lines_in_range(store, key, start, bytes_per_task)
        )

    total_cost = files.agg(F.sum(F.col("size") + _OPENING_COST)).first()[0] or 1
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(total_cost / bytes_per_task),
        min(num_cores, math.ceil(total_cost / _OPENING_COST)),
    )
    offsets = when(
        F.col("size") > 0, sequence(lit(0), F.col("size") - 1, lit(bytes_per_task))
    )
    splits = files.select("object_key", explode(offsets).alias("start")).repartition(
        num_tasks, "object_key", "start"
    )
    lines = splits.mapInArrow(
        read_splits, "object_key string, position bigint, line binary"
    )
    return lines.withColumn("line", make_valid_utf8(F.col("line").cast("string")))


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per non-blank ``line``, with its index as ``position``."""
    lines = files.select(
        "*", posexplode_outer(non_blank_lines("content")).alias("position", "line")
    ).drop("content")
    return lines.dropna(subset="line").withColumn(
        "position", F.col("position").cast("long")
    )


def non_blank_lines(content: ColumnOrName) -> Column:
    return F.filter(F.split(content, "[\r\n]"), _has_text)


def parse_lines(lines: DataFrame, dropped: Sequence[str] = ()) -> DataFrame:
    """Parse each line into a ``members`` column, excluding the ``dropped`` paths. It is null for corrupt lines."""
    return with_columns_evaluated_once(
        lines, members=drop_json_paths(json_text.members("line"), dropped)
    )


def to_records(
    lines: DataFrame, schema: StructType, dropped: Sequence[str] = ()
) -> DataFrame:
    """Replace ``line`` with the schema's columns, ``_other_fields`` and ``corrupt_line``.

    ``_other_fields`` preserves, as strings, any fields that are not in the schema and any values that
    cannot be converted to their declared type.
    """
    members = F.col("members")
    typed_columns = {
        field.name: json_text.as_type(members[field.name], field.dataType)
        for field in schema
    }
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]

    def is_unmapped_field(name: Column, value: Column) -> Column:
        unparsed = all_of(
            (name != key) | col.isNull()
            for key, col in typed_columns.items()
            if key not in string_fields
        )
        return ~name.isin(string_fields) & (value != "null") & unparsed

    other_fields = transform_values(
        map_filter(members, is_unmapped_field),
        lambda _, value: json_text.as_text(value),
    )
    return parse_lines(lines, dropped).select(
        *lines.drop("line").columns,
        *[col.alias(name) for name, col in typed_columns.items()],
        other_fields.alias(OTHER_FIELDS),
        when(members.isNull(), F.col("line")).alias(CORRUPT_LINE),
    )


def register_json_table(
    spark: SparkSession, name: str, folder: str, schema: StructType
) -> None:
    """Create or update an external catalog table over a folder of JSON Lines files, including subfolders."""
    catalog.register_external_table(
        spark, name, folder, schema, "json", recursiveFileLookup="true"
    )


def read_json_table(
    spark: SparkSession, name: str, root: str | None = None
) -> DataFrame:
    """Read a registered table with strict JSON parsing, using the schema and location from the catalog."""
    metadata = catalog.describe_table(spark, name)
    if metadata is None:
        raise ValueError(f"The catalog has no table {name}")
    return to_records(
        read_lines(spark, metadata.location, root).drop("position"), metadata.schema
    )


def publish_strict_view(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Create a temp view that parses a table's current files as strictly as validation does, and return its name.

    Querying the table directly uses Spark's permissive JSON parser instead.
    """
    view_name = f"{name.replace('.', '_')}_strict"
    read_json_table(spark, name, root).createOrReplaceTempView(view_name)
    return view_name


def _read_lines_in_range(
    store: ObjectStore, key: str, start: int, length: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each non-blank line that starts in a byte range, even if it ends beyond it."""
    # Start one byte early to detect whether a line begins exactly at the start of the range.
    position, partial_line = max(start - 1, 0), b""
    with store.files.open_input_file(store.path(key)) as file:
        file.seek(position)
        while position < start + length:
            chunk = file.read(
                max(min(_BYTES_PER_READ, length, file.size()), len(partial_line))
            )
            lines = (partial_line + chunk).splitlines(keepends=True)
            partial_line = lines.pop() if chunk else b""
            for line in lines:
                if start <= position < start + length and line.strip(b" \t\r\n"):
                    yield position, line.rstrip(b"\r\n")
                position += len(line)
            if not chunk:
                break


def _to_record_batches(
    lines: Iterable[tuple[str, int, bytes]],
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for line in lines:
        buffer.append(line)
        buffer_size += len(line[0]) + len(line[2])
        if buffer_size >= _BYTES_PER_READ:
            yield pa.record_batch(list(zip(*buffer)), schema=_LINE_SCHEMA)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_LINE_SCHEMA)


def _has_text(line: Column) -> Column:
    return line.startswith("{") | line.rlike("[^ \t]")
