"""Validation: split a source's pending records into a valid Parquet table and a JSON folder of rejects.

Each record is routed to exactly one output, and rejects list the rules they failed. No records are shuffled.

Records from files may have arbitrary field names, so the lake's metadata is stored in reserved columns.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakeweir import catalog
from lakeweir.feeds import Feed
from lakeweir.functions import keys
from lakeweir.lake import Lake
from lakeweir.object_store import ObjectStore
from lakeweir.operators.fields import (
    OTHER_FIELDS,
    drop_paths,
    other_field_names,
    expand_other_fields,
)
from lakeweir.session import run_concurrently
from lakeweir.sinks.tables import Table
from lakeweir.sources.file_claims import FileClaims
from lakeweir.sources.file_listing import list_folder
from lakeweir.sources.inputs import RECORD_ORIGIN_SCHEMA
from lakeweir.sources.json_lines import CORRUPT_LINE, read_listed_lines, to_records
from lakeweir.storage import StoragePath, cached

FAILED_RULES = "failed_rules"
CORRUPT = "corrupt"
# Lineage columns: a record's source file, position and ingesting run, and the replay run that released a reject.
ORIGIN, RELEASED_BY = "_origin", "_released_by"
ORIGIN_FIELD = f"{ORIGIN} struct<object_key: string, position: bigint, run_id: string>"
BYTES_PER_LOAD = 256 * 2**30


@dataclass(frozen=True)
class ValidationOutputs:
    """The two output tables of a validation job."""

    valid: Table
    rejects: Table

    @classmethod
    def of(cls, lake: Lake, feed: Feed) -> ValidationOutputs:
        return cls(lake.valid(feed), lake.rejects(feed))

    def read(self, schema_ddl: str) -> DataFrame:
        """Read each record once across both outputs, with the given columns plus ``failed_rules`` and ``route``."""
        valid = self.valid.read(schema_ddl).withColumns(
            {FAILED_RULES: lit(""), "route": lit("valid")}
        )
        requested_schema = StructType.fromDDL(f"{schema_ddl}, {FAILED_RULES} string")
        origin_fields = [
            field
            for field in StructType.fromDDL(f"{ORIGIN_FIELD}, {RECORD_ORIGIN_SCHEMA}")
            if field.name not in requested_schema.names
        ]
        rejected = self.without_released(
            self.rejects.read(StructType([*requested_schema, *origin_fields]))
        )
        return valid.unionByName(
            rejected.drop(*[field.name for field in origin_fields]).withColumn(
                "route", lit("rejected")
            )
        )

    def without_released(
        self, rejects: DataFrame, ignored_run_id: str | None = None
    ) -> DataFrame:
        """Filter out rejects already released to the valid table, ignoring releases by ``ignored_run_id``."""
        valid = self.valid.read() if self.valid.exists() else None
        if valid is None or RELEASED_BY not in valid.columns:
            return rejects
        released = valid.filter(
            col(RELEASED_BY).isNotNull() & ~col(RELEASED_BY).eqNullSafe(ignored_run_id)
        )
        released_origins = released.select(
            get_record_origin(released).alias(RELEASED_BY)
        )
        return rejects.drop(RELEASED_BY).join(
            released_origins,
            get_record_origin(rejects) == col(RELEASED_BY),
            "left_anti",
        )

    def read_rejects(self) -> DataFrame:
        """Read the rejects with all their fields, using the valid table's types and falling back to string."""
        schema = self.valid.read().schema
        field_names = [FAILED_RULES]
        if OTHER_FIELDS in schema.names:
            # Records from files may have fields that are not yet in the valid table's schema.
            field_names += self.rejects.read().columns
        string_fields = [
            StructField(name, StringType())
            for name in dict.fromkeys(field_names)
            if name not in schema.names
        ]
        return self.rejects.read(StructType([*schema, *string_fields]))

    def write(self, valid: DataFrame, rejects: DataFrame, load_id: str) -> None:
        """Append to both outputs concurrently, and commit the load once both writes succeed."""
        run_concurrently(
            self.valid.spark,
            lambda: self.valid.append(valid, load_id),
            lambda: self.rejects.append(rejects, load_id),
        )
        self.commit(load_id)

    def commit(self, run_id: str) -> None:
        self._commit_marker(run_id).touch()

    def is_committed(self, run_id: str) -> bool:
        """Return whether the run has been fully written to both outputs."""
        return self._commit_marker(run_id).exists()

    def _commit_marker(self, run_id: str) -> StoragePath:
        return StoragePath(self.valid.spark, self.valid.location) / "_commits" / run_id


def valid_records(records: DataFrame, feed: Feed) -> DataFrame:
    return drop_paths(records, feed.dropped).filter(feed.is_valid)


def rejected_records(records: DataFrame, feed: Feed) -> DataFrame:
    return (
        drop_paths(records, feed.dropped)
        .filter(~feed.is_valid)
        .withColumn(FAILED_RULES, feed.failed_rules)
    )


def validate_json_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse JSON lines into records and add ``failed_rules``, which is ``corrupt`` for a malformed line."""
    schema = StructType(
        [field for field in feed.schema if field.name not in feed.dropped]
    )
    records = drop_paths(to_records(lines, schema, feed.dropped), feed.dropped)
    failed_rules = when(col(CORRUPT_LINE).isNotNull(), CORRUPT).otherwise(
        feed.failed_rules
    )
    return records.withColumn(FAILED_RULES, failed_rules)


def validate_records(
    records: DataFrame, feed: Feed, outputs: ValidationOutputs, run_id: str
) -> None:
    """Route typed records to the two outputs and then commit. Idempotent for a given ``run_id``.

    The input is read twice, which for columnar files is cheaper than caching all of it.
    """
    if not outputs.is_committed(run_id):
        outputs.write(
            valid_records(records, feed), rejected_records(records, feed), run_id
        )


def validate_lines(
    lines: DataFrame,
    feed: Feed,
    outputs: ValidationOutputs,
    run_id: str,
    load_id: str | None = None,
) -> None:
    """Like :func:`validate_records`, for rows of ``object_key``, ``position`` and JSON ``line``. Each is parsed once.

    Fields without a rule pass through to both outputs as strings, evolving the valid table's schema if needed.
    A run that writes several loads gives each its own ``load_id``.
    """
    load_id = load_id or run_id
    if outputs.is_committed(load_id):
        return
    origin = struct("object_key", "position", lit(run_id).alias("run_id")).alias(ORIGIN)
    with cached(validate_json_lines(lines.select(origin, "line"), feed)) as validated:
        passed = col(FAILED_RULES) == ""
        extra_fields_by_validity = defaultdict(set)
        for is_valid, name in (
            validated.select(passed, explode(other_field_names())).distinct().collect()
        ):
            extra_fields_by_validity[is_valid].add(name)
        valid = expand_other_fields(
            validated.filter(passed).drop(FAILED_RULES, CORRUPT_LINE),
            extra_fields_by_validity[True],
            [RELEASED_BY],
        )
        outputs.write(
            valid,
            expand_other_fields(
                validated.filter(~passed),
                extra_fields_by_validity[False],
                [RELEASED_BY],
            ),
            load_id,
        )


def validate_table(
    spark: SparkSession,
    pending_table: str,
    feed: Feed,
    outputs: ValidationOutputs,
    run_id: str,
    root: str | None = None,
) -> None:
    """Validate a catalog table: only new files for a JSON table, or all records for any other format."""
    table_metadata = catalog.describe_table(spark, pending_table)
    if table_metadata and table_metadata.file_format == "json":
        validate_folder(spark, table_metadata.location, feed, outputs, run_id, root)
    else:
        validate_records(spark.table(pending_table), feed, outputs, run_id)


def validate_folder(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    outputs: ValidationOutputs,
    run_id: str,
    root: str | None = None,
    inventory: DataFrame | None = None,
    bytes_per_load: int = BYTES_PER_LOAD,
) -> None:
    """Recursively validate the files in a folder that no earlier run has claimed, regardless of their age.

    Records keep their file's key relative to ``root``. The folder is listed unless a file ``inventory`` is given.

    A run first claims its files in a table stored with the valid table, in loads of about ``bytes_per_load``. A load
    is committed after both its writes succeed, and the next run first resumes any loads left uncommitted.
    """
    store = ObjectStore.at(spark, root or folder)
    claims = FileClaims(spark, f"{outputs.valid.location}/_claims")
    files = list_folder(spark, store, folder) if inventory is None else inventory
    for load in claims.loads(files, store, run_id, bytes_per_load):
        validate_lines(
            read_listed_lines(load.files, store), feed, outputs, load.run_id, load.id
        )


def validate_pending_folder(lake: Lake, feed: Feed, run_id: str) -> None:
    """Run :func:`validate_folder` with the feed's pending folder and output tables in the lake."""
    validate_folder(
        lake.spark,
        lake.pending_folder(feed),
        feed,
        ValidationOutputs.of(lake, feed),
        run_id,
        lake.root,
    )


def summarize_validated_files(outputs: ValidationOutputs) -> DataFrame:
    """Count the valid and rejected records in the outputs by source file and run."""
    is_valid = col("route") == "valid"
    return (
        outputs.read(ORIGIN_FIELD)
        .groupBy(f"{ORIGIN}.object_key", f"{ORIGIN}.run_id")
        .agg(
            count_if(is_valid).alias("valid_records"),
            count_if(~is_valid).alias("rejected_records"),
        )
    )


def with_origin(records: DataFrame) -> DataFrame:
    """Return validated records with the three origin columns used by downstream layers."""
    origin = get_record_origin(records)
    return records.withColumns(
        {name: origin[name] for name in StructType.fromDDL(RECORD_ORIGIN_SCHEMA).names}
    ).drop(ORIGIN)


def get_record_origin(records: DataFrame) -> Column:
    """Return a struct of each record's ``file_key``, ``line_no`` and ``delivered_at``.

    Records from tables already have these columns. For records from files they are derived from ``_origin`` alone,
    using the timestamp that intake added to the file name, or the Unix epoch if there is none.
    """
    table_origin = struct(
        *[
            (col(field.name) if field.name in records.columns else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(RECORD_ORIGIN_SCHEMA)
        ]
    )
    if ORIGIN not in records.columns:
        return table_origin
    key = col(f"{ORIGIN}.object_key")
    position = col(f"{ORIGIN}.position")
    delivered_at = coalesce(keys.stamp_time(keys.name(key)), timestamp_seconds(lit(0)))
    file_origin = struct(
        key.alias("file_key"),
        position.alias("line_no"),
        delivered_at.alias("delivered_at"),
    )
    return when(key.isNull(), table_origin).otherwise(file_origin)
