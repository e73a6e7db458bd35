"""Crawler: infer the schema of a folder of JSON Lines files and register it as a catalog table."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    col,
    count_distinct,
    exists,
    inline,
    lit,
    row_number,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lakeweir.functions import keys
from lakeweir.functions.columns import first_matching_label
from lakeweir.object_store import ObjectStore
from lakeweir.operators.json_shapes import count_shapes, to_dotted_path
from lakeweir.sources.file_listing import list_files
from lakeweir.sources.json_lines import (
    read_lines,
    read_listed_lines,
    register_json_table,
)
from lakeweir.storage import materialize

# Spark traverses schemas recursively, so objects nested beyond this depth are declared as JSON string columns.
_MAX_STRUCT_DEPTH = 32
_LEAF_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "array": ArrayType(StringType()),
}


def crawl(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Register or update the table from a full scan of the folder. Return each ``path`` and its ``data_type``."""
    fields_df = discover_fields(read_lines(spark, folder).select("line"))
    register_json_table(spark, table_name, folder, build_table_schema(fields_df))
    return fields_df.select("path", "data_type").distinct()


def crawl_sample(
    spark: SparkSession, folder: str, table_name: str, files_per_folder: int = 1
) -> DataFrame:
    """Like :func:`crawl`, but sample only the first files of each subfolder, ordered by name.

    ``sample_files`` is the number of sampled files that contain a path. Rare fields may be missed.
    """
    store = ObjectStore.at(spark, folder)
    # Spark applies this window's per-folder limit within each task, before the shuffle.
    file_rank = row_number().over(
        Window.partitionBy(keys.folder()).orderBy("object_key")
    )
    sample_df = (
        list_files(spark, store)
        .withColumn("place", file_rank)
        .filter(col("place") <= files_per_folder)
    )
    fields_df = discover_fields(read_listed_lines(sample_df, store).drop("position"))
    register_json_table(spark, table_name, folder, build_table_schema(fields_df))
    return fields_df.groupBy("path", "data_type").agg(
        count_distinct("object_key").alias("sample_files")
    )


def discover_fields(lines_df: DataFrame) -> DataFrame:
    """Return each JSON field's ``steps``, dotted ``path`` and ``data_type``, grouped by all columns but ``line``.

    Each path gets the narrowest type that fits all its values, or ``string`` if the types conflict. Only
    ``struct`` paths are expanded into nested fields. Corrupt lines are ignored.
    """
    group_columns = lines_df.drop("line").columns
    shapes_df = count_shapes(lines_df, group_columns)
    fields_df = shapes_df.select(*group_columns, inline("shape")).select(
        *group_columns, "steps", to_dotted_path(col("steps")).alias("path"), "kind"
    )
    fields_df = materialize(fields_df.distinct())

    object_fields_df = fields_df.filter(col("kind") == "object")
    conflicts_df = (
        _resolve_path_types(fields_df)
        .filter(col("data_type") != "struct")
        .join(object_fields_df, "path", "left_semi")
    )

    def is_nested_under(path: Column) -> Column:
        is_ancestor = transform(
            "steps",
            lambda _, depth: (depth > 0)
            & (to_dotted_path(F.slice("steps", 1, depth)) == path),
        )
        return col("path").startswith(path) & array_contains(is_ancestor, True)

    # Safe to collect: these are a subset of the schema's fields, which must all fit in one catalog entry.
    conflicting_paths = lit([row.path for row in conflicts_df.collect()]).cast(
        "array<string>"
    )
    pruned_df = fields_df.filter(~exists(conflicting_paths, is_nested_under))
    return (
        pruned_df.drop("kind").distinct().join(_resolve_path_types(pruned_df), "path")
    )


def build_table_schema(fields_df: DataFrame) -> StructType:
    """Build a Spark schema from the discovered fields, deduplicating names that differ only in case."""
    rows = (
        fields_df.filter(size("steps") <= _MAX_STRUCT_DEPTH)
        .select("steps", "data_type")
        .distinct()
        .collect()
    )
    children = defaultdict(dict)
    for row in sorted(rows):
        children[tuple(row.steps[:-1])][row.steps[-1].lower()] = row

    def build_struct(field_rows: Iterable[Row]) -> StructType:
        return StructType(
            [StructField(row.steps[-1], resolve_type(row)) for row in field_rows]
        )

    def resolve_type(row: Row) -> DataType:
        nested_fields = children.get(tuple(row.steps))
        return (
            build_struct(nested_fields.values())
            if nested_fields
            else _LEAF_TYPES.get(row.data_type, StringType())
        )

    # A table needs at least one column, so fall back to the corrupt record column if no fields were found.
    return (
        build_struct(children[()].values())
        if rows
        else StructType().add("_corrupt_record", "string")
    )


def _resolve_path_types(fields_df: DataFrame) -> DataFrame:
    def has_only_types(*json_types: str) -> Column:
        return bool_and(when(col("kind") != "null", col("kind").isin(*json_types)))

    data_type = first_matching_label(
        "string",
        bigint=has_only_types("integer"),
        double=has_only_types("integer", "number"),
        boolean=has_only_types("boolean"),
        struct=has_only_types("object"),
        array=has_only_types("array"),
    )
    return fields_df.groupBy("path").agg(data_type.alias("data_type"))
