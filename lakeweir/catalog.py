"""Manage external tables in the session catalog. These helpers never list or modify a table's data files."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeweir.functions.columns import quoted
from lakeweir.storage import StoragePath


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table."""

    schema: StructType
    location: str | None
    is_external: bool
    file_format: str | None = "parquet"


def describe_table(spark: SparkSession, name: str) -> TableMetadata | None:
    if not spark.catalog.tableExists(name):
        return None
    details = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    schema = StructType.fromDDL(
        _type_to_ddl({"name": "struct", "fields": details["columns"]})
    )
    location = details.get("location")
    qualified_location = location and str(StoragePath(spark, location))
    provider = details.get("provider")
    return TableMetadata(
        schema,
        qualified_location,
        details["type"] == "EXTERNAL",
        provider and provider.lower(),
    )


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    partition_by: str | None = None,
    **options: str,
) -> None:
    """Register an external table at ``location``, replacing any external table with the same name."""
    if existing := describe_table(spark, name):
        if not existing.is_external:
            raise ValueError(
                f"{name} is not an external table; declaring it again would drop its data"
            )
        spark.sql(f"DROP TABLE {name}")
    options["path"] = str(StoragePath(spark, location))
    options_sql = ", ".join(
        f"{key} {_sql_literal(value)}" for key, value in options.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
    )
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING {file_format} OPTIONS ({options_sql}) {partition_clause}"
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_literal(StoragePath(spark, location))}"
        )


def set_location(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_literal(location)}")


def set_option(spark: SparkSession, name: str, option: str, value: str) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET SERDEPROPERTIES ({_sql_literal(option)} = {_sql_literal(value)})"
    )
    spark.catalog.refreshTable(name)


def add_columns(spark: SparkSession, name: str, columns: StructType) -> None:
    if columns.fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns.toNullable().toDDL()})")


def add_partitions(
    spark: SparkSession, name: str, partition_by: str, values: list[str]
) -> None:
    if values:
        partition_specs = " ".join(
            f"PARTITION ({quoted(partition_by)} = {_sql_literal(value)})"
            for value in values
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")


def _type_to_ddl(type_info: dict) -> str:
    """Convert a type reported by ``DESCRIBE ... AS JSON`` to a DDL string."""
    match type_info["name"]:
        case "struct":
            fields = [
                f"{quoted(field['name'])}: {_type_to_ddl(field['type'])}"
                for field in type_info["fields"]
            ]
            return f"struct<{', '.join(fields)}>"
        case "array":
            return f"array<{_type_to_ddl(type_info['element_type'])}>"
        case "map":
            return f"map<{_type_to_ddl(type_info['key_type'])}, {_type_to_ddl(type_info['value_type'])}>"
        case "decimal":
            return f"decimal({type_info['precision']}, {type_info['scale']})"
        case "char" | "varchar":
            return "string"
        case type_name:
            return type_name


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
