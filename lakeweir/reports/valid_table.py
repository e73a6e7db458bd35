"""Queries on a published valid table, where amounts are still the raw strings sent by the source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    regexp_replace,
    when,
)

from lakeweir.functions.columns import quoted


def preview(spark: SparkSession, table_name: str, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary records. Spark stops scanning once it reaches the limit."""
    return spark.table(table_name).limit(num_rows)


def total_amount(
    spark: SparkSession, table_name: str, field: str = "total"
) -> DataFrame:
    """Return the sum of an amount field and the record count for the whole table."""
    return spark.table(table_name).agg(
        sum_of_amounts(col(field)).alias("sum_total_amt"),
        count("*").alias("valid_records"),
    )


def sum_of_amounts(amount: Column) -> Column:
    """Sum decimal strings and return a double, or null if there are no values.

    Validation allows more digits than a decimal can hold, so each amount is split in two. The part below one
    billion is summed exactly, to 16 decimal places, and the billions are summed as doubles. This keeps very large
    amounts from rounding away the cents during aggregation.
    """
    amount_pattern = r"\A([+-]?)([0-9]*?)([0-9]{0,9}(?:\.[0-9]*)?)\n?\z"
    billions = regexp_replace(amount, amount_pattern, r"$1\0$2e9").try_cast("double")
    remainder = regexp_replace(amount, amount_pattern, "$1$3").try_cast(
        "decimal(28,16)"
    )
    return F.sum(billions) + F.sum(remainder).cast("double")


def column_history(
    records: DataFrame, columns: Sequence[str], load_number: Column
) -> DataFrame:
    """Return each column's non-null row count and the first load that populated it, omitting all-null columns."""
    non_null_columns = array(
        *[when(col(quoted(name)).isNotNull(), name) for name in columns]
    )
    column_set_counts = records.groupBy(
        array_compact(non_null_columns).alias("filled"), load_number.alias("load")
    ).count()
    return (
        column_set_counts.select(
            explode("filled").alias("column_name"), "load", "count"
        )
        .groupBy("column_name")
        .agg(F.min("load").alias("first_load"), F.sum("count").alias("non_null_rows"))
        .withColumn("table_rows", records.agg(count("*")).scalar())
    )
