"""Approximate aggregations using fixed-size sketches, which are built per task and merged without a large shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    substring_index,
)

from lakeweir.functions import utc
from lakeweir.functions.columns import null_if_empty
from lakeweir.functions.values import MONEY_TYPE

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a normalized rank error below 0.05%, at 99% confidence.
_KLL_SIZE = 8192
_NUM_SALT_BUCKETS = 512


def daily_distinct_sketches(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Compute the record count and a HyperLogLog sketch of each field's non-empty values per UTC delivery day.

    ``fields`` maps each sketch column name to its source field.
    """
    partial_sketches = (
        _salt_by_partition(records)
        .groupBy(utc.to_date("delivered_at").alias("day"), "lane")
        .agg(
            count("*").alias("records"),
            *[
                hll_sketch_agg(null_if_empty(field), _HLL_LOG_REGISTERS).alias(name)
                for name, field in fields.items()
            ],
        )
    )
    union_aggs = [hll_union_agg(name).alias(name) for name in fields]
    return partial_sketches.groupBy("day").agg(
        F.sum("records").alias("records"), *union_aggs
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, per month and overall (``all``) using only the daily sketches.

    A day may have several rows, so the sketches of each new load can simply be appended.
    """
    day = col("day").cast("string")
    periods = explode(array(day, substring_index(day, "-", 2), lit("all")))
    sketch_columns = daily_sketches.drop("day", "records").columns
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_columns
    ]
    by_period = daily_sketches.withColumn("period", periods).groupBy("period")
    return by_period.agg(F.sum("records").alias("records"), *estimates)


def estimate_amount_quantiles(
    versions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the count, minimum, maximum and approximate quantiles of ``total`` by currency and category.

    The sketch stores integer cents, so every estimate exactly matches an observed total, however large.
    """
    cents = (col("total") * 100).cast("long")
    partial_sketches = (
        _salt_by_partition(versions.select("currency", "category", "total"))
        .groupBy("currency", "category", "lane")
        .agg(
            count("*").alias("records"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
            kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("currency", "category").agg(
        F.sum("records").alias("records"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
        kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
    )

    def estimate_quantile(percent: int) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))
        return (estimate.cast("decimal(18,0)") / 100).cast(MONEY_TYPE)

    return merged_sketches.withColumns(
        {f"p{percent}": estimate_quantile(percent) for percent in percentiles}
    ).drop("sketch")


def find_frequent_values(
    records: DataFrame, fields: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find and count string field values that occur in at least a ``min_support`` fraction of all records.

    The first pass finds a few candidates per field with fixed-size counters, and the second counts only
    those candidates. There are no false negatives, and the long tail of rare values is never shuffled.
    """
    # freqItems keeps every value above its support, and at most 1 / support values: few enough to broadcast.
    # A single task merges all counters, so coalesce to one partition per core rather than one per input split.
    coalesced = records.coalesce(records.sparkSession.sparkContext.defaultParallelism)
    candidates = (
        coalesced.freqItems(list(fields), support=min_support * 0.8)
        .toDF(*fields)
        .unpivot([], list(fields), "field", "values")
        .select("field", explode("values").alias("value"))
    )
    candidate_counts = (
        records.unpivot([], list(fields), "field", "value")
        .join(broadcast(candidates), ["field", "value"], "left_semi")
        .groupBy("field", "value")
        .agg(count("*").alias("records"))
    )
    total_count = records.agg(count("*")).scalar()
    return candidate_counts.filter(
        col("records") >= total_count * lit(min_support).cast("decimal(10,9)")
    )


def _salt_by_partition(df: DataFrame) -> DataFrame:
    """Salt rows by partition ID, so a group's sketches are merged in two stages rather than by a single task."""
    return df.withColumn("lane", spark_partition_id() % _NUM_SALT_BUCKETS)
