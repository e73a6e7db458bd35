"""Reports for troubleshooting rejected records: rule failures, invalid value patterns, fix requests and samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    find_in_set,
    lit,
    row_number,
    sha2,
    sort_array,
    split,
    when,
)

from lakeweir.feeds import Feed
from lakeweir.functions import utc, values
from lakeweir.functions.columns import first_matching_label
from lakeweir.jobs.validation import FAILED_RULES, rejected_records
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.rules import failed_rule_names, not_null
from lakeweir.storage import materialize


def daily_failures(records: DataFrame, feed: Feed) -> DataFrame:
    """Count failures per rule and UTC delivery day.

    Records are pre-aggregated by validation result, so only the aggregated rows are exploded per rule.
    """
    results = records.select(
        utc.to_date("delivered_at").alias("day"),
        feed.failed_rules.alias(FAILED_RULES),
        failed_rule_names(not_null(rule.field) for rule in feed.rules).alias(
            "null_fields"
        ),
        "file_key",
    )
    failed_file_key = when(col(FAILED_RULES) != "", col("file_key")).alias("file_key")
    result_counts = results.groupBy(
        "day", FAILED_RULES, "null_fields", failed_file_key
    ).count()

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    rule_name = col("rule")
    has_failed = find_in_set(rule_name, FAILED_RULES) > 0
    return (
        result_counts.withColumn(
            "rule", explode(lit([feed_rule.field for feed_rule in feed.rules]))
        )
        .groupBy("day", "rule")
        .agg(
            F.sum("count").alias("records"),
            count_records_if(has_failed).alias("failed"),
            count_records_if(find_in_set(rule_name, "null_fields") > 0).alias(
                "failed_null"
            ),
            count_records_if(col(FAILED_RULES) == rule_name).alias("failed_alone"),
            count_distinct(when(has_failed, col("file_key"))).alias("files"),
        )
    )


def invalid_value_patterns(
    records: DataFrame, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    """Group the invalid values of ``fields`` by format pattern, e.g. ``12,50`` and ``7,1`` both map to ``9,9``."""
    invalid_values = [
        when(~rule.holds(), rule.value()).alias(rule.field)
        for rule in feed.rules
        if rule.field in fields
    ]
    failures = records.select("delivered_at", *invalid_values).unpivot(
        "delivered_at", None, "rule", "value"
    )
    return (
        failures.dropna(subset="value")
        .groupBy("rule", values.shape("value").alias("shape"))
        .agg(
            count("*").alias("records"),
            F.min("value").alias("example"),
            F.min("delivered_at").alias("first_seen"),
            F.max("delivered_at").alias("last_seen"),
        )
    )


def build_fix_requests(records: DataFrame, feed: Feed, id_field: str) -> DataFrame:
    """Build one request per ID with rejected records, marked ``fixed`` if a valid record followed the last reject."""
    records_with_id = records.filter(col(id_field) != "")
    # The set holds combinations of rule names, so its size does not depend on the number of records.
    all_failed_rules = split(array_join(collect_set(FAILED_RULES), ","), ",")
    requests = materialize(
        rejected_records(records_with_id, feed)
        .groupBy(id_field)
        .agg(
            count("*").alias("rejected_records"),
            F.min("delivered_at").alias("first_rejected_at"),
            F.max("delivered_at").alias("last_rejected_at"),
            array_join(sort_array(array_distinct(all_failed_rules)), ",").alias(
                FAILED_RULES
            ),
        )
    )
    valid_records = records_with_id.filter(feed.is_valid).select(
        id_field, "delivered_at"
    )
    fixes = (
        lookup_join(
            valid_records,
            requests.select(id_field, "last_rejected_at"),
            [id_field],
            "inner",
        )
        .filter(col("delivered_at") > col("last_rejected_at"))
        .groupBy(id_field)
        .agg(F.min("delivered_at").alias("fixed_at"))
    )
    status = first_matching_label("fixed", open=col("fixed_at").isNull())
    return requests.join(fixes, id_field, "left").withColumn("status", status)


def sample_per_rule(records: DataFrame, feed: Feed, size: int = 20) -> DataFrame:
    """Deterministically sample up to ``size`` rejected records per ``rule`` by hashing file key and line number.

    Spark keeps only each task's top ``size`` rows per rule before the shuffle, so no single task receives all
    of a rule's rejected records.
    """
    failures = rejected_records(records, feed).withColumns(
        {
            "draw": sha2(concat_ws(":", "file_key", "line_no"), 256),
            "rule": explode(split(FAILED_RULES, ",")),
        }
    )
    sample_rank = row_number().over(
        Window.partitionBy("rule").orderBy("draw", "file_key", "line_no")
    )
    return (
        failures.withColumn("sample_no", sample_rank)
        .filter(col("sample_no") <= size)
        .drop("draw")
    )
