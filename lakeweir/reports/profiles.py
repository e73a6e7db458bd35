"""What the records look like: their values, their fields over time, and how late they arrive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    inline,
    length,
    map_entries,
    min_by,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StructType,
)

from lakeweir.feeds import Feed
from lakeweir.functions import json_text, utc
from lakeweir.functions.columns import first_matching_label
from lakeweir.operators.sequences import (
    Sequences,
    running_max,
    remaining_sum,
    running_sum,
)
from lakeweir.sources.json_lines import parse_lines

LATE_ARRIVAL_THRESHOLD = timedelta(days=1)
_JSON_TYPES = {
    NumericType: "number",
    BooleanType: "boolean",
    StructType: "object",
    MapType: "object",
    ArrayType: "array",
}


def profile_text_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Exact statistics of each text field that has a rule, for valid and for rejected records.

    All measures come from one table of value counts, in which a dominant value is a single row.
    """
    types = dict(records.dtypes)
    fields = [rule.field for rule in feed.rules if types[rule.field] == "string"]
    routed = records.select(
        first_matching_label("rejected", valid=feed.is_valid).alias("route"), *fields
    )
    counted = (
        routed.unpivot("route", fields, "field", "value")
        .groupBy("route", "field", "value")
        .count()
    )

    value, count = col("value"), col("count")
    return counted.groupBy("route", "field").agg(
        F.sum(count).alias("records"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("nulls"),
        F.sum(when(value == "", count).otherwise(0)).alias("empties"),
        F.count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
    )


def detect_schema_drift(lines: DataFrame, declared: StructType) -> DataFrame:
    """When each top-level field was seen with each JSON type, and whether that is as declared.

    ``lines`` also carries each line's ``object_key`` and that file's ``last_modified``.
    """
    types = map_entries(
        transform_values("members", lambda _, value: json_text.json_type(value))
    )
    layouts = (
        parse_lines(lines)
        .groupBy("object_key", "last_modified", types.alias("layout"))
        .count()
    )
    seen = (
        layouts.select(
            "object_key",
            "last_modified",
            "count",
            inline("layout").alias("field", "json_type"),
        )
        .groupBy("field", "json_type")
        .agg(
            F.sum("count").alias("records"),
            count_distinct("object_key").alias("files"),
            F.min("last_modified").alias("first_seen"),
            F.max("last_modified").alias("last_seen"),
        )
    )
    expected = coalesce(
        *[
            when(col("field") == each.name, _json_type(each.dataType))
            for each in declared
        ]
    )
    finding = first_matching_label(
        "wrong_type",
        undeclared=expected.isNull(),
        ok=col("json_type").isin(expected, "null"),
    )
    return seen.withColumn("finding", finding)


def arrival_lag(
    versions: DataFrame, late_after: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Per UTC delivery day, how long after their update expense records came, with exact quantiles.

    A record is out of order if a later version of its expense was delivered before it. Neither a busy
    expense nor a busy day is gathered in one task.
    """
    arrivals = versions.groupBy("expense_id", "delivered_at", "updated_at").count()
    # Versions that arrive together are scanned oldest first, so they do not overtake each other.
    in_order = Sequences.of(arrivals, ["expense_id"], ["delivered_at", "updated_at"])
    compared = in_order.add(newest=running_max("updated_at")).rows
    lags = compared.groupBy(
        utc.to_date("delivered_at").alias("day"),
        utc.seconds_between("updated_at", "delivered_at").alias("lag"),
    ).agg(
        F.sum("count").alias("records"),
        F.sum(when(col("newest") > col("updated_at"), col("count")).otherwise(0)).alias(
            "overtaken"
        ),
    )
    ranked = Sequences.of(lags, ["day"], ["lag"]).add(
        up_to=running_sum("records"), above=remaining_sum("records")
    )
    lag, up_to = col("lag"), col("up_to")

    def percentile(percent: int) -> Column:
        return F.min(when(up_to * 100 >= (up_to + col("above")) * percent, lag))

    return ranked.rows.groupBy("day").agg(
        F.sum("records").alias("records"),
        F.sum(
            when(lag > late_after.total_seconds(), col("records")).otherwise(0)
        ).alias("late_records"),
        F.sum("overtaken").alias("out_of_order"),
        percentile(50).alias("median_lag_s"),
        percentile(99).alias("p99_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )


def _json_type(data_type: DataType) -> str:
    return next(
        (name for kind, name in _JSON_TYPES.items() if isinstance(data_type, kind)),
        "string",
    )
