"""Forecast daily file counts per source to help detect missing or excess deliveries.

A forecast is the source's weekday baseline, scaled by the ratio of its recent volume to that baseline.
All steps after the first aggregation operate on one row per source and day.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from lakeweir.functions import keys, utc

RECENT_DAYS = 28
_MIN_WEEKS_TO_TRIM = 5
# Expected file count at which growth gets half weight. This damps noise from low-volume sources.
_GROWTH_DAMPING = 200.0


def daily_counts(
    deliveries: DataFrame, allow_list: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count ``actual`` deliveries per allowed source and UTC ``day`` in an inclusive range, filling gaps with 0."""
    counts = deliveries.groupBy(
        keys.source_id().alias("source_id"), utc.to_date("event_time").alias("day")
    ).agg(count("*").alias("actual"))
    days = explode(sequence(lit(start_date), lit(end_date)))
    date_spine = allow_list.select("source_id").distinct().withColumn("day", days)
    return date_spine.join(counts, ["source_id", "day"], "left").fillna({"actual": 0})


def fit(history: DataFrame) -> DataFrame:
    """Fit a ``forecast`` for each source and ``weekday`` from daily counts.

    Given enough history, each weekday's highest and lowest counts are excluded so that a single spike or
    outage does not distort the baseline.
    """
    counts = history.withColumn("weekday", weekday("day"))
    num_weeks = count("*")
    trimmed_mean = try_divide(
        F.sum("actual") - F.min("actual") - F.max("actual"), num_weeks - 2
    )
    weekday_baselines = counts.groupBy("source_id", "weekday").agg(
        when(num_weeks >= _MIN_WEEKS_TO_TRIM, trimmed_mean)
        .otherwise(avg("actual"))
        .alias("usual")
    )

    baseline = col("usual")
    clipped_count = least(greatest("actual", baseline * 0.5), baseline * 1.5)
    growth = (
        counts.filter(
            col("day") > date_sub(history.agg(F.max("day")).scalar(), RECENT_DAYS)
        )
        .join(weekday_baselines, ["source_id", "weekday"])
        .groupBy("source_id")
        .agg(
            (
                (F.sum(clipped_count) + _GROWTH_DAMPING)
                / (F.sum(baseline) + _GROWTH_DAMPING)
            ).alias("growth")
        )
    )
    return weekday_baselines.join(growth, "source_id").select(
        "source_id", "weekday", F.round(baseline * col("growth"), 3).alias("forecast")
    )


def predict(source_days: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``forecast`` for each ``source_id`` and ``day``, defaulting to 0 if the model has no match."""
    forecast = source_days.withColumn("weekday", weekday("day")).join(
        model, ["source_id", "weekday"], "left"
    )
    return forecast.select(
        *source_days.columns, coalesce("forecast", lit(0.0)).alias("forecast")
    )
