"""Detect well-formed amounts that are outliers for their currency and category.

Amounts are roughly log-normal, so the expected range is the mean log amount plus or minus a few standard
deviations. Refunds use their absolute value, and zero totals are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    stddev_samp,
    when,
)

from lakeweir.operators.joins import lookup_join

EXPENSE_COLUMNS = ("currency", "category", "total", "spent_at")
_GROUP_COLUMNS = ["currency", "category"]


def fit_limits(
    expenses: DataFrame, num_stddevs: float = 3.0, min_rows: int = 10
) -> DataFrame:
    """Compute the ``usual_low`` and ``usual_high`` limits per currency and category.

    Limits are null for groups with fewer than ``min_rows`` rows or only one distinct amount.
    """
    abs_total = F.abs("total")
    log_mean = avg(log(abs_total))
    log_margin = num_stddevs * stddev_samp(log(abs_total))
    has_enough_data = (count("*") >= min_rows) & (F.min(abs_total) < F.max(abs_total))
    return (
        expenses.filter(abs_total > 0)
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count("*").alias("training_rows"),
            when(has_enough_data, exp(log_mean - log_margin)).alias("usual_low"),
            when(has_enough_data, exp(log_mean + log_margin)).alias("usual_high"),
        )
    )


def flag_outliers(expenses: DataFrame, limits: DataFrame) -> DataFrame:
    """Join nonzero expenses to their limits and add an ``unusual`` flag, which is false if there are no limits."""
    abs_total = F.abs("total")
    is_outlier = coalesce(
        ~abs_total.between(col("usual_low"), col("usual_high")), lit(False)
    )
    with_limits = lookup_join(expenses.filter(abs_total > 0), limits, _GROUP_COLUMNS)
    return with_limits.fillna({"training_rows": 0}).withColumn("unusual", is_outlier)
