"""The Gold layer: spending reports. Sums are exact, and amounts are never aggregated across currencies."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from lakeweir.functions import utc
from lakeweir.functions.columns import first_matching_label
from lakeweir.functions.values import MONEY_SUM_TYPE, money_sum
from lakeweir.jobs.silver import VERSION_ORDER
from lakeweir.lake import Lake
from lakeweir.operators.sequences import Sequences, remaining_sum, running_sum

TRAILING_PERIOD = timedelta(days=7)


def build_global_report(reconciled_df: DataFrame) -> DataFrame:
    """Roll up spending by currency, month and category. ``level`` distinguishes subtotals from null groups."""
    group_columns = ["currency", "month", "category"]
    match_status = col("link")
    level = first_matching_label(
        "category", currency=grouping("month") == 1, month=grouping("category") == 1
    )
    report_df = (
        reconciled_df.withColumn("month", utc.format_month("spent_at"))
        .groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            level.alias("level"),
            count("*").alias("transactions"),
            money_sum("amount").alias("total_amount"),
            money_sum(when(match_status == "card_only", col("amount"))).alias(
                "unclaimed_amount"
            ),
            count_if(match_status == "mismatch").alias("mismatches"),
            count_distinct("card").alias("cards"),
        )
    )
    return report_df.select("level", *report_df.drop("level").columns)


def recoverable_tax(expenses_df: DataFrame) -> DataFrame:
    """Sum paid and recoverable tax by month, currency and category, rounding each expense's share to cents."""
    tax = col("total") - col("total_without_tax")
    recoverable_tax = F.round(col("tax_share").cast("decimal(5,4)") * tax, 2)
    return expenses_df.groupBy(
        utc.format_month("spent_at").alias("month"), "currency", "category"
    ).agg(
        count("*").alias("expenses"),
        money_sum("total").alias("gross"),
        money_sum("total_without_tax").alias("net"),
        money_sum(tax).alias("tax"),
        money_sum(recoverable_tax).alias("recoverable_tax"),
    )


def compute_restatement(versions_df: DataFrame, reported_at: datetime) -> DataFrame:
    """Compute how later deliveries changed the totals of the months closed as of ``reported_at``.

    A single aggregation finds both the reported and the current state of each expense. An expense
    whose month or currency changed counts as removed from one group and added to another.
    """
    group_key = struct(utc.format_month("spent_at").alias("month"), "currency")
    state = when(~col("deleted"), struct(group_key.alias("group"), "total"))
    sort_key = struct(*VERSION_ORDER)
    states_df = versions_df.groupBy("expense_id").agg(
        max_by(
            state,
            when(col("delivered_at") < utc.timestamp_literal(reported_at), sort_key),
        ).alias("reported"),
        max_by(state, sort_key).alias("current"),
    )

    def get_total_in_group(state_column: str) -> Column:
        return when(
            col(f"{state_column}.group") == col("group"), col(f"{state_column}.total")
        )

    reported_total = get_total_in_group("reported")
    current_total = get_total_in_group("current")
    new_group_key = when(
        ~col("current.group").eqNullSafe(col("reported.group")), col("current.group")
    )
    return (
        states_df.withColumn("group", explode(array("reported.group", new_group_key)))
        .filter(
            col("group.month") < utc.format_month(utc.timestamp_literal(reported_at))
        )
        .groupBy("group.month", "group.currency")
        .agg(
            money_sum(reported_total).alias("reported_total"),
            money_sum(current_total).alias("current_total"),
            count_if(reported_total.isNull()).alias("added"),
            count_if(current_total.isNull()).alias("removed"),
            count_if(reported_total != current_total).alias("changed"),
        )
    )


def build_card_statements(transactions_df: DataFrame) -> DataFrame:
    """Return each card transaction with the month-to-date and trailing seven-day sums for its card and currency.

    Each transaction emits one event that adds its amount and another that subtracts it seven days later. This
    turns the trailing sum into a running total, which can be split across tasks when a card is a hot key.
    """
    amount, is_spend = col("amount"), col("spent")
    spend_event = struct(col("spent_at").alias("at"), lit(True).alias("spent"))
    expiry_event = struct(
        utc.add_interval("spent_at", TRAILING_PERIOD).alias("at"),
        lit(False).alias("spent"),
    )
    events_df = (
        transactions_df.dropna(subset="card")
        .select(
            "transaction_id",
            "card",
            "currency",
            "amount",
            inline(array(spend_event, expiry_event)),
        )
        .withColumn("month", utc.format_month("at"))
    )
    totals = Sequences.of(
        events_df, ["card", "currency"], ["at", "spent", "transaction_id"]
    ).add(
        trailing=running_sum(when(is_spend, amount).otherwise(-amount)),
        rest_of_instant=remaining_sum(amount, within=["at"]),
        month_to_date=running_sum(when(is_spend, amount), within=["month"]),
    )
    return totals.rows.filter(is_spend).select(
        "transaction_id",
        "card",
        "currency",
        col("at").alias("spent_at"),
        "amount",
        col("month_to_date").cast(MONEY_SUM_TYPE),
        (col("trailing") + col("rest_of_instant"))
        .cast(MONEY_SUM_TYPE)
        .alias("last_7_days"),
    )


def publish_global_report(reconciled_df: DataFrame, lake: Lake) -> DataFrame:
    return lake.gold("GlobalReport").replace(build_global_report(reconciled_df))


def publish_recoverable_tax(expenses_df: DataFrame, lake: Lake) -> DataFrame:
    return lake.gold("RecoverableTax").replace(recoverable_tax(expenses_df))
