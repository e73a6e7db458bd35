"""Reconciliation: match expenses to card transactions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, lit, struct, when

from lakeweir.functions import utc
from lakeweir.functions.columns import first_matching_label
from lakeweir.lake import Lake
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.sequences import (
    Sequences,
    next_non_null,
    previous_non_null,
    running_sum,
)

# Columns that :func:`reconcile_expenses` requires from each source, in addition to its id.
EXPENSE_COLUMNS = (
    "transaction_id",
    "card",
    "spent_at",
    "currency",
    "category",
    "seller",
    "total",
)
CARD_COLUMNS = ("card", "spent_at", "currency", "merchant", "amount")
MATCH_WINDOW = timedelta(hours=72)
_PURCHASE_JOIN_KEYS = ["card", "currency", "amount"]
# Tie-break order for events with the same timestamp, which makes both window bounds inclusive.
_OPENS, _CHARGE, _EXPENSE, _CLOSES = range(4)


def reconcile_expenses(expenses_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Join each current expense to the card transaction it references, and append unmatched transactions.

    ``link`` holds the match status. Uses a left join plus an anti join, because Spark cannot split a
    skewed key in a full outer join. The many expenses without a transaction id skip the shuffle entirely.
    """
    has_transaction_id = col("transaction_id").isNotNull()
    charges_df = transactions_df.select(
        "transaction_id",
        col("currency").alias("card_currency"),
        col("amount").alias("card_amount"),
    )
    joined_df = lookup_join(
        expenses_df.filter(has_transaction_id), charges_df, ["transaction_id"]
    )
    match_status = first_matching_label(
        "mismatch",
        expense_only=~has_transaction_id,
        card_missing=col("card_amount").isNull(),
        matched=col("currency").eqNullSafe(col("card_currency"))
        & (col("total") == col("card_amount")),
    )
    expense_rows_df = joined_df.unionByName(
        expenses_df.filter(~has_transaction_id), allowMissingColumns=True
    ).select(
        "expense_id",
        "transaction_id",
        match_status.alias("link"),
        "card",
        "spent_at",
        "currency",
        "category",
        "seller",
        col("total").alias("amount"),
        "card_amount",
    )
    card_only_df = find_unmatched_transactions(expenses_df, transactions_df).select(
        "transaction_id",
        lit("card_only").alias("link"),
        "card",
        "spent_at",
        "currency",
        col("merchant").alias("seller"),
        "amount",
        col("amount").alias("card_amount"),
    )
    return expense_rows_df.unionByName(card_only_df, allowMissingColumns=True)


def publish_unified(
    expenses_df: DataFrame, transactions_df: DataFrame, lake: Lake
) -> DataFrame:
    return lake.silver("Unified").replace(
        reconcile_expenses(expenses_df, transactions_df)
    )


def find_unmatched_transactions(
    expenses_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Return the card transactions that no expense references."""
    return transactions_df.join(
        expenses_df.select("transaction_id").distinct(), "transaction_id", "left_anti"
    )


def propose_transaction_matches(
    expenses_df: DataFrame, transactions_df: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Find the nearest unmatched charge of the same amount for each card expense without a transaction id.

    ``candidates`` counts the charges within ``window`` of the expense, and ``gap_ms`` is the time offset to the
    nearest. Joining on amount would produce a Cartesian product for fixed prices on a high-volume card. Instead,
    expenses and charges are unioned into one event sequence, where a charge is a candidate from ``window`` before
    it until ``window`` after it, so the cost scales with the number of rows rather than pairs.
    """
    unmatched_expenses_df = expenses_df.filter(
        col("transaction_id").isNull() & col("card").isNotNull()
    ).select(
        "expense_id",
        "card",
        "currency",
        col("total").alias("amount"),
        col("spent_at").alias("at"),
        lit(_EXPENSE).alias("point"),
    )
    charges_df = (
        find_unmatched_transactions(expenses_df, transactions_df)
        .dropna(subset=_PURCHASE_JOIN_KEYS)
        .groupBy(*_PURCHASE_JOIN_KEYS, "spent_at")
        .agg(
            count("*").alias("charges"), F.min("transaction_id").alias("transaction_id")
        )
    )

    def build_event(event_type: int, offset: timedelta, sign: int) -> Column:
        event_time = utc.add_interval("spent_at", offset)
        return struct(
            event_time.alias("at"),
            lit(event_type).alias("point"),
            (col("charges") * sign).alias("change"),
        )

    events = array(
        build_event(_OPENS, -window, 1),
        build_event(_CHARGE, timedelta(), 0),
        build_event(_CLOSES, window, -1),
    )
    events_df = charges_df.select(
        *_PURCHASE_JOIN_KEYS, "transaction_id", inline(events)
    )
    events_df = events_df.unionByName(unmatched_expenses_df, allowMissingColumns=True)

    charge = when(col("point") == _CHARGE, struct("at", "transaction_id"))
    sequences = Sequences.of(
        events_df, _PURCHASE_JOIN_KEYS, ["at", "point", "expense_id"]
    ).add(
        candidates=running_sum("change"),
        before=previous_non_null(charge),
        after=next_non_null(charge),
    )

    def build_candidate(direction: str) -> Column:
        gap = utc.millis_between("at", f"{direction}.at")
        return when(
            gap.isNotNull(),
            struct(F.abs(gap), f"{direction}.transaction_id", gap.alias("gap_ms")),
        )

    nearest = when(
        col("candidates") > 0,
        least(build_candidate("before"), build_candidate("after")),
    )
    proposals_df = sequences.rows.filter(col("point") == _EXPENSE).withColumn(
        "nearest", nearest
    )
    return proposals_df.select(
        "expense_id", "candidates", "nearest.transaction_id", "nearest.gap_ms"
    )
