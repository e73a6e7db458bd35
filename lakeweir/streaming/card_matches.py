"""Match streaming expense records to card transactions, regardless of which arrives first."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, struct, when
from pyspark.sql.streaming import StreamingQuery

from lakeweir.feeds import CARDS, EXPENSES
from lakeweir.functions import utc
from lakeweir.lake import Lake
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.sequences import Sequences, next_non_null
from lakeweir.sinks.tables import Table
from lakeweir.storage import materialize
from lakeweir.streaming.batches import start_foreach_batch

MATCH_WINDOW = timedelta(days=7)


def start_matching(
    expenses: DataFrame,
    cards: DataFrame,
    lake: Lake,
    window: timedelta = MATCH_WINDOW,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that matches valid expense and card records on transaction ID.

    Records must be delivered at most ``window`` apart. Read the results with :func:`matches`.
    """
    events_table = lake.operations("TransactionSightings", partition_by="delivery_day")
    matches_table = _matches_table(lake)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        new_events = materialize(
            batch.distinct().withColumn(
                "delivery_day", utc.format_compact_date("delivered_at")
            )
        )
        events = new_events.withColumn("is_new", lit(True))
        if events_table.exists():
            events = events.unionByName(
                _find_candidate_events(events_table, new_events, window).withColumn(
                    "is_new", lit(False)
                )
            )
        matches_table.append(_find_new_matches(events, window), load_id)
        events_table.append(new_events, load_id)

    return start_foreach_batch(
        _transaction_events(expenses, cards),
        write_batch,
        lake.progress("CardMatching"),
        every,
    )


def matches(lake: Lake) -> DataFrame:
    """Return each matched ``(expenseid, transactionid)`` with the earliest time at which both records had arrived."""
    return _earliest(_matches_table(lake).read())


def _transaction_events(expenses: DataFrame, cards: DataFrame) -> DataFrame:
    """Union the valid expense and card events that have a transaction ID. Card events have a null ``expenseid``."""
    expense_events = expenses.filter(EXPENSES.is_valid).select(
        col("cardtransactionid").alias("transactionid"), "delivered_at", "expenseid"
    )
    card_events = cards.filter(CARDS.is_valid).select("transactionid", "delivered_at")
    return expense_events.unionByName(card_events, allowMissingColumns=True).filter(
        col("transactionid") != ""
    )


def _find_candidate_events(
    events_table: Table, new_events: DataFrame, window: timedelta
) -> DataFrame:
    """Return stored events for the batch's transaction IDs, reading only partitions within the match window."""
    start_date, end_date = (
        utc.to_date(utc.add_interval("delivered_at", offset))
        for offset in (-window, window)
    )
    date_ranges = new_events.select(
        start_date.alias("first"), end_date.alias("last")
    ).distinct()
    days = date_ranges.select(explode(sequence("first", "last"))).distinct().collect()
    events_in_range = events_table.read().filter(
        col("delivery_day").isin([f"{day:%Y%m%d}" for (day,) in days])
    )
    return lookup_join(
        events_in_range,
        new_events.select("transactionid").distinct(),
        ["transactionid"],
        "left_semi",
    )


def _find_new_matches(events: DataFrame, window: timedelta) -> DataFrame:
    """Match each expense event to the earliest card event in its window, keeping pairs where either is new.

    A later card event cannot produce an earlier match, so a single scan is enough. This avoids a
    many-to-many join when a transaction has many expenses and many card record versions.
    """
    is_card = col("expenseid").isNull()
    sort_time = when(is_card, col("delivered_at")).otherwise(
        utc.add_interval("delivered_at", -window)
    )
    timeline = Sequences.of(
        events, ["transactionid"], [sort_time, is_card, "expenseid"]
    )
    with_next_card = timeline.add(
        card=next_non_null(when(is_card, struct("delivered_at", "is_new")))
    ).rows
    new_matches = with_next_card.filter(
        ~is_card
        & (col("card.delivered_at") <= utc.add_interval("delivered_at", window))
        & (col("is_new") | col("card.is_new"))
    )
    return _earliest(
        new_matches.withColumn(
            "matched_at", greatest("delivered_at", "card.delivered_at")
        )
    )


def _earliest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("expenseid", "transactionid").agg(
        F.min("matched_at").alias("matched_at")
    )


def _matches_table(lake: Lake) -> Table:
    return lake.silver("CardMatches")
