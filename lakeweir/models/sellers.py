"""Entity resolution for seller and merchant names.

Spellings that differ only in case, spacing, accents, legal form or trailing details share a match key. Keys
are then linked using two signals: the card feed truncates names to a fixed width, and an expense and its card
transaction refer to the same business. Only these candidate pairs are compared, avoiding an all-pairs join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    left,
    length,
    levenshtein,
    lit,
    lower,
    percentile_approx,
    upper,
    when,
)

from lakeweir.feeds import CARDS, EXPENSES
from lakeweir.functions import names
from lakeweir.operators.graphs import find_connected_components
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.versions import last_per_key
from lakeweir.storage import materialize

MAX_EDIT_DISTANCE = 2
# Dissimilar names are linked if they share at least this many transactions and over half of the merchant's total.
MIN_SHARED_TRANSACTIONS = 3


def standardize_names(raw_expenses: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Return each ``spelling`` per source with its ``records`` count and its business's ``standard_name``.

    The standard name is the most frequent manually entered name, with mixed-case names taking priority.
    Card feed names are the fallback.
    """
    spellings = materialize(_distinct_spellings(raw_expenses, raw_cards))
    pair_counts = materialize(
        _count_shared_transactions(raw_expenses, raw_cards, spellings)
    )
    merchant_matches = materialize(_match_merchants_to_sellers(spellings, pair_counts))
    edges = merchant_matches.toDF("a", "b").unionByName(
        _find_typo_links(pair_counts, merchant_matches)
    )
    clustered = lookup_join(
        spellings, find_connected_components(edges).toDF("key", "business"), ["key"]
    )
    clustered = clustered.withColumn("business", coalesce("business", "key"))

    name = col("name")
    candidates = clustered.groupBy("business", name.alias("standard_name")).agg(
        bool_or((name != upper(name)) & (name != lower(name))).alias("mixed_case"),
        F.sum(when(_is_manually_entered(), col("records"))).alias("typed"),
        F.sum("records").alias("records"),
        F.max(-length(name)).alias("brevity"),
    )
    ranking_columns = ["mixed_case", "typed", "records", "brevity", "standard_name"]
    standard_names = last_per_key(
        candidates, ["business"], ranking_columns, ["standard_name"]
    )
    return lookup_join(clustered, standard_names, ["business"]).select(
        "source_id", "spelling", "records", "standard_name"
    )


def _is_manually_entered() -> Column:
    return col("source_id") == EXPENSES.source_id


def _distinct_spellings(raw_expenses: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Reduce records to the much smaller set of distinct spellings, with a cleaned ``name`` and match ``key``."""
    sellers = raw_expenses.select(
        lit(EXPENSES.source_id).alias("source_id"), col("seller").alias("spelling")
    )
    merchants = raw_cards.select(
        lit(CARDS.source_id).alias("source_id"), col("merchant").alias("spelling")
    )
    return (
        sellers.unionByName(merchants)
        .filter(col("spelling").rlike(r"[^\s\p{Z}]"))
        .groupBy("source_id", "spelling")
        .agg(count("*").alias("records"))
        .withColumn("name", names.clean_display_name("spelling"))
        .withColumn("key", names.build_match_key("name"))
    )


def _count_shared_transactions(
    raw_expenses: DataFrame, raw_cards: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Count the ``transactions`` shared by each pair of ``seller`` and ``merchant`` match keys."""
    charges = raw_cards.filter(col("transactionid") != "").dropna(subset="merchant")
    charges = last_per_key(
        charges, ["transactionid"], ["delivered_at", "merchant"], ["merchant"]
    )
    claims = raw_expenses.select(
        col("cardtransactionid").alias("transactionid"), "seller"
    )
    claims = claims.filter(col("transactionid") != "").distinct()
    pairs = (
        lookup_join(claims, charges, ["transactionid"], "inner")
        .groupBy("seller", "merchant")
        .count()
    )
    for side, source_filter in (
        ("seller", _is_manually_entered()),
        ("merchant", ~_is_manually_entered()),
    ):
        side_keys = spellings.filter(source_filter).select(
            col("spelling").alias(side), "key"
        )
        pairs = (
            lookup_join(pairs, side_keys, [side], "inner")
            .withColumn(side, col("key"))
            .drop("key")
        )
    return pairs.groupBy("seller", "merchant").agg(F.sum("count").alias("transactions"))


def _match_merchants_to_sellers(
    spellings: DataFrame, pair_counts: DataFrame
) -> DataFrame:
    """Match each ``merchant`` to at most one ``seller``, so a truncated name never merges two businesses."""
    merchants = spellings.filter(~_is_manually_entered())
    truncation_width = merchants.agg(
        percentile_approx(length("spelling"), 0.99)
    ).scalar()
    truncation_matches = (
        spellings.filter(_is_manually_entered())
        .withColumn("printed", left("name", truncation_width))
        .select(
            names.build_match_key("printed").alias("merchant"),
            col("key").alias("seller"),
            "records",
        )
        .join(
            merchants.select(col("key").alias("merchant")).distinct(),
            "merchant",
            "left_semi",
        )
    )

    seller = col("seller")
    merchant = col("merchant")
    transactions = col("transactions")
    totals = pair_counts.groupBy("merchant").agg(
        F.sum(transactions).alias("of_merchant")
    )
    has_enough_support = (transactions >= MIN_SHARED_TRANSACTIONS) & (
        2 * transactions > col("of_merchant")
    )
    transaction_matches = lookup_join(pair_counts, totals, ["merchant"]).filter(
        has_enough_support
        | seller.startswith(merchant)
        | _within_edit_distance(seller, merchant)
    )
    candidates = truncation_matches.unionByName(
        transaction_matches, allowMissingColumns=True
    ).withColumn("same", seller == merchant)
    return last_per_key(
        candidates,
        ["merchant"],
        ["same", "transactions", "records", "seller"],
        ["seller"],
    )


def _find_typo_links(pair_counts: DataFrame, merchant_matches: DataFrame) -> DataFrame:
    """Link each seller to the sellers matched to its transactions' merchants, if within ``MAX_EDIT_DISTANCE``."""
    pairs = lookup_join(
        pair_counts,
        merchant_matches.withColumnRenamed("seller", "meant"),
        ["merchant"],
        "inner",
    )
    return (
        pairs.filter(_within_edit_distance(col("seller"), col("meant")))
        .select("seller", "meant")
        .toDF("a", "b")
    )


def _within_edit_distance(a: Column, b: Column) -> Column:
    return levenshtein(a, b, MAX_EDIT_DISTANCE) >= 0
