"""Test models against simple baselines on holdout data and on small cases with known results."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean

import pytest

from lakeweir.models import categories, forecast, sellers
from lakeweir.plans import deliveries, learning, sql
from lakeweir.plans.period import FEBRUARY_CLOSE
from tests.support import at, make_expenses_df, rows, run_sql, values

EXPENSE_SCHEMA = """
    expense_id string, seller string, category string, currency string, total decimal(18,2),
    total_without_tax decimal(18,2)
"""


def test_category_model_beats_most_frequent_per_seller_baseline(spark, sample_dir):
    statement = f"SELECT expense_id, seller, category, spent_at FROM ({sql.load_statement('silver_expenses')})"
    _, expenses = run_sql(statement, sample_dir)
    counts_by_seller = defaultdict(Counter)
    overall_counts = Counter()
    holdout = {}
    for expense_id, seller, category, spent_at in expenses:
        if category and spent_at < FEBRUARY_CLOSE:
            counts_by_seller[seller][category] += 1
            overall_counts[category] += 1
        else:
            holdout[expense_id] = (seller, category)
    baseline_hits = [
        (counts_by_seller[seller] or overall_counts).most_common(1)[0][0] == label
        for seller, label in holdout.values()
        if label
    ]

    predictions = rows(learning.predict_missing_category(spark, sample_dir))
    assert [row[0] for row in predictions] == sorted(holdout)
    assert {predicted for *_, predicted in predictions} <= set(overall_counts)
    assert (
        mean(
            label == predicted
            for _, subset, label, predicted in predictions
            if subset == "test"
        )
        > mean(baseline_hits) + 0.1
    )


def test_predicts_categories_for_unseen_and_null_sellers(spark):
    def make_df(*records):
        return spark.createDataFrame(
            [(*record, None, Decimal(10), Decimal(0)) for record in records],
            EXPENSE_SCHEMA,
        )

    train_df = make_df(
        ("1", "Harbour Hotel", "lodging"),
        ("2", "City Cabs", "taxi"),
        ("3", "Star Cabs", "taxi"),
    )
    test_df = make_df(
        ("a", "GRAND  HOTEL", "misleading"), ("b", None, None), ("c", "???", None)
    )
    predictions_df = categories.predict(test_df, categories.fit(train_df))
    assert rows(predictions_df, "expense_id", "predicted_category") == [
        ("a", "lodging"),
        ("b", "taxi"),
        ("c", "taxi"),
    ]
    assert (
        values(
            categories.predict(test_df, categories.fit(make_df())), "predicted_category"
        )
        == [None] * 3
    )


def test_forecast_is_no_worse_than_weekday_mean_baseline(spark, sample_dir):
    statement = (
        f"SELECT source_id, day FROM ({sql.load_statement('routed_deliveries')})"
    )
    history = [
        row
        for row in run_sql(statement, sample_dir)[1]
        if date(2024, 1, 1) <= row[1] <= date(2024, 3, 17)
    ]
    weekday_counts = Counter((source, day.weekday()) for source, day in history)

    forecasts = rows(deliveries.forecast_deliveries(spark, sample_dir))
    assert set(Counter(source for source, *_ in forecasts).values()) == {14}
    model_mae = mean(abs(actual - predicted) for _, _, actual, predicted in forecasts)
    baseline_mae = mean(
        abs(actual - weekday_counts[source, day.weekday()] / 11)
        for source, day, actual, _ in forecasts
    )
    assert model_mae <= 1.02 * baseline_mae


def test_forecast_ignores_outlier_and_follows_trend(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(70)]
    history = [
        ("steady", day, 5000 if n == 63 else 10 * day.weekday())
        for n, day in enumerate(days)
    ]
    history += [("growing", day, 1000 + 5 * n) for n, day in enumerate(days)] + [
        ("silent", day, 0) for day in days
    ]
    model = forecast.fit(
        spark.createDataFrame(history, "source_id string, day date, actual bigint")
    )

    assert values(model.filter("source_id = 'steady'"), "forecast") == pytest.approx(
        [0, 10, 20, 30, 40, 50, 60]
    )
    assert values(model.filter("source_id = 'silent'"), "forecast") == [0] * 7
    assert (
        min(values(model.filter("source_id = 'growing'"), "forecast")) > 1000 + 5 * 49
    )


def test_standardizes_seller_names_without_merging_similar_businesses(spark):
    businesses = {
        "Corner Café": (
            [
                "Corner Café",
                "Corner Café",
                " corner  cafe\t",
                "Corner\u00a0Cafe\u0301",
                "Corner Café Ltd.",
            ]
            + [
                '"Corner Café", desk 2',
                "Corner Café\nBranch 7",
                "Corner Café, receipt; " * 300,
                "Cornr Café",
            ],
            "CORNER CAFÉ",
        ),
        "Corner Cabs": (["Corner Cabs"], "CORNER CABS"),
        "Riverside Guesthouse": (
            ["Riverside Guesthouse", "RIVERSIDE GUESTHOUSE"],
            "RIVERSIDE GU",
        ),
        "Quick Bites": (["Quick Bites"] * 3, "PAY*4711"),
        "東京 食堂": (["東京 食堂"], "東京 食堂"),
    }
    linked_sellers = [
        (name, spelling)
        for name, (spellings, _) in businesses.items()
        for spelling in spellings
    ]
    unlinked_sellers = {
        "Riverside Guitars": "Riverside Guitars",
        "Northern Railways": "Northern Railways",
        "???": "???",
    }
    raw_expenses_df = make_expenses_df(
        spark,
        *[
            {"seller": spelling, "cardtransactionid": f"TX{n}"}
            for n, (_, spelling) in enumerate(linked_sellers)
        ],
        *[
            {"seller": spelling, "cardtransactionid": ""}
            for spelling in [*unlinked_sellers, None, " "]
        ],
    )
    transactions = [
        (f"TX{n}", businesses[name][1]) for n, (name, _) in enumerate(linked_sellers)
    ]
    transactions += [("", "NORTHERN RAI"), (None, "ONLY ON CARD"), ("TX0", None)]
    card_records = [(*transaction, at("2024-01-01")) for transaction in transactions]
    raw_cards_df = spark.createDataFrame(
        card_records, ["transactionid", "merchant", "delivered_at"]
    )

    expected = {
        spelling: name
        for name, (spellings, merchant) in businesses.items()
        for spelling in [*spellings, merchant]
    }
    expected |= unlinked_sellers | {
        "NORTHERN RAI": "Northern Railways",
        "ONLY ON CARD": "ONLY ON CARD",
    }
    assert (
        dict(
            rows(
                sellers.standardize_names(raw_expenses_df, raw_cards_df),
                "spelling",
                "standard_name",
            )
        )
        == expected
    )


def test_linked_expenses_and_card_transactions_share_standard_name(spark, sample_dir):
    mapping_rows = rows(learning.unify_seller_spellings(spark, sample_dir))
    standard_names = {
        (source, spelling): name for source, spelling, _, name in mapping_rows
    }
    assert len(standard_names) == len(mapping_rows)

    _, pairs = run_sql(
        """SELECT seller, merchant FROM raw_expenses e JOIN raw_card_transactions c
        ON cardtransactionid = transactionid AND e.cardprivatepan = c.cardprivatepan AND total = amount
        WHERE transactionid <> '' AND trim(seller) <> '' AND trim(merchant) <> ''""",
        sample_dir,
    )
    assert (
        mean(
            standard_names["ExpenseApp", seller] == standard_names["CardFeed", merchant]
            for seller, merchant in pairs
        )
        > 0.99
    )
    merchants_per_name = Counter(
        name for (source, _), name in standard_names.items() if source == "CardFeed"
    )
    assert mean(merchants_per_name.values()) < 1.01
