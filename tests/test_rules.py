"""Test field validation rules, type conversions and routing."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from lakeweir.feeds import EXPENSES
from lakeweir.functions import values
from lakeweir.operators import rules
from lakeweir.operators.routing import Router
from tests.support import at, evaluate_column_function, make_expenses_df, rows

VALID_TIMESTAMP = "2023-05-03T08:54:17.123Z"


@pytest.mark.parametrize(
    ("rule", "data_type", "passing", "failing"),
    [
        (rules.not_null("value"), "string", ["", " ", "x"], []),
        (
            rules.time_text("value"),
            "string",
            [
                VALID_TIMESTAMP,
                f"{VALID_TIMESTAMP}\n",
                "2023-13-45T99:00:00.000Z",
                "2023-05-03T08:54:17,123Z",
            ],
            [
                "2023-05-03T08:54:17Z",
                "2023-05-03T08:54:17\n123Z",
                f"{VALID_TIMESTAMP}\r",
                f"{VALID_TIMESTAMP}\n\n",
                f" {VALID_TIMESTAMP}",
                VALID_TIMESTAMP.lower(),
            ],
        ),
        (
            rules.time_text("value", check_calendar=True),
            "string",
            [VALID_TIMESTAMP],
            ["2023-02-29T00:00:00.000Z", "x"],
        ),
        (
            rules.is_decimal_string("value"),
            "string",
            ["12", "-12.50", "+1", "5.", ".5", "12\n", "9" * 5000],
            ["", ".", "1e3", "1,5", "12\r", "１２", "NaN"],
        ),
        (rules.matches("value", "a|b"), "string", ["a", "b"], ["ab", "xb"]),
        (
            rules.between("value", 0, 1),
            "double",
            [0.0, -0.0, 0.5, 1.0],
            [-0.01, 1.01, float("nan"), float("inf")],
        ),
        (rules.between("value", 0, 1), "boolean", [True, False], []),
    ],
)
def test_rules_accept_valid_values_and_reject_invalid_or_null(
    spark, rule, data_type, passing, failing
):
    results = evaluate_column_function(
        spark, lambda _: rule.holds(), [*passing, *failing, None], data_type
    )
    assert results == [True] * len(passing) + [False] * (len(failing) + 1)


def test_all_failed_rules_are_listed_alphabetically(spark):
    records_df = make_expenses_df(
        spark, {}, {"total": "1,5", "category": None, "taxrecoverable": 2.0}
    )
    assert rows(
        records_df,
        "line_no",
        EXPENSES.is_valid.alias("valid"),
        EXPENSES.failed_rules.alias("failed"),
    ) == [
        (1, True, ""),
        (2, False, "category,taxrecoverable,total"),
    ]


def test_to_money_rounds_to_cents_half_away_from_zero(spark):
    raw_amounts = [
        "0.005",
        "-0.005",
        "0.004" + "9" * 60,
        "0" * 50 + "1.",
        "7\n",
        "9999999999999999.995",
    ]
    assert evaluate_column_function(spark, values.to_money, raw_amounts) == [
        *map(Decimal, ["0.01", "-0.01", "0", "1", "7"]),
        None,
    ]


def test_to_instant_returns_null_for_invalid_timestamps(spark):
    raw_timestamps = [
        "2024-02-29T08:15:00:123Z\n",
        "2024-02-03T24:00:00.000Z",
        "0000-01-01T00:00:00.000Z",
    ]
    assert evaluate_column_function(spark, values.to_instant, raw_timestamps) == [
        at("2024-02-29 08:15:00.123"),
        None,
        None,
    ]


def test_router_allows_overlapping_groups_and_sends_unmatched_rows_to_default(spark):
    numbers_df = spark.createDataFrame([(1,), (2,), (6,), (6,), (None,)], "n int")
    router = Router(
        {"even": col("n") % 2 == 0, "large": "n > 5", "negative": "n < 0"},
        default="other",
    )
    routed_rows = rows(router.route(numbers_df))
    assert routed_rows == [
        ("even", 2),
        ("even", 6),
        ("even", 6),
        ("large", 6),
        ("large", 6),
        ("other", None),
        ("other", 1),
    ]

    groups = router.groups(numbers_df)
    assert list(groups) == ["even", "large", "negative", "other"]
    assert [
        (name, n) for name, group_df in groups.items() for (n,) in rows(group_df)
    ] == routed_rows


def test_default_group_cannot_have_condition():
    with pytest.raises(ValueError, match="default group"):
        Router({"default_group": "true"})
