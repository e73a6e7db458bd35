"""Compare sketch estimates with exact results, using enough rows to force approximation."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date, when

from lakeweir.plans import quality, sql
from lakeweir.reports import sketches, valid_table
from tests.support import assert_matches_sql, rows, run_sql


def test_distinct_sketches_merge_across_days_and_loads_within_tolerance(spark):
    def build_sketches(start, end, day):
        records = spark.range(start, end).select(
            timestamp_seconds(unix_date(lit(day)) * 86400).alias("delivered_at"),
            col("id").cast("string").alias("many"),
            when(col("id") % 2 == 0, "").alias("none"),
        )
        return sketches.daily_distinct_sketches(
            records, {"many": "many", "none": "none"}
        )

    daily = build_sketches(0, 60_000, date(2024, 1, 31)).union(
        build_sketches(40_000, 100_000, date(2024, 1, 31))
    )
    actual = rows(
        sketches.estimate_distinct_counts(
            daily.union(build_sketches(90_000, 150_000, date(2024, 2, 1)))
        )
    )
    assert actual == [
        ("2024-01", 120_000, pytest.approx(100_000, rel=0.03), 0),
        ("2024-01-31", 120_000, pytest.approx(100_000, rel=0.03), 0),
        ("2024-02", 60_000, pytest.approx(60_000, rel=0.03), 0),
        ("2024-02-01", 60_000, pytest.approx(60_000, rel=0.03), 0),
        ("all", 180_000, pytest.approx(150_000, rel=0.03), 0),
    ]


def test_approx_distinct_counts_are_within_tolerance_on_edge_cases(spark, awkward_dir):
    _, exact = run_sql(sql.load_statement("exact_distinct_counts"), awkward_dir)
    expected = [
        (period, n, *[pytest.approx(count, abs=2) for count in counts])
        for period, n, *counts in exact
    ]
    assert rows(quality.approx_distinct_counts(spark, awkward_dir)) == expected


def test_quantiles_have_bounded_rank_error_and_preserve_decimal_precision(spark):
    n, base = 300_000, Decimal("9999999999000000.01")
    versions = spark.range(0, n, 1, 6).select(
        lit(None).cast("string").alias("currency"),
        lit("meals").alias("category"),
        (col("id") * 7919 % n + lit(base)).cast("decimal(18,2)").alias("total"),
    )
    [(_, _, record_count, min_total, max_total, *estimates)] = rows(
        sketches.estimate_amount_quantiles(versions)
    )
    assert (record_count, min_total, max_total) == (n, base, base + n - 1)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
        assert (estimate - base) % 1 == 0
        assert abs(int(estimate - base) - quantile * n) <= 0.002 * n


def test_quantiles_of_small_groups_are_exact(spark, awkward_dir):
    estimated = quality.approx_amount_quantiles(spark, awkward_dir)
    assert_matches_sql(
        estimated, sql.load_statement("exact_amount_quantiles"), awkward_dir
    )


def test_finds_frequent_values_at_support_threshold_in_high_cardinality_column(spark):
    n = col("id")
    value = (
        when(n % 200 == 0, "spread").when(n < 504, "").when(n % 201 == 1, "just under")
    )
    value = value.when(n % 3 > 0, n.cast("string"))
    actual = sketches.find_frequent_values(
        spark.range(0, 100_000, 1, 7).select(value.alias("v")), ["v"]
    )
    assert rows(actual) == [("v", "", 501), ("v", "spread", 500)]


def test_sum_of_amounts_preserves_precision_with_mixed_magnitudes(spark):
    amounts = spark.createDataFrame(
        [(text,) for text in ["1" + "0" * 45, "0.1", ".2\n", "-1" + "0" * 45]],
        ["total"],
    )
    assert rows(amounts.agg(valid_table.sum_of_amounts(col("total")).alias("sum"))) == [
        (0.3,)
    ]
