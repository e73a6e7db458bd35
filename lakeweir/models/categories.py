"""Predict categories for uncategorized expenses.

The model is a naive Bayes classifier whose features are the seller, its name tokens, the amount bucket and
the tax rate. It is stored as a table with one row per feature, so it scales with the number of sellers and
later loads can be scored with a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    map_from_entries,
    min_by,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
)

from lakeweir.operators.joins import lookup_join

EXPENSE_COLUMNS = (
    "seller",
    "category",
    "currency",
    "total",
    "total_without_tax",
    "spent_at",
)
# Pseudocount for each feature, distributed across categories in proportion to their priors.
_SMOOTHING = 2.0
_BIAS_FEATURE = "any expense"


def fit(expenses: DataFrame) -> DataFrame:
    """Fit per-category ``weights`` for each feature (the ``clue`` column) from labeled expenses.

    A weight is the feature's log-likelihood ratio for a category, relative to a category it never occurred
    with. The bias feature applies to every expense and holds the log priors.
    """
    labeled = expenses.dropna(subset="category")
    priors = labeled.groupBy("category").count()
    priors = priors.select(
        "category", (col("count") / labeled.agg(count("*")).scalar()).alias("share")
    )
    counts = (
        labeled.select(explode(_extract_features()).alias("clue"), "category")
        .groupBy("clue", "category")
        .count()
    )
    weights = lookup_join(counts, priors, ["category"]).select(
        "clue",
        "category",
        log1p(col("count") / (_SMOOTHING * col("share"))).alias("weight"),
    )
    log_priors = priors.select(
        lit(_BIAS_FEATURE).alias("clue"), "category", log("share").alias("weight")
    )
    # Decimal sums do not depend on row order, which keeps predictions deterministic.
    entry = struct("category", col("weight").cast("decimal(12,6)"))
    return (
        weights.unionByName(log_priors)
        .groupBy("clue")
        .agg(map_from_entries(collect_list(entry)).alias("weights"))
    )


def predict(expenses: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category``, which is null only if the model had no training data. ``category`` is not read."""
    features = expenses.select("expense_id", explode(_extract_features()).alias("clue"))
    # Add the priors after the join to avoid skew: every expense would share the bias feature's join key.
    log_priors = model.filter(col("clue") == _BIAS_FEATURE).select("weights").scalar()
    predictions = (
        lookup_join(features, model, ["clue"], "inner")
        .drop("clue")
        .unionByName(expenses.select("expense_id", log_priors.alias("weights")))
        .select("expense_id", explode("weights").alias("candidate", "weight"))
        .groupBy("expense_id", "candidate")
        .agg(F.sum("weight").alias("score"))
        .groupBy("expense_id")
        .agg(
            min_by("candidate", struct(-col("score"), "candidate")).alias(
                "predicted_category"
            )
        )
    )
    return expenses.join(predictions, "expense_id", "left")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of labeled rows and the fraction of them predicted correctly."""
    is_correct = (col("category") == col("predicted_category")).cast("double")
    return predictions.agg(
        count("category").alias("test_rows"), avg(is_correct).alias("accuracy")
    )


def _extract_features() -> Column:
    words = regexp_extract_all(
        lower(coalesce("seller", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    amount_bucket = floor(log2(F.abs("total") + 1))
    tax_percent = F.round(try_divide("total", "total_without_tax") * 100) - 100
    base_features = array(
        concat(lit("seller "), array_join(words, " ")),
        concat(lit("size "), "currency", lit(" "), amount_bucket),
        concat(lit("tax "), tax_percent),
    )
    return array_union(
        array_compact(base_features),
        transform(words, lambda word: concat(lit("word "), word)),
    )
