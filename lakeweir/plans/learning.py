"""Plans that train models on expenses incurred before February's close and apply them to the rest."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeweir.functions import utc
from lakeweir.functions.columns import first_matching_label
from lakeweir.jobs import silver
from lakeweir.lake import Lake
from lakeweir.models import amounts, categories, sellers
from lakeweir.plans.period import FEBRUARY_CLOSE
from lakeweir.sources.inputs import Inputs
from lakeweir.storage import materialize

log = logging.getLogger(__name__)


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for uncategorized expenses, and for held-out expenses to evaluate the model.

    The model and its accuracy on the held-out expenses are stored as tables.
    """
    lake = Lake.scratch(spark)
    versions = silver.get_expense_versions(Inputs(spark, data_dir)["raw_expenses"])
    expenses = materialize(
        silver.get_current_expenses(versions, categories.EXPENSE_COLUMNS)
    )
    has_category = col("category").isNotNull()
    is_training = has_category & _spent_before_close()

    model = lake.operations("CategoryModel").replace(
        categories.fit(expenses.filter(is_training))
    )
    predictions = categories.predict(expenses.filter(~is_training), model).select(
        "expense_id",
        first_matching_label("missing", test=has_category).alias("subset"),
        "category",
        "predicted_category",
    )
    suggestions = lake.silver("CategorySuggestions").replace(predictions)
    metrics = (
        lake.operations("CategoryAccuracy")
        .replace(categories.accuracy(suggestions))
        .first()
    )
    log.info(
        "Category accuracy is %s on %s held-out expenses",
        metrics.accuracy,
        metrics.test_rows,
    )
    return suggestions


def score_unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store amount limits per currency and category, then flag outliers among later expenses."""
    versions = silver.get_expense_versions(Inputs(spark, data_dir)["raw_expenses"])
    expenses = materialize(
        silver.get_current_expenses(versions, amounts.EXPENSE_COLUMNS)
    )
    limits = amounts.fit_limits(expenses.filter(_spent_before_close()))
    limits = Lake.scratch(spark).operations("AmountLimits").replace(limits)
    return amounts.flag_outliers(
        expenses.filter(~_spent_before_close()).drop("spent_at"), limits
    )


def unify_seller_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a canonical business name for every seller and merchant spelling."""
    inputs = Inputs(spark, data_dir)
    names = sellers.standardize_names(
        inputs["raw_expenses"], inputs["raw_card_transactions"]
    )
    return Lake.scratch(spark).silver("SellerNames").replace(names)


def _spent_before_close() -> Column:
    return col("spent_at") < utc.timestamp_literal(FEBRUARY_CLOSE)
