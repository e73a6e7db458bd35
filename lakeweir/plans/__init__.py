"""Predefined plans that run the jobs and reports on a directory of Parquet input tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write tables use a new
scratch lake under ``spark.checkpoint.dir``, so they can be run without modifying a real lake.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeweir.plans import deliveries, layers, learning, objects, quality, validation


def get_plans_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans available to the CLI, keyed by name."""
    return {
        name: function
        for module in (deliveries, objects, validation, layers, quality, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
