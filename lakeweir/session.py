"""Helpers for creating a SparkSession, applying temporary config defaults, and running jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(app_name: str = "lakeweir") -> SparkSession:
    """Build a SparkSession for the CLI. Master, memory and catalog settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any settings that are not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs concurrently to make use of idle cores, and return their results. Jobs must not share outputs.

    Each job inherits the caller's job group and scratch scope. Exceptions are raised only after all jobs have
    finished, so no write is still in progress when the caller retries.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
