"""Deduplication to one row per key.

These use aggregations instead of windows: partial aggregation runs before the shuffle, so a key
with millions of versions sends only one row per input partition to its final task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key with the ``columns`` of its last row, sorted by ``order_by``."""
    last_row = max_by(struct(*columns), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_row")).select(*keys, "_row.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key with the ``columns`` of its first row, sorted by ``order_by``."""
    first_row = min_by(struct(*columns), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")
