"""The reporting period covered by the predefined plans: the first quarter of 2024."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from lakeweir.functions import utc

START = datetime(2024, 1, 1, tzinfo=UTC)
JANUARY_CLOSE = datetime(2024, 2, 1, tzinfo=UTC)
MID_QUARTER = datetime(2024, 2, 15, 12, tzinfo=UTC)
FEBRUARY_CLOSE = datetime(2024, 3, 1, tzinfo=UTC)
RUN_TIME = datetime(2024, 4, 1, tzinfo=UTC)
RUN_ID = utc.run_id(RUN_TIME)
LOADS = (1, 2, 3)


def monthly_load_number(timestamp_col: str) -> Column:
    """Return a row's monthly load number: 1 before January's close, 2 before February's, otherwise 3."""
    before_close = [
        col(timestamp_col) < utc.timestamp_literal(close)
        for close in (JANUARY_CLOSE, FEBRUARY_CLOSE)
    ]
    return when(before_close[0], 1).when(before_close[1], 2).otherwise(3)
