"""Replay: repair known export errors in rejected records and release those that then pass validation.

The rejects folder is left unchanged as an audit trail for the source. Released records are marked in
the valid table instead, so a release is a single atomic write.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace

from lakeweir.feeds import EXPENSE_AMOUNT_FIELDS, EXPENSE_TIMESTAMP_FIELDS, Feed
from lakeweir.jobs.validation import FAILED_RULES, RELEASED_BY, ValidationOutputs
from lakeweir.sources.json_lines import CORRUPT_LINE

Repairs = Mapping[str, Callable[[Column], Column]]


def decimal_comma_to_point(text: Column) -> Column:
    """Convert ``12,50`` to ``12.50``. A comma before three digits may be a thousands separator and is left as is."""
    return regexp_replace(text, r"\A([+-]?[0-9]+),([0-9]{1,2})\z", "$1.$2")


def add_missing_millis(text: Column) -> Column:
    """``2024-02-03T08:15:00Z`` becomes ``2024-02-03T08:15:00.000Z``."""
    return regexp_replace(
        text, r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})Z\z", "$1.000Z"
    )


EXPENSE_REPAIRS: Repairs = {
    **dict.fromkeys(EXPENSE_TIMESTAMP_FIELDS, add_missing_millis),
    **dict.fromkeys(EXPENSE_AMOUNT_FIELDS, decimal_comma_to_point),
}


def read_quarantined_records(
    outputs: ValidationOutputs, before_run: str | None = None
) -> DataFrame:
    """Read the unreleased rejects, treating those released by the run ``before_run`` as still quarantined."""
    return outputs.without_released(outputs.read_rejects(), before_run)


def replay_rejects(
    outputs: ValidationOutputs, feed: Feed, repairs: Repairs, run_id: str
) -> DataFrame:
    """Repair quarantined records and append those that pass validation to the valid table.

    Returns every revalidated record after repair, with a ``released`` flag and the rules it still fails.
    A record is never released twice.
    """
    revalidated = (
        read_quarantined_records(outputs, before_run=run_id)
        .withColumns({field: repair(col(field)) for field, repair in repairs.items()})
        .withColumn(FAILED_RULES, feed.failed_rules)
    )
    released = revalidated.filter(feed.is_valid).drop(FAILED_RULES, CORRUPT_LINE)
    outputs.valid.append(released.withColumn(RELEASED_BY, lit(run_id)), run_id)
    return revalidated.withColumn("released", feed.is_valid)
