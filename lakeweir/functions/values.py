"""Convert string fields to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    overlay,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

from lakeweir.functions import utc
from lakeweir.functions.columns import ColumnOrName, column, null_if_empty

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
UNKNOWN_DAY = "unknown"


def to_instant(text: ColumnOrName) -> Column:
    """Parse a validated timestamp string, returning null if the date or time does not exist.

    Like validation, this accepts any separator character before the milliseconds.
    """
    text = column(text)
    normalized = overlay(text, lit("."), len("yyyy-MM-ddTHH:mm:ss."))
    return when(text.contains("."), utc.parse(text)).otherwise(utc.parse(normalized))


def to_money(text: ColumnOrName) -> Column:
    """Cast a validated amount to two decimal places, rounding half away from zero. Return null on overflow."""
    return column(text).try_cast(MONEY_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM_TYPE)


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return null_if_empty(trim(text))


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Return a leading ``yyyy-MM-dd`` date as ``yyyyMMdd``, or ``unknown`` if it is missing or invalid."""
    prefix = substring(text, 1, len("yyyy-MM-dd"))
    is_valid_date = (
        prefix.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
        & prefix.try_cast("date").isNotNull()
    )
    return when(is_valid_date, replace(prefix, lit("-"))).otherwise(UNKNOWN_DAY)


def shape(text: ColumnOrName) -> Column:
    """Return the text's format pattern, with ``9`` for each run of ASCII digits and ``a`` for each run of ASCII letters."""
    return regexp_replace(regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "a")
