"""Small helpers for building Column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, transform, when

ColumnOrName = Column | str

# monotonically_increasing_id() stores the row number in this many low bits, with the partition ID above them.
ROW_BITS = 33


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote an identifier so Spark treats it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def first_matching_label(default: str | None = None, /, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``default`` if none is true."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*labels, lit(default))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return when(column(text) != "", column(text))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]
