"""Declarative validation rules for record fields.

A rule is a Column expression that is never null and never raises, so every record is either valid or
rejected, and validation needs neither a shuffle nor a Python worker.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from lakeweir.functions import values
from lakeweir.functions.columns import all_of, quoted

# Required source formats. The dot in TIME_PATTERN is unescaped, so it matches any character.
TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z"
AMOUNT_PATTERN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


@dataclass(frozen=True)
class Rule:
    """A validation check on one field, reported under the field's name. Null fails every rule."""

    field: str
    test: Callable[[Column], Column]

    def value(self) -> Column:
        return col(quoted(self.field))

    def holds(self) -> Column:
        value = self.value()
        return value.isNotNull() & coalesce(self.test(value), lit(False))


def not_null(field: str) -> Rule:
    """Require a non-null value. Empty strings pass."""
    return Rule(field, lambda _: lit(True))


def matches(field: str, pattern: str) -> Rule:
    """Require a full regex match. One trailing line feed is allowed, but no other padding."""
    return Rule(field, lambda text: text.rlike(rf"(?d)\A(?:{pattern})$"))


def time_text(field: str, *, check_calendar: bool = False) -> Rule:
    """Require an ISO timestamp with milliseconds. Checks only the format unless ``check_calendar`` is set."""
    format_rule = matches(field, TIME_PATTERN)
    if not check_calendar:
        return format_rule
    return Rule(
        field, lambda text: format_rule.test(text) & values.to_instant(text).isNotNull()
    )


def is_decimal_string(field: str) -> Rule:
    """Require a plain decimal number of any length, with no exponent, comma or currency symbol."""
    return matches(field, AMOUNT_PATTERN)


def between(field: str, low: float, high: float) -> Rule:
    """Require a number within inclusive bounds. Booleans count as 0 and 1, and NaN fails."""
    return Rule(field, lambda number: number.try_cast("double").between(low, high))


def passes_all_rules(rules: Iterable[Rule]) -> Column:
    return all_of(rule.holds() for rule in rules)


def failed_rule_names(rules: Iterable[Rule]) -> Column:
    """Return the failed rule names, sorted and comma-separated, or an empty string if all rules pass."""
    sorted_rules = sorted(rules, key=lambda rule: rule.field)
    return concat_ws(",", *[when(~rule.holds(), rule.field) for rule in sorted_rules])
