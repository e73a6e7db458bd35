"""Feed definitions: the declared schema and validation rules for each source."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.types import StructType

from lakeweir.operators.rules import (
    Rule,
    passes_all_rules,
    is_decimal_string,
    between,
    failed_rule_names,
    not_null,
    time_text,
)


@dataclass(frozen=True)
class Feed:
    """Schema and validation rules for one source's records.

    ``fields`` is the declared schema as DDL. ``dropped`` lists dotted field paths that must be excluded
    from both the valid table and the rejected records.
    """

    source_id: str
    fields: str = ""
    rules: tuple[Rule, ...] = ()
    dropped: tuple[str, ...] = ()

    @property
    def table_suffix(self) -> str:
        """The source ID, sanitized for use in a catalog identifier."""
        return re.sub("[^a-z0-9]+", "_", self.source_id.lower())

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.fields)

    @cached_property
    def is_valid(self) -> Column:
        return passes_all_rules(self.rules)

    @cached_property
    def failed_rules(self) -> Column:
        return failed_rule_names(self.rules)


EXPENSES = Feed(
    source_id="ExpenseApp",
    fields="""
        _id struct<oid: string>, cardprivatepan string, cardtransactionid string, category string,
        createdat string, currency string, eventtype string, expenseid string, lastupdatedat string,
        seller string, state string, taxrecoverable double, time string, total string,
        totalwithouttax string
    """,
    rules=(
        not_null("cardprivatepan"),
        not_null("cardtransactionid"),
        not_null("category"),
        time_text("createdat"),
        not_null("currency"),
        not_null("eventtype"),
        not_null("expenseid"),
        time_text("lastupdatedat"),
        not_null("seller"),
        not_null("state"),
        between("taxrecoverable", 0, 1),
        time_text("time"),
        is_decimal_string("total"),
        is_decimal_string("totalwithouttax"),
    ),
    dropped=("_id.oid", "_id"),
)
EXPENSE_FIELDS = tuple(rule.field for rule in EXPENSES.rules)
EXPENSE_TIMESTAMP_FIELDS = ("createdat", "lastupdatedat", "time")
EXPENSE_AMOUNT_FIELDS = ("total", "totalwithouttax")

CARDS = Feed(
    source_id="CardFeed",
    fields="""
        transactionid string, cardprivatepan string, merchant string, status string, currency string,
        amount string, time string, lastupdatedat string
    """,
    rules=(
        not_null("transactionid"),
        not_null("cardprivatepan"),
        not_null("merchant"),
        not_null("status"),
        not_null("currency"),
        is_decimal_string("amount"),
        time_text("time"),
        time_text("lastupdatedat"),
    ),
)
CARD_FIELDS = tuple(rule.field for rule in CARDS.rules)

FEEDS = {feed.source_id: feed for feed in (EXPENSES, CARDS)}
