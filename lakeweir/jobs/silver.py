"""The Silver layer: typed records, the current state of expenses and card transactions, and their history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, max_by, struct, to_json, upper

from lakeweir.feeds import CARDS, EXPENSES, Feed
from lakeweir.functions import utc, values
from lakeweir.functions.columns import all_of, first_matching_label, null_if_empty
from lakeweir.lake import Lake
from lakeweir.operators.fields import with_columns_evaluated_once
from lakeweir.operators.sequences import (
    Sequences,
    next_non_null,
    previous_non_null,
    running_sum,
)
from lakeweir.operators.versions import last_per_key
from lakeweir.sinks.tables import Table
from lakeweir.storage import materialize

ARRIVAL_ORDER = ("delivered_at", "file_key", "line_no")
VERSION_ORDER = ("updated_at", *ARRIVAL_ORDER)
EXPENSE_STATE_COLUMNS = (
    "card",
    "transaction_id",
    "state",
    "seller",
    "category",
    "currency",
    "updated_at",
    "spent_at",
    "total",
    "total_without_tax",
    "tax_share",
)
CARD_STATE_COLUMNS = (
    "card",
    "merchant",
    "status",
    "currency",
    "amount",
    "spent_at",
    "updated_at",
)
_HISTORY_TRACKED_COLUMNS = ("deleted", "state", "category", "currency", "total")
_RAW_RECORD = "raw_record"


def standardize_expenses(raw: DataFrame) -> DataFrame:
    """Cast valid expense records to their target types and normalize their codes.

    Validation checks only string formats, so a record may still be unusable: ``reject_reason`` gives the cause,
    and ``raw_record`` preserves the original text.
    """
    typed_columns = {
        "expense_id": null_if_empty("expenseid"),
        "card": null_if_empty("cardprivatepan"),
        "transaction_id": null_if_empty("cardtransactionid"),
        "event_type": null_if_empty("eventtype"),
        "state": null_if_empty("state"),
        "seller": values.trim_to_null("seller"),
        "category": lower(values.trim_to_null("category")),
        "currency": upper(values.trim_to_null("currency")),
        "created_at": values.to_instant("createdat"),
        "updated_at": values.to_instant("lastupdatedat"),
        "spent_at": values.to_instant("time"),
        "total": values.to_money("total"),
        "total_without_tax": values.to_money("totalwithouttax"),
        "tax_share": col("taxrecoverable"),
    }
    return _standardize(
        raw,
        EXPENSES,
        typed_columns,
        no_id=["expense_id"],
        bad_time=["created_at", "updated_at", "spent_at"],
        bad_amount=["total", "total_without_tax"],
    )


def standardize_cards(raw: DataFrame) -> DataFrame:
    """Cast and normalize valid card records. See :func:`standardize_expenses`."""
    typed_columns = {
        "transaction_id": null_if_empty("transactionid"),
        "card": null_if_empty("cardprivatepan"),
        "merchant": values.trim_to_null("merchant"),
        "status": null_if_empty("status"),
        "currency": upper(values.trim_to_null("currency")),
        "amount": values.to_money("amount"),
        "spent_at": values.to_instant("time"),
        "updated_at": values.to_instant("lastupdatedat"),
    }
    return _standardize(
        raw,
        CARDS,
        typed_columns,
        no_id=["transaction_id"],
        bad_time=["spent_at", "updated_at"],
        bad_amount=["amount"],
    )


def filter_usable_records(standardized: DataFrame) -> DataFrame:
    return standardized.filter(col("reject_reason").isNull()).drop(
        "reject_reason", _RAW_RECORD
    )


def get_expense_versions(raw: DataFrame) -> DataFrame:
    """Return all usable expense records, with a ``deleted`` flag marking delete events."""
    return _mark_deletions(filter_usable_records(standardize_expenses(raw)))


def get_current_expenses(
    versions: DataFrame, columns: Sequence[str] = EXPENSE_STATE_COLUMNS
) -> DataFrame:
    """Return the latest version of each expense, excluding deleted expenses. Only ``columns`` are shuffled."""
    latest = last_per_key(
        versions, ["expense_id"], VERSION_ORDER, [*columns, "deleted"]
    )
    return latest.filter(~col("deleted")).drop("deleted")


def get_current_cards(
    raw: DataFrame, columns: Sequence[str] = CARD_STATE_COLUMNS
) -> DataFrame:
    """Return the latest version of each card transaction, excluding reversed transactions."""
    versions = filter_usable_records(standardize_cards(raw)).withColumn(
        "reversed", col("status").eqNullSafe("REVERSED")
    )
    latest = last_per_key(
        versions, ["transaction_id"], VERSION_ORDER, [*columns, "reversed"]
    )
    return latest.filter(~col("reversed")).drop("reversed")


def build_expense_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which an expense's tracked values were unchanged.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current period.
    """
    deduplicated = last_per_key(
        versions, ["expense_id", "updated_at"], ARRIVAL_ORDER, _HISTORY_TRACKED_COLUMNS
    )
    tracked = struct(*_HISTORY_TRACKED_COLUMNS)
    with_previous = Sequences.of(deduplicated, ["expense_id"], ["updated_at"]).add(
        before=previous_non_null(tracked)
    )
    changes = with_previous.with_rows(
        with_previous.rows.filter(~tracked.eqNullSafe(col("before")))
    )
    periods = changes.add(
        version_no=running_sum(lit(1)), valid_to=next_non_null("updated_at")
    ).rows
    return periods.select(
        "expense_id",
        col("version_no").cast("int"),
        col("updated_at").alias("valid_from"),
        "valid_to",
        *_HISTORY_TRACKED_COLUMNS,
    )


def get_expenses_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the :func:`build_expense_history` rows in effect at ``as_of``, including deleted expenses."""
    as_of_ts = utc.timestamp_literal(as_of)
    return history.filter(
        (col("valid_from") <= as_of_ts)
        & (col("valid_to").isNull() | (col("valid_to") > as_of_ts))
    )


def upsert_expense_versions(
    versions: DataFrame, table: Table, load_no: int
) -> DataFrame:
    """Upsert a load of expense versions into the state table and return the result.

    A version replaces the stored one only if it is newer. Deleted expenses are kept as tombstones, so a stale
    version cannot restore them. Only files containing an incoming expense are rewritten, and the new files
    are swapped in only once fully written. Files are range-partitioned by last update time to colocate
    the expenses that are still changing.
    """
    columns = list(dict.fromkeys([*EXPENSE_STATE_COLUMNS, "deleted", *VERSION_ORDER]))
    incoming = last_per_key(
        versions, ["expense_id"], VERSION_ORDER, columns
    ).withColumns({"first_load": lit(load_no), "last_load": lit(load_no)})
    if not table.exists():
        return table.replace(_repartition_by_update_time(incoming), f"load-{load_no}")

    incoming = materialize(incoming)
    affected_files = table.files_with(incoming, "expense_id")
    existing = table.read_files(affected_files)
    candidates = existing.join(incoming, "expense_id", "left_semi").unionByName(
        incoming
    )
    order_preferring_existing = struct(*VERSION_ORDER, -col("last_load"))
    latest = candidates.groupBy("expense_id").agg(
        max_by(struct(*columns, "last_load"), order_preferring_existing).alias(
            "winner"
        ),
        F.min("first_load").alias("first_load"),
    )
    unchanged = existing.join(incoming, "expense_id", "left_anti")
    merged = unchanged.unionByName(
        latest.select("expense_id", "winner.*", "first_load")
    )
    table.swap(affected_files, _repartition_by_update_time(merged), f"load-{load_no}")
    return table.read()


def publish_standardized_expenses(raw: DataFrame, lake: Lake) -> DataFrame:
    """Write usable expense records to a typed table and the rest to the rejected table. Return their union."""
    standardized = standardize_expenses(raw)
    rejects = materialize(standardized.dropna(subset="reject_reason"))
    _append_rejects(rejects, EXPENSES, lake)
    published = lake.silver("ExpenseVersions").replace(
        filter_usable_records(standardized)
    )
    return published.unionByName(rejects.drop(_RAW_RECORD), allowMissingColumns=True)


def read_expense_versions(lake: Lake) -> DataFrame:
    """Read the last published expense versions, in the format of :func:`get_expense_versions`."""
    return _mark_deletions(lake.silver("ExpenseVersions").read())


def publish_expenses(versions: DataFrame, lake: Lake) -> DataFrame:
    return lake.silver(EXPENSES.source_id).replace(get_current_expenses(versions))


def publish_expense_history(versions: DataFrame, lake: Lake) -> DataFrame:
    return lake.silver("ExpenseHistory").replace(build_expense_history(versions))


def publish_cards(raw: DataFrame, lake: Lake) -> DataFrame:
    """Write the current card transactions, and append valid but unusable records to the rejected table."""
    _append_rejects(standardize_cards(raw).dropna(subset="reject_reason"), CARDS, lake)
    return lake.silver(CARDS.source_id).replace(get_current_cards(raw))


def update_expenses(raw: DataFrame, changed_files: DataFrame, lake: Lake) -> None:
    """Incrementally update the published versions, history and state for ``file_key``s that gained or lost records.

    Only the expenses referenced by those files are recomputed. The update is idempotent.
    """
    versions_table = lake.silver("ExpenseVersions")
    changed_records = raw.join(changed_files, "file_key", "left_semi")
    standardized = materialize(standardize_expenses(changed_records))
    previous_versions = versions_table.read().join(
        changed_files, "file_key", "left_semi"
    )
    affected_ids = materialize(
        previous_versions.select("expense_id")
        .union(standardized.select("expense_id"))
        .distinct()
    )
    affected_versions = materialize(
        get_expense_versions(
            raw.join(
                affected_ids,
                raw["expenseid"] == affected_ids["expense_id"],
                "left_semi",
            )
        )
    )

    _append_rejects(standardized.dropna(subset="reject_reason"), EXPENSES, lake)
    lake.silver("ExpenseHistory").replace_matching(
        affected_ids, "expense_id", build_expense_history(affected_versions)
    )
    lake.silver(EXPENSES.source_id).replace_matching(
        affected_ids, "expense_id", get_current_expenses(affected_versions)
    )
    # Write the versions last, because a rerun needs the old ones to map removed records to their expenses.
    versions_table.replace_matching(
        changed_files, "file_key", filter_usable_records(standardized)
    )


def update_cards(raw: DataFrame, changed_files: DataFrame, lake: Lake) -> None:
    """Incrementally update card transactions, whose files are append-only. See :func:`update_expenses`."""
    standardized = materialize(
        standardize_cards(raw.join(changed_files, "file_key", "left_semi"))
    )
    affected_ids = standardized.select("transaction_id")
    affected_records = raw.join(
        affected_ids,
        raw["transactionid"] == affected_ids["transaction_id"],
        "left_semi",
    )
    _append_rejects(standardized.dropna(subset="reject_reason"), CARDS, lake)
    lake.silver(CARDS.source_id).replace_matching(
        affected_ids, "transaction_id", get_current_cards(affected_records)
    )


def get_rejected_table(lake: Lake) -> Table:
    """Return the table of records, from all sources, that passed validation but failed type conversion."""
    return lake.silver("Rejected", partition_by="source_id")


def _standardize(
    raw: DataFrame,
    feed: Feed,
    typed_columns: dict[str, Column],
    **required_by_reason: list[str],
) -> DataFrame:
    """Cast the valid records. Each keyword maps a reject reason to the columns that trigger it when null."""
    required_columns = {
        name: col(f"_typed_{name}")
        for names in required_by_reason.values()
        for name in names
    }
    records = with_columns_evaluated_once(
        raw.filter(feed.is_valid),
        **{f"_typed_{name}": typed_columns[name] for name in required_columns},
    )
    reject_conditions = {
        reason: ~all_of(required_columns[name].isNotNull() for name in names)
        for reason, names in required_by_reason.items()
    }
    return records.select(
        "file_key",
        "line_no",
        "delivered_at",
        *[
            column.alias(name)
            for name, column in (typed_columns | required_columns).items()
        ],
        first_matching_label(**reject_conditions).alias("reject_reason"),
        to_json(struct(*[rule.field for rule in feed.rules])).alias(_RAW_RECORD),
    )


def _repartition_by_update_time(state: DataFrame) -> DataFrame:
    return state.repartitionByRange("updated_at", "expense_id")


def _mark_deletions(expenses: DataFrame) -> DataFrame:
    return expenses.withColumn("deleted", col("event_type").eqNullSafe("DELETED"))


def _append_rejects(rejects: DataFrame, feed: Feed, lake: Lake) -> None:
    rejected_table = get_rejected_table(lake)
    rows = rejects.select(
        *ARRIVAL_ORDER,
        "reject_reason",
        _RAW_RECORD,
        lit(feed.source_id).alias("source_id"),
    )
    rejected_table.append(
        rejected_table.unseen(rows, ["source_id", "file_key", "line_no"])
    )
