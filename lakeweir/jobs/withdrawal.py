"""Withdrawal: roll back files that were loaded by mistake.

Only data files containing a withdrawn record or an affected expense are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct

from lakeweir.functions.columns import first_matching_label
from lakeweir.jobs import silver
from lakeweir.jobs.validation import get_record_origin, with_origin
from lakeweir.sinks.tables import Table

_ID = "expense_id"


def withdraw_files(
    valid_table: Table, expenses_table: Table, files: DataFrame, run_id: str
) -> DataFrame:
    """Delete records with the given ``file_key`` values from the valid table and recompute the affected expenses.

    Returns one row per expense that is current before or after: its ``change`` (``removed``, ``restored``,
    ``reverted`` or ``kept``), ``withdrawn_records``, ``remaining_records`` and resulting state. Affected expenses
    are snapshotted first, so rerunning with the same ``run_id`` produces the same tables and report.
    """
    withdrawn_files = files.select(col("file_key").alias("_withdrawn"))
    records = valid_table.read()
    state = struct(*silver.EXPENSE_STATE_COLUMNS)
    is_withdrawn = get_record_origin(records)["file_key"] == col("_withdrawn")

    withdrawn_counts = _count_records_per_expense(
        records.join(withdrawn_files, is_withdrawn, "left_semi"), "withdrawn_records"
    )
    affected = withdrawn_counts.join(
        expenses_table.read().select(_ID, state.alias("before")), _ID, "left"
    )
    affected = expenses_table.keep_aside(affected, f"before-withdrawal-{run_id}")

    valid_table.replace_matching(withdrawn_files, is_withdrawn)
    remaining_versions = silver.get_expense_versions(
        with_origin(valid_table.read())
    ).join(affected, _ID, "left_semi")
    expenses_table.replace_matching(
        affected, _ID, silver.get_current_expenses(remaining_versions)
    )

    before, after = col("before"), col("after")
    is_unchanged = col("withdrawn_records").isNull() | before.eqNullSafe(after)
    return (
        affected.join(
            expenses_table.read().select(_ID, state.alias("after")), _ID, "full"
        )
        .filter(before.isNotNull() | after.isNotNull())
        .join(
            _count_records_per_expense(valid_table.read(), "remaining_records"),
            _ID,
            "left",
        )
        .select(
            _ID,
            first_matching_label(
                "reverted",
                kept=is_unchanged,
                removed=after.isNull(),
                restored=before.isNull(),
            ).alias("change"),
            *[
                coalesce(name, lit(0)).alias(name)
                for name in ("withdrawn_records", "remaining_records")
            ],
            "after.*",
        )
    )


def _count_records_per_expense(records: DataFrame, count_column: str) -> DataFrame:
    return records.groupBy(col("expenseid").alias(_ID)).agg(
        count("*").alias(count_column)
    )
