"""Running aggregates and previous/next values per key, for skewed keys that may not fit in one task.

A plain window sends all rows of a key to one task. Here the rows are range-partitioned by key and sort
order into evenly sized slices, so a hot key spans as many slices as it needs. Windows run inside each
slice. At most one key crosses each slice boundary, and its carry-over value is computed from one
summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
)

from lakeweir.functions.columns import ROW_BITS, ColumnOrName, column
from lakeweir.operators.joins import lookup_join
from lakeweir.storage import materialize

POSITION = "_position"
_SLICE = "_slice"


@dataclass(frozen=True)
class Running:
    """A window aggregate over preceding or following rows. Build it with the functions below.

    ``summary`` reduces a key's rows in one slice to one value. ``aggregate`` runs over ``value`` inside the
    slice and over the summaries of the other slices, and ``merge`` combines those two results.
    """

    value: Column
    summary: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False
    includes_own_row: bool = True
    within: tuple[str, ...] = ()

    def frame(
        self, partition_by: Sequence[str], order_by: str, include_current_row: bool
    ) -> WindowSpec:
        # Spark evaluates a growing frame in linear time and a shrinking one in quadratic time.
        window = Window.partitionBy(*partition_by).orderBy(
            desc(order_by) if self.looks_ahead else order_by
        )
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current_row else -1
        )


def running_sum(value: ColumnOrName, within: Sequence[str] = ()) -> Running:
    """Compute the cumulative sum up to and including the current row, defaulting to 0.

    The sum resets whenever a ``within`` column changes. Such a column must not return to an earlier
    value in a sequence; the month of the ordering timestamp is a valid example.
    """

    def add(slice_sum: Column, carried_sum: Column) -> Column:
        return coalesce(slice_sum, lit(0)) + coalesce(carried_sum, lit(0))

    return Running(column(value), F.sum(value), F.sum, add, within=tuple(within))


def remaining_sum(value: ColumnOrName, within: Sequence[str] = ()) -> Running:
    """Compute the sum of the rows after the current row, defaulting to 0."""
    return replace(running_sum(value, within), looks_ahead=True, includes_own_row=False)


def running_max(value: ColumnOrName) -> Running:
    """Compute the maximum up to and including the current row."""
    return Running(column(value), F.max(value), F.max, greatest)


def forward_fill(value: ColumnOrName) -> Running:
    """Take the last non-null value up to and including the current row."""
    return Running(
        column(value),
        max_by(value, _position_if_not_null(value)),
        partial(last, ignorenulls=True),
        coalesce,
    )


def previous_non_null(value: ColumnOrName) -> Running:
    """Take the last non-null value before the current row."""
    return replace(forward_fill(value), includes_own_row=False)


def next_non_null(value: ColumnOrName) -> Running:
    """Take the first non-null value after the current row."""
    return replace(
        previous_non_null(value),
        summary=min_by(value, _position_if_not_null(value)),
        looks_ahead=True,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows sorted within each key. ``_position`` is unique and increases monotonically in each sequence."""

    rows: DataFrame
    keys: tuple[str, ...]
    slice_heads: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> Sequences:
        """Range-partition and sort the rows. Ties stay in one slice, so the sort key should be unique.

        The slices are materialized because their boundaries are sampled and must not change when
        a task is retried. Null keys form their own sequence.
        """
        sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        sliced_df = materialize(
            sorted_df.withColumn(POSITION, monotonically_increasing_id())
            .withColumn(_SLICE, shiftright(POSITION, ROW_BITS))
            .withColumn("_is_head", col(POSITION) == shiftleft(_SLICE, ROW_BITS))
        )
        return cls(
            sliced_df.drop("_is_head"), tuple(keys), sliced_df.filter("_is_head")
        )

    def add(self, **columns: Running) -> Sequences:
        """Add running aggregate columns. All calls on these sequences share a single shuffle of the rows."""
        df = self.rows
        for within in sorted({spec.within for spec in columns.values()}):
            keys = [*self.keys, *within]
            specs = {
                name: spec for name, spec in columns.items() if spec.within == within
            }
            df = lookup_join(df, broadcast(self._carried(keys, specs)), [*keys, _SLICE])
            merged = {}
            for name, spec in specs.items():
                slice_window = spec.frame(
                    [_SLICE, *keys], POSITION, spec.includes_own_row
                )
                merged[name] = spec.merge(
                    spec.aggregate(spec.value).over(slice_window),
                    col(f"_carried_{name}"),
                )
            df = df.withColumns(merged).drop(*[f"_carried_{name}" for name in specs])
        return self.with_rows(df)

    def with_rows(self, df: DataFrame) -> Sequences:
        """Return a copy backed by ``df``, which holds these rows after filtering or adding columns."""
        return replace(self, rows=df)

    def _carried(self, keys: list[str], specs: dict[str, Running]) -> DataFrame:
        """Compute each slice's carry-over values: at most two rows per slice, so safe to broadcast.

        A key that spans several slices is the first key of at least one, and each slice has one first key.
        """
        boundary_key_rows = lookup_join(
            self.rows, broadcast(self.slice_heads.select(*keys)), keys, "left_semi"
        )
        summaries = boundary_key_rows.groupBy(*keys, _SLICE).agg(
            *[spec.summary.alias(name) for name, spec in specs.items()]
        )
        carry_over_cols = [
            spec.aggregate(col(name))
            .over(spec.frame(keys, _SLICE, False))
            .alias(f"_carried_{name}")
            for name, spec in specs.items()
        ]
        return summaries.select(*keys, _SLICE, *carry_over_cols)


def _position_if_not_null(value: ColumnOrName) -> Column:
    return when(column(value).isNotNull(), col(POSITION))
