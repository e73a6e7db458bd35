"""Conditional routing of records to named groups."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, concat, explode, expr, lit, when

from lakeweir.functions.columns import all_of


@dataclass(frozen=True)
class Router:
    """Routes records by named conditions, given as Columns or SQL expressions and evaluated independently.

    Groups may overlap. A null condition counts as false, and a record that matches no condition goes
    to the default group, so none is dropped. Supports batch and streaming DataFrames.
    """

    conditions: Mapping[str, Column | str]
    default: str = "default_group"

    def __post_init__(self) -> None:
        if self.default in self.conditions:
            raise ValueError(
                f"{self.default!r} is the default group and cannot have a condition"
            )

    def route(self, records: DataFrame) -> DataFrame:
        """Return one row per record and matching group in a single scan, with the group name in ``route``."""
        matched_routes = array(
            *[when(condition, name) for name, condition in self._tests().items()],
            lit(None).cast("string"),
        )
        default_route = when(array_max("_met").isNull(), self.default)
        routes = explode(concat("_met", array(default_route))).alias("route")
        return (
            records.withColumn("_met", matched_routes)
            .select(routes, "*")
            .drop("_met")
            .dropna(subset="route")
        )

    def groups(self, records: DataFrame) -> dict[str, DataFrame]:
        """Return a DataFrame per group name, even if empty. Reading one evaluates only its own condition."""
        conditions = self._tests()
        conditions[self.default] = all_of(
            ~condition.eqNullSafe(True) for condition in conditions.values()
        )
        return {
            name: records.filter(condition) for name, condition in conditions.items()
        }

    def _tests(self) -> dict[str, Column]:
        return {
            name: expr(condition) if isinstance(condition, str) else condition
            for name, condition in self.conditions.items()
        }
