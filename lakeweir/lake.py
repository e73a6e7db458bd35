"""Storage locations and catalog names for the data lake's tables."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import SparkSession

from lakeweir import catalog, zones
from lakeweir.feeds import Feed
from lakeweir.sinks.tables import Table
from lakeweir.storage import StoragePath, new_scratch_folder

ARRIVAL_HUB = "ArrivalHub"
BRONZE = "Bronze"
SILVER = "Silver"
GOLD = "Gold"
OPERATIONS = "Operations"


@dataclass(frozen=True)
class Lake:
    """A data lake under ``root``, the folder or bucket that object keys are relative to.

    Each layer has its own folder and its own database, named ``<catalog_prefix>_<layer>``.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str = "lake"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared checkpoint folder."""
        return cls(spark, new_scratch_folder(spark, "lake"), f"lake_{uuid4().hex[:12]}")

    def folder(self, layer: str, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), zones.LAKE, layer, *parts])

    def table_name(self, layer: str, name: str) -> str:
        """Return the qualified table name, creating the layer's database if it does not exist."""
        database = f"{self.catalog_prefix}_{_to_snake_case(layer)}"
        catalog.create_database(self.spark, database, self.folder(layer))
        return f"{database}.{name}"

    def pending_table_name(self, feed: Feed, prefix: str = "pending_") -> str:
        return self.table_name(ARRIVAL_HUB, prefix + feed.table_suffix)

    def pending_folder(self, feed: Feed) -> str:
        return self.folder(ARRIVAL_HUB, zones.PENDING_VALIDATIONS, feed.source_id)

    def valid(self, feed: Feed) -> Table:
        return self._table(
            ARRIVAL_HUB,
            f"{zones.VALIDATED}/{feed.source_id}/v1",
            f"valid_{feed.table_suffix}_v1",
        )

    def rejects(self, feed: Feed) -> Table:
        """Return the rejected records table, stored as JSON with no catalog entry as records may match no schema."""
        return Table(
            self.spark,
            self.folder(ARRIVAL_HUB, zones.REJECTED, feed.source_id),
            file_format="json",
        )

    def outbox(self, feed: Feed) -> Table:
        """Return the JSON outbox table that the source system reads from."""
        return Table(
            self.spark,
            self.folder(OPERATIONS, "Outbox", feed.source_id),
            file_format="json",
        )

    def bronze_raw(self, feed: Feed) -> Table:
        return self._table(
            BRONZE, f"RawData/{feed.source_id}", f"raw_{feed.table_suffix}", "dlv_dt"
        )

    def bronze_dated(self, dataset: str) -> Table:
        return self._table(BRONZE, dataset, _to_snake_case(dataset), "txn_dt")

    def silver(self, dataset: str, partition_by: str | None = None) -> Table:
        return self._table(
            SILVER, f"Transaction/{dataset}/v1", _to_snake_case(dataset), partition_by
        )

    def gold(self, dataset: str) -> Table:
        return self._table(GOLD, f"Transaction/{dataset}/v1", _to_snake_case(dataset))

    def operations(self, dataset: str, partition_by: str | None = None) -> Table:
        """Return an operational metadata table, such as metrics, models or job records."""
        return self._table(OPERATIONS, dataset, _to_snake_case(dataset), partition_by)

    def journal(self, job: str) -> Table:
        """Return the table where a job saves each run's plan or report for recovery after an interruption."""
        return Table(self.spark, self.folder(OPERATIONS, "_journals", job))

    def listing(self) -> Table:
        """Return the inventory of the lake's objects and their tags, as of the last job that processed a listing."""
        return self.operations("Listing")

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.folder(OPERATIONS, "Progress", stream_name)

    def tables(self) -> list[Table]:
        """List the Parquet tables under the root, whether or not they are registered in the catalog."""

        def list_folders(*path: str) -> list[str]:
            return [
                child.name
                for child in StoragePath(self.spark, self.folder(*path)).children()
            ]

        def infer_partitioning(table: Table) -> Table:
            names = (
                child.name
                for child in StoragePath(self.spark, table.location).children("*=*")
            )
            return replace(
                table,
                partition_by=next((name.partition("=")[0] for name in names), None),
            )

        candidates = [
            *[
                self.valid(Feed(source))
                for source in list_folders(ARRIVAL_HUB, zones.VALIDATED)
            ],
            *[
                self.bronze_raw(Feed(source))
                for source in list_folders(BRONZE, "RawData")
            ],
            *[
                self.bronze_dated(dataset)
                for dataset in list_folders(BRONZE)
                if dataset != "RawData"
            ],
            *[self.silver(dataset) for dataset in list_folders(SILVER, "Transaction")],
            *[self.gold(dataset) for dataset in list_folders(GOLD, "Transaction")],
            *[self.operations(dataset) for dataset in list_folders(OPERATIONS)],
        ]
        return [
            table for table in map(infer_partitioning, candidates) if table.exists()
        ]

    def _table(
        self, layer: str, folder: str, name: str, partition_by: str | None = None
    ) -> Table:
        return Table(
            self.spark,
            self.folder(layer, folder),
            self.table_name(layer, name),
            partition_by=partition_by,
        )


def _to_snake_case(name: str) -> str:
    return re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
