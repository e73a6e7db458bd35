"""Checkpointing for incremental file ingestion, using a table that tracks which files a job has claimed."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, substr, xxhash64

from lakeweir.object_store import ObjectStore
from lakeweir.sinks.tables import Table
from lakeweir.storage import StoragePath

_CLAIM_SCHEMA = "path string, size bigint, claim_no int, run_id string, limit bigint"


@dataclass(frozen=True)
class Load:
    """A batch of ``files`` (``object_key`` and ``size``), with a unique ``id`` and the run that claimed it."""

    id: str
    run_id: str
    files: DataFrame


@dataclass(frozen=True)
class FileClaims:
    """Tracks claimed files by full path. New files are detected with an anti join."""

    spark: SparkSession
    location: str

    def loads(
        self, listing: DataFrame, store: ObjectStore, run_id: str, bytes_per_load: int
    ) -> Iterator[Load]:
        """Yield the loads of any claim left open by an interrupted run, followed by loads for new files.

        A claim is persisted before its first load is yielded, and closed when the caller resumes iteration after
        its last. The first claim yields a load even if there are no files, so that the job creates its outputs.
        """
        claims = Table(self.spark, self.location)
        claim_no = (
            claims.exists()
            and claims.read(_CLAIM_SCHEMA).agg(F.max("claim_no")).first()[0]
        ) or 1
        files = listing.select(
            concat(lit(store.path("")), "object_key").alias("path"), "size"
        )
        while True:
            while self._marker("closed", claim_no).exists():
                claim_no += 1
            was_open = self._marker("opened", claim_no).exists()
            new_files = (
                files.join(claims.read(_CLAIM_SCHEMA), "path", "left_anti")
                if claims.exists()
                else files
            )
            if claim_no > 1 and not was_open and new_files.isEmpty():
                return
            self._marker("opened", claim_no).touch()
            metadata = {
                "claim_no": lit(claim_no),
                "run_id": lit(run_id),
                "limit": lit(bytes_per_load).cast("long"),
            }
            claims.append(new_files.withColumns(metadata), f"claim-{claim_no}")
            yield from _split_into_loads(
                claims.read(_CLAIM_SCHEMA).filter(col("claim_no") == claim_no),
                store,
                claim_no,
                run_id,
            )
            self._marker("closed", claim_no).touch()
            if not was_open:
                return

    def _marker(self, event: str, claim_no: int) -> StoragePath:
        return StoragePath(self.spark, self.location) / f"_{event}" / str(claim_no)


def _split_into_loads(
    claim: DataFrame, store: ObjectStore, claim_no: int, run_id: str
) -> Iterator[Load]:
    """Hash-partition a claim into loads using its stored limit, so a restart with new settings gets the same loads."""
    size_ratio, claimed_by = claim.agg(
        F.sum("size") / F.max("limit"), F.max("run_id")
    ).first()
    num_loads = math.ceil(size_ratio or 1)
    key = substr("path", lit(len(store.path("")) + 1)).alias("object_key")
    for bucket in range(num_loads):
        files = claim.filter(pmod(xxhash64("path"), lit(num_loads)) == bucket).select(
            key, "size"
        )
        yield Load(f"files-{claim_no}-{bucket}", claimed_by or run_id, files)
