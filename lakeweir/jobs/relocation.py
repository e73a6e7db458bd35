"""Process move requests for holds, archiving and redeliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, instr, lit, overlay, struct

from lakeweir import zones
from lakeweir.functions import keys
from lakeweir.lake import Lake
from lakeweir.operators.graphs import follow_links
from lakeweir.operators.listing import MoveResult, apply_moves
from lakeweir.operators.versions import first_per_key
from lakeweir.sinks.file_moves import FileMover
from lakeweir.sources.file_listing import list_files
from lakeweir.sources.inputs import REQUEST_ORDER


def get_effective_requests(requests: DataFrame) -> DataFrame:
    """Return the first request for each ``key_from``, ignoring no-op moves."""
    moves = requests.filter(col("key_from") != col("key_to"))
    return first_per_key(moves, ["key_from"], REQUEST_ORDER, ["key_to", *REQUEST_ORDER])


def plan_relocation(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Plan at most one move per listed object. If destination keys collide, the latest request takes precedence."""
    moves = get_effective_requests(requests).select(
        col("key_from").alias("object_key"),
        "key_to",
        lit(None).cast("string").alias("new_status"),
        struct(*REQUEST_ORDER).alias("precedence"),
    )
    return moves.join(listing, "object_key", "left_semi")


def run_relocation(
    listing: DataFrame, requests: DataFrame, output: Lake, run_id: str
) -> MoveResult:
    """Write the plan, the report of replaced objects and the new listing."""
    plan = output.operations("RelocationPlan").replace(
        plan_relocation(listing, requests), run_id
    )
    move_result = apply_moves(listing, plan)
    replaced = output.operations("ReplacedObjects").replace(
        move_result.replaced, run_id
    )
    return MoveResult(
        output.listing().replace(move_result.listing, f"relocation-{run_id}"), replaced
    )


def resolve_chains(requests: DataFrame) -> DataFrame:
    """Resolve each key's chain of moves to its final destination, or flag a cycle."""
    edges = get_effective_requests(requests).select(
        col("key_from").alias("node"), col("key_to").alias("target")
    )
    return follow_links(edges).withColumnsRenamed(
        {"node": "start_key", "end": "final_key"}
    )


@dataclass(frozen=True)
class ZoneMove:
    """Move all files except placeholders from one zone folder to another.

    The plan and reports are stored in ``records``. Unless an ``inventory`` is given, files are listed
    under ``prefix``, which defaults to the hub's source zone folder.
    """

    mover: FileMover
    zone_from: str
    zone_to: str
    records: Lake
    prefix: str | None = None
    inventory: DataFrame | None = None

    def plan(self, run_id: str) -> DataFrame:
        """Return the run's move plan, computing and storing it on the first call."""
        plan_table = self.records.operations("ZoneMovePlan")
        if (stored_plan := plan_table.read_snapshot(run_id)) is not None:
            return stored_plan
        files = self.inventory
        if files is None:
            prefix = (
                f"{zones.HUB}/{self.zone_from}/" if self.prefix is None else self.prefix
            )
            files = list_files(self.records.spark, self.mover.store, [prefix])
        key = col("object_key")
        source_folder = f"/{self.zone_from}/"
        target_key = overlay(
            key, lit(f"/{self.zone_to}/"), instr(key, source_folder), len(source_folder)
        )
        files_to_move = files.filter(
            key.contains(source_folder) & keys.is_file() & ~keys.is_placeholder()
        )
        return plan_table.replace(
            files_to_move.select(key.alias("key_from"), target_key.alias("key_to")),
            run_id,
        )

    def run(self, run_id: str) -> DataFrame:
        """Move the files and return a per-file report. Reuse a ``run_id`` to resume an interrupted run."""
        return self.mover.run(self.plan(run_id), self.records, run_id)
