"""Plans that read, audit, tag and move the objects in the listing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat

from lakeweir import zones
from lakeweir.functions import keys, tags, utc
from lakeweir.jobs import relocation, tagging
from lakeweir.lake import Lake
from lakeweir.operators.listing import filter_settled_files
from lakeweir.plans.period import RUN_ID, RUN_TIME
from lakeweir.reports import objects as reports
from lakeweir.sources.inputs import Inputs


def list_settled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the arrival hub that have not been modified for at least five minutes."""
    settled = filter_settled_files(
        _load_listing(spark, data_dir), RUN_TIME, prefix=f"{zones.HUB}/"
    )
    modified_iso = utc.iso_millis("last_modified").alias("last_modified_iso")
    return settled.select("object_key", modified_iso, "size", "storage_class")


def describe_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root, zone, source, name and processing status of every object."""
    return reports.describe(_load_listing(spark, data_dir))


def stamp_object_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file name prefixed with its modification time in four formats."""

    def build_prefixed_name(**prefix_options) -> Column:
        return concat(
            keys.build_filename_prefix("last_modified", **prefix_options), keys.name()
        )

    files = _load_listing(spark, data_dir).filter(keys.is_file())
    return files.select(
        "object_key",
        build_prefixed_name(time=False).alias("date_name"),
        build_prefixed_name(date=False).alias("time_name"),
        build_prefixed_name().alias("stamped_name"),
        build_prefixed_name(
            token=keys.deterministic_uuid("object_key", "last_modified"), separator="#"
        ).alias("unique_name"),
    )


def relocate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested moves, one hop each, and return the updated listing."""
    inputs = Inputs(spark, data_dir)
    result = relocation.run_relocation(
        inputs["lake_objects"], inputs["move_requests"], Lake.scratch(spark), RUN_ID
    )
    return result.listing.select(
        "object_key",
        "previous_key",
        "size",
        "etag",
        tags.get_status().alias("process_status"),
    )


def resolve_move_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each key's chain of move requests to its final destination, or flag it as cyclic."""
    return relocation.resolve_chains(Inputs(spark, data_dir)["move_requests"])


def upsert_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the unconditional tag requests and return every resulting tag with its change type."""
    inputs = Inputs(spark, data_dir)
    return tagging.run_upserts(
        inputs["lake_objects"], inputs["tag_requests"], Lake.scratch(spark), RUN_ID
    ).report


def upsert_tags_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all tag requests in order and return the outcome of each."""
    inputs = Inputs(spark, data_dir)
    result = tagging.run_conditional_writes(
        inputs["lake_objects"], inputs["tag_requests"], Lake.scratch(spark), RUN_ID
    )
    return result.report.drop("requested_at")


def zone_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and age of pending files per staging zone, and how many are permanently stuck."""
    inputs = Inputs(spark, data_dir)
    return reports.summarize_backlog(
        inputs["lake_objects"], inputs["allowed_sources"], RUN_TIME
    )


def status_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete moves and files whose status tag does not match their zone."""
    return reports.audit_status_tags(_load_listing(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files delivered more than once by the same source."""
    return reports.find_duplicate_files(_load_listing(spark, data_dir))


def mandatory_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that are missing a mandatory tag."""
    return reports.find_missing_tags(_load_listing(spark, data_dir))


def storage_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage by organization, cost centre, application and environment."""
    return reports.chargeback(_load_listing(spark, data_dir))


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file count, small-file count and total bytes under every folder."""
    return reports.folder_sizes(_load_listing(spark, data_dir))


def _load_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["lake_objects"]
