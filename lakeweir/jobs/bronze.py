"""The Bronze layer: records as delivered, partitioned by date to enable partition pruning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from lakeweir.feeds import Feed
from lakeweir.functions import utc, values
from lakeweir.jobs.validation import rejected_records, valid_records
from lakeweir.lake import Lake

DATE_PARTITIONED_DATASETS = {
    "ValidatedData": valid_records,
    "RejectedData": rejected_records,
}


def archive_raw(records_df: DataFrame, feed: Feed, lake: Lake) -> None:
    """Append raw records, valid or not, to the source's archive, partitioned by UTC delivery date.

    Already archived records are skipped, so it is safe to reprocess all or part of any day.
    """
    archive = lake.bronze_raw(feed)
    dated_df = records_df.withColumn("dlv_dt", utc.format_compact_date("delivered_at"))
    archive.append(archive.unseen(dated_df, ["dlv_dt", "file_key", "line_no"]))


def summarize_archive(feed: Feed, lake: Lake) -> DataFrame:
    """Count the files and records in the source's archive by delivery date."""
    archive_df = lake.bronze_raw(feed).read()
    return archive_df.groupBy(lit(feed.source_id).alias("source_id"), "dlv_dt").agg(
        count_distinct("file_key").alias("files"),
        count("*").alias("records"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def load_by_transaction_date(
    records_df: DataFrame, feed: Feed, lake: Lake, load_id: str
) -> None:
    """Append valid and rejected records, including late-arriving ones, to their transaction date partitions.

    A load only adds files to the partitions it has records for, and is idempotent per ``load_id``.
    """
    dated_df = records_df.withColumns(
        {"load_id": lit(load_id), "txn_dt": values.parse_date_prefix("time")}
    )
    for dataset, select_records in DATE_PARTITIONED_DATASETS.items():
        lake.bronze_dated(dataset).append(select_records(dated_df, feed), load_id)


def append_new_by_transaction_date(
    records_df: DataFrame, feed: Feed, lake: Lake
) -> None:
    """Append records like :func:`load_by_transaction_date`, skipping those already in the datasets."""
    dated_df = records_df.withColumn("txn_dt", values.parse_date_prefix("time"))
    for dataset, select_records in DATE_PARTITIONED_DATASETS.items():
        table = lake.bronze_dated(dataset)
        table.append(
            table.unseen(
                select_records(dated_df, feed), ["txn_dt", "file_key", "line_no"]
            )
        )


def summarize_by_transaction_date(lake: Lake, load_id: str) -> DataFrame:
    """Count all records, and those added by ``load_id``, per dataset and transaction date."""
    valid_df, rejected_df = (
        lake.bronze_dated(dataset)
        .read()
        .select(lit(dataset).alias("dataset"), "txn_dt", "load_id")
        for dataset in DATE_PARTITIONED_DATASETS
    )
    return (
        valid_df.unionByName(rejected_df)
        .groupBy("dataset", "txn_dt")
        .agg(
            count("*").alias("records"),
            count_if(col("load_id") == load_id).alias("added_records"),
        )
    )
