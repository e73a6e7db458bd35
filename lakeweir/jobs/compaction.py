"""Compaction: rewrite the small files that frequent runs leave in a table into fewer, larger files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit

from lakeweir.functions import keys
from lakeweir.session import default_settings
from lakeweir.sinks.tables import Table
from lakeweir.storage import materialize

RECORDS_PER_FILE = 500_000


def compact(table: Table, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Merge files with fewer than ``records_per_file`` records and return the compacted table.

    Full files are skipped, as are partitions where merging would not reduce the file count. The table keeps
    its name, location, schema and format, and remains complete if the job is interrupted.
    """
    row_counts_df = table.read().groupBy(table.file_of_row()).count()
    small_files_df = (
        table.files()
        .join(row_counts_df, "file", "left")
        .fillna(0)
        .filter(col("count") < records_per_file)
    )
    partition_window = Window.partitionBy(keys.folder("file"))
    target_count = greatest(
        ceil(F.sum("count").over(partition_window) / records_per_file), lit(1)
    )
    candidates_df = small_files_df.select(
        "file",
        target_count.alias("needed"),
        count("*").over(partition_window).alias("present"),
    )
    files_to_compact_df = materialize(
        candidates_df.filter(col("present") > col("needed"))
    )

    if (first_file := files_to_compact_df.first()) is not None:
        records_df = table.read_files(files_to_compact_df)
        if table.partition_by:
            with default_settings(
                table.spark,
                {"spark.sql.files.maxRecordsPerFile": str(records_per_file)},
            ):
                table.swap(files_to_compact_df, records_df)
        else:
            table.swap(files_to_compact_df, records_df.repartition(first_file.needed))
    return table.read()
