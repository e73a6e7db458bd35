"""Trimming: copy JSON records of any schema, dropping selected fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeweir.functions import json_text
from lakeweir.sources.json_lines import parse_lines


def write_trimmed(
    lines: DataFrame, paths_to_drop: Sequence[str], output_folder: str
) -> DataFrame:
    """Drop the dotted field paths, write the records to a new folder as JSON lines, and read those lines back.

    All other values are preserved verbatim. Corrupt lines are skipped, because fields cannot be
    removed from them reliably.
    """
    records = parse_lines(lines, paths_to_drop).dropna(subset="members")
    records.select(json_text.serialize_object(col("members"))).write.text(output_folder)
    return lines.sparkSession.read.text(output_folder).toDF("line")
