"""Shared helpers for corpus operators: reading text, materializing annotations and joining them to documents."""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    array_max,
    array_remove,
    coalesce,
    col,
    exp,
    explode,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from lakeweir.functions.columns import bind, quoted
from lakeweir.session import default_settings
from lakeweir.storage import materialize

SPANS_TYPE = "array<struct<start:int,end:int>>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def select_non_null_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return docs.select(col("doc_id").cast("long"), "text").dropna()


def split_words(text: Column, separator: str) -> Column:
    """Split text on the ``separator`` regex and drop empty tokens."""
    return array_remove(split(text, separator), "")


def materialize_stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared folder and clean up its shuffle files before the next step starts."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the corpus, so trial and full runs use the same plan."""
    return df.hint("merge")


def unique_temp_name() -> str:
    return f"_{uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add the given struct fields as top-level columns, evaluating the struct once per row."""
    temp_col = unique_temp_name()
    with_struct = docs.withColumn(temp_col, explode(array(struct_col)))
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Left join ``annotations`` to the documents on ``key``. Unmatched documents get nulls."""
    cols = [name for name in annotations.columns if name != key]
    temp_key = unique_temp_name()
    joined = docs.drop(*cols).join(
        annotations.withColumnRenamed(key, temp_key), col(key) == col(temp_key), "left"
    )
    return joined.drop(temp_key)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or rewrites text, and return only the original columns."""
    passthrough_col = unique_temp_name()
    texts = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias(passthrough_col)
    )
    columns = [
        col("text" if name == "text" else f"{passthrough_col}.{quoted(name)}")
        for name in docs.columns
    ]
    return transform(texts).select(columns)


def sample_per_group(df: DataFrame, key: str, size: int, max_groups: int) -> DataFrame:
    """Sample the ``size`` distinct rows with the lowest hashes per value of string column ``key``, ranked in ``draw``.

    A first pass estimates each group's size, so only a few more rows than needed are shuffled to its task.
    """
    df, row_hash = (
        materialize_stage(df),
        shiftrightunsigned(xxhash64(*df.columns), 11) / 2**53,
    )
    group_sizes = (
        df.groupBy(key).agg(approx_count_distinct(row_hash)).take(max_groups + 1)
    )
    if len(group_sizes) > max_groups:
        raise ValueError(f"The column {key} has more than {max_groups} values")
    fractions = json_literal(
        {name: (1.5 * size + 50) / count for name, count in group_sizes},
        "map<string,double>",
    )
    rank = row_number().over(Window.partitionBy(key).orderBy(row_hash, *df.columns))
    return (
        df.filter(row_hash < fractions[col(key)])
        .distinct()
        .withColumn("draw", rank)
        .filter(col("draw") <= size)
    )


def json_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single constant column."""
    return from_json(lit(json.dumps(value)), data_type)


def places(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def gaps_between_spans(spans: Column, length: Column) -> Column:
    """Return the ``(start, length)`` gaps before, between and after spans. Both starts and ends must be sorted."""

    def gap_before(span: Column, index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        return struct(
            start.alias("start"),
            greatest(span["start"] - start, lit(0)).alias("length"),
        )

    sentinel = struct(length.alias("start"), length.alias("end"))
    return F.transform(array_append(spans, sentinel), gap_before)


def softmax(scores: Column) -> Column:
    """Convert an array of scores to probabilities proportional to their exponentials."""
    weights = bind(
        scores,
        lambda values: F.transform(
            values, lambda value: exp(value - array_max(values))
        ),
    )
    return bind(
        weights,
        lambda values: F.transform(values, lambda value: value / array_sum(values)),
    )


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
