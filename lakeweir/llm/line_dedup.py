"""Deduplicate runs of lines across the corpus, such as menus, footers and quoted passages.

Only hashes and positions are shuffled to find duplicates. Each window's first occurrence is partially aggregated
before the shuffle, and adaptive query execution handles skew in the join back to its other occurrences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeweir.functions.columns import bind
from lakeweir.llm.corpus import (
    with_struct_fields,
    join_annotations,
    hint_shuffle_join,
    select_non_null_texts,
    places,
    materialize_stage,
    gaps_between_spans,
)
from lakeweir.operators.joins import lookup_join

_WINDOW_KEY = ["hash_a", "hash_b"]
_PADDING = " \t\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, adding ``n_lines`` (the original count) and ``n_removed``.

    A window is ``window_lines`` consecutive lines, compared after trimming spaces, tabs and carriage returns
    from each. A line is removed if any window containing it also occurs earlier, either in a document with a
    smaller ``doc_id`` or in the same document. Windows are computed on the original text, and all-blank windows
    are ignored. Documents shorter than a window are unchanged. Null text stays null, and both null and empty
    text count as zero lines.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    duplicates = materialize_stage(
        find_duplicate_windows(docs, window_lines).withColumnRenamed(
            "spans", "n_removed"
        )
    )
    spans = col("n_removed")

    def remove_spans(lines: Column) -> Column:
        num_lines = when(col("text") != "", size(lines)).otherwise(0)
        gaps = gaps_between_spans(spans, num_lines)
        retained_expr = flatten(
            transform(gaps, lambda gap: F.slice(lines, gap["start"] + 1, gap["length"]))
        )
        return bind(
            retained_expr,
            lambda retained_lines: struct(
                when(spans.isNull(), col("text"))
                .otherwise(array_join(retained_lines, "\n"))
                .alias("text"),
                num_lines.cast("long").alias("n_lines"),
                coalesce(num_lines - array_size(retained_lines), lit(0))
                .cast("long")
                .alias("n_removed"),
            ),
        )

    return with_struct_fields(
        join_annotations(docs, hint_shuffle_join(duplicates)),
        bind(_split_lines(), remove_spans),
        "text",
        "n_lines",
        "n_removed",
    )


def find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each ``doc_id`` that repeats an earlier window, with the sorted line ``spans`` of those duplicates."""
    hashes = bind(
        transform(_split_lines(), lambda line: btrim(line, lit(_PADDING))),
        lambda lines: transform(
            places(size(lines) - window_lines + 1),
            lambda start: bind(
                array_join(F.slice(lines, start + 1, window_lines), "\n"), _window_hash
            ),
        ),
    )
    windows = materialize_stage(
        select_non_null_texts(docs)
        .select("doc_id", posexplode(hashes).alias("start", "hash"))
        .filter(col("hash").isNotNull())
        .select(struct("doc_id", "start").alias("place"), "hash.*")
    )
    first_occurrences = (
        windows.groupBy(_WINDOW_KEY)
        .agg(F.min("place").alias("first"), count("*").alias("places"))
        .filter(col("places") > 1)
    )
    duplicates = (
        lookup_join(windows, first_occurrences, _WINDOW_KEY, "inner")
        .filter(col("place") > col("first"))
        .select("place.*")
    )
    span = struct("start", (col("start") + window_lines).alias("end"))
    return duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("spans")
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _window_hash(window: Column) -> Column:
    """Return a 128-bit hash, or null for an all-blank window. A 64-bit hash would collide in a very large corpus."""
    hashes = struct(
        xxhash64(window).alias("hash_a"), xxhash64(lit(1), window).alias("hash_b")
    )
    return when(btrim(window, lit("\n")) != "", hashes)
