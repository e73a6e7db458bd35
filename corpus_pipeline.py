"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve their input columns. ``sf_dir`` contains the ``documents``, ``benchmark`` and ``labels``
tables. Rows with the same ``doc_id`` are kept or dropped together, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from lakeweir.llm.corpus import apply_preserving_columns, materialize_stage
from lakeweir.llm.decontamination import flag_contamination
from lakeweir.llm.language import identify_language, train_language_model
from lakeweir.llm.line_dedup import remove_repeated_lines
from lakeweir.llm.minhash_dedup import group_near_duplicates
from lakeweir.llm.mixing import apply_mixture
from lakeweir.llm.plans import balance_languages, read_table
from lakeweir.session import build_session
from lakeweir.storage import scratch_scope

# Low enough to keep short texts that score similarly across several languages.
MIN_LANGUAGE_SCORE = 0.05


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the ``lang`` column.

    If ``lang`` has no language labels, keep every document that contains a letter.
    """
    model = train_language_model(docs)
    is_accepted = (
        col("score") >= MIN_LANGUAGE_SCORE
        if model.automata
        else col("text").rlike(r"\p{L}")
    )
    return apply_preserving_columns(
        docs, lambda df: identify_language(df, model).filter(is_accepted)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, drop documents left blank as a result, and recompute ``n_chars``."""
    has_content = (col("n_removed") == 0) | col("text").rlike(r"\S")
    deduped_df = apply_preserving_columns(
        docs, lambda df: remove_repeated_lines(df).filter(has_content)
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts without words never count as duplicates."""
    return apply_preserving_columns(
        docs, lambda df: group_near_duplicates(df).filter("kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. An empty benchmark drops nothing."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs,
        lambda df: flag_contamination(df, benchmark_df).filter(~col("contaminated")),
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to weight all languages equally, adding ``rate`` and ``copy`` columns.

    Without usable labels, every document that contains words appears once.
    """
    sampling_plan_df = balance_languages(docs, read_table(spark, sf_dir, "labels"))
    return apply_mixture(sampling_plan_df).drop("posterior", "copies")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "tables",
        help="the folder that holds the documents, benchmark and labels tables",
    )
    parser.add_argument(
        "output", help="a new folder for the mixture, written as Parquet"
    )
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
