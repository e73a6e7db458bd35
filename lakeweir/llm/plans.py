"""Predefined pipelines that run the corpus operators over a directory of Parquet tables.

Each pipeline takes ``(spark, data_dir)``, applies one operator with its defaults to a whole table, and returns
a result for every row. Texts are reported as SHA-256 digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from lakeweir.llm.chat import (
    INSTRUCTION_TEMPLATE,
    format_conversations,
    extract_trainable_text,
)
from lakeweir.llm.decontamination import flag_contamination
from lakeweir.llm.domains import MAX_DOMAINS
from lakeweir.llm.embedding_dedup import cluster_similar_vectors
from lakeweir.llm.language import identify_language, train_language_model
from lakeweir.llm.license_templates import BASE_NAMES, TEMPLATES
from lakeweir.llm.licenses import scan_licenses
from lakeweir.llm.line_dedup import remove_repeated_lines
from lakeweir.llm.minhash_dedup import group_near_duplicates
from lakeweir.llm.mixing import MixtureConfig, plan_mixture
from lakeweir.llm.substring_dedup import remove_repeated_words
from lakeweir.llm.suffix_dedup import remove_repeated_bytes


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and return per-document removal statistics."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and return per-document removal statistics."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", _digest(col("text")).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25 percent marked ``held_out`` are excluded from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with cosine similarity of at least 0.9 and return each one's edge count and component."""
    vectors = read_table(spark, data_dir, "embeddings")
    return cluster_similar_vectors(vectors).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 75 percent."""
    return group_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and return per-document removal statistics."""
    normalized_text = trim(regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_length("removed_spans").alias("n_removed"),
        _digest(normalized_text).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of MIT, Apache and GPL license mentions in each document, and all detected licenses."""
    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(*map(TEMPLATES.index, BASE_NAMES)),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that share a 13-word window with each document, allowing up to two mismatches."""
    flagged_docs = flag_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged_docs.select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("long").alias("n_items"),
        array_join(col("item_ids").cast("array<string>"), ",").alias("items"),
        "n_overlaps",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give every language an equal share of the tokens."""
    plan = balance_languages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    top_domain = array_max(
        arrays_zip(
            map_values("posterior").alias("share"),
            map_keys("posterior").alias("domain"),
        )
    )
    return plan.select(
        "doc_id",
        "source",
        top_domain["domain"].alias("domain"),
        top_domain["share"].alias("membership"),
        "n_tokens",
        "rate",
        "copies",
    )


def balance_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a mixture plan with equal language weights, training on documents labelled high-quality and non-toxic."""
    trusted_ids = labels.filter((col("quality") == 1) & (col("toxic") == 0)).select(
        "doc_id"
    )
    domain_labels = (
        docs.select("doc_id", col("lang").alias("domain"))
        .join(trusted_ids, "doc_id", "semi")
        .dropna()
    )
    # Collecting one more than the limit is enough to trigger the classifier's check for too many domains.
    languages = [
        row.domain
        for row in domain_labels.select("domain").distinct().take(MAX_DOMAINS + 1)
    ]
    return plan_mixture(
        docs, domain_labels, MixtureConfig(dict.fromkeys(languages, 1.0))
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, then report on the turns and trainable text parsed back from the output."""
    parsed_conversations = format_conversations(turns).withColumns(
        {
            "turns": INSTRUCTION_TEMPLATE.parse(col("formatted")),
            "trained": extract_trainable_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _digest(array_join(lines, "")).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        _digest(col("trained")).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "violation",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _digest(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
