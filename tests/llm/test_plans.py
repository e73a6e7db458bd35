"""Tests for the predefined plans, run against the sample tables."""

import hashlib
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from lakeweir.llm import plans, statements
from tests.llm import test_suffix_dedup
from tests.llm.support import collect_by_id
from tests.support import rows


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "plan, statement",
    [
        pytest.param(plans.line_dedup, statements.LINE_DEDUP_SQL, id="lines"),
        pytest.param(plans.substring_dedup, statements.SUBSTRING_DEDUP_SQL, id="words"),
        pytest.param(
            plans.embedding_near_dedup,
            statements.SIMILAR_VECTOR_GROUPS_SQL,
            id="vectors",
        ),
        pytest.param(
            plans.minhash_near_dedup,
            statements.SIMILAR_DOCUMENT_GROUPS_SQL,
            id="shingles",
        ),
    ],
)
def test_plan_matches_reference_sql(spark, sample_dir, plan, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        actual_df = plan(spark, sample_dir)
        assert (actual_df.columns, rows(actual_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_suffix_array_dedup_matches_brute_force(spark, sample_dir, corpus):
    expected = test_suffix_dedup.brute_force_dedup([doc["text"] for doc in corpus], 50)
    assert rows(plans.suffix_array_dedup(spark, sample_dir)) == [
        (
            doc["doc_id"],
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc, (n_bytes, spans, kept_bytes) in zip(corpus, expected.values())
    ]


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir, corpus):
    predictions = collect_by_id(
        plans.language_id(spark, sample_dir).filter("held_out"), "lang_pred"
    )
    is_correct = [
        predictions[doc["doc_id"]] == doc["lang"]
        for doc in corpus
        if doc["doc_id"] in predictions
    ]
    assert len(is_correct) > len(corpus) / 5 and sum(is_correct) >= 0.98 * len(
        is_correct
    )


def test_flags_all_documents_containing_benchmark_items(spark, sample_dir, corpus):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    contaminated_ids = {
        doc["doc_id"] for doc in corpus if any(item in doc["text"] for item in items)
    }
    flagged_ids = set(
        collect_by_id(
            plans.benchmark_decontamination(spark, sample_dir).filter("contaminated"),
            "items",
        )
    )
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(contaminated_ids)
    )


def test_mixing_balances_tokens_across_ground_truth_languages(
    spark, sample_dir, corpus
):
    mixture_plan = collect_by_id(
        plans.source_mixing(spark, sample_dir), "rate", "n_tokens"
    )
    tokens_by_lang = Counter()
    for doc in corpus:
        rate, n_tokens = mixture_plan[doc["doc_id"]]
        tokens_by_lang[doc["lang"]] += rate * n_tokens
    assert [
        n_tokens / tokens_by_lang.total() for n_tokens in tokens_by_lang.values()
    ] == pytest.approx([0.25] * 4, abs=0.02)


def test_chat_round_trip_preserves_transcripts(spark, sample_dir):
    turns_df = plans.read_table(spark, sample_dir, "conversations")
    transcripts = {}
    for conv_id, _, role, text in rows(turns_df):
        transcripts[conv_id] = f"{transcripts.get(conv_id, '')}{role}\n{text}\n"
    actual = collect_by_id(
        plans.chat_round_trip(turns_df), "turns_sha256", key="conv_id"
    )
    assert actual == {
        conv_id: sha256(transcript.encode())
        for conv_id, transcript in transcripts.items()
    }


def test_license_scan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = (
        plans.license_scan(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Exchange|Python", plan)
