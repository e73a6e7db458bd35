import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

import corpus_pipeline
from lakeweir.llm.corpus import materialize_stage
from tests.llm.support import with_clashing_columns
from tests.llm.test_language import random_sentence
from tests.support import rows, values

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write input tables with 40 clean synthetic documents, plus filtering and trimming cases with IDs from 100."""
    rng = random.Random(4)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    languages = ["north"] * 30 + ["south"] * 10
    clean_texts = [
        "\n".join(random_sentence(rng, language, 40) for _ in range(4))
        for language in languages
    ]
    benchmark_item = random_sentence(rng, "north", 20)
    single_line = random_sentence(rng, "north", 200)
    injected_texts = {
        100: "12345 !!!",
        101: None,
        102: clean_texts[0],
        103: f"{clean_texts[1]}\nkari montu",
        104: single_line,
        105: f"{single_line} kari",
        106: f"{random_sentence(rng, 'north', 90)} {benchmark_item}",
        None: random_sentence(rng, "north", 30),
    }
    docs = [
        (doc_id, text, language, "web", len(text))
        for doc_id, (text, language) in enumerate(zip(clean_texts, languages))
    ]
    docs += [
        docs[5],
        *[(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()],
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(40)] + [
        (None, 1, 0),
        (104, None, None),
    ]
    tables = {
        "documents": with_clashing_columns(
            spark.createDataFrame(docs, DOCUMENTS), "score", "kept", "n_removed", "a.b"
        ),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item)], "item_id long, text string"
        ),
        "labels": spark.createDataFrame(
            labels, "doc_id long, quality long, toxic long"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102}, {105}, {106}]
    ):
        filtered_df = materialize_stage(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert values(filtered_df, "doc_id") == [
            doc_id for doc_id in values(docs_df, "doc_id") if doc_id not in removed_ids
        ]
        docs_df = filtered_df
    assert rows(docs_df.filter("doc_id = 103"), "text", "n_chars", "score", "kept") == [
        ("kari montu", 10, "theirs", "theirs")
    ]

    mixed_df = corpus_pipeline.mix_to_targets(spark, docs_df, data_dir)
    south_share = F.sum(when(col("lang") == "south", col("n_tokens"))) / F.sum(
        "n_tokens"
    )
    assert mixed_df.agg(south_share).first()[0] == pytest.approx(0.5, abs=0.1)
    assert rows(corpus_pipeline.run(spark, data_dir), "doc_id", "copy") == rows(
        mixed_df, "doc_id", "copy"
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    empty_df = spark.createDataFrame([], DOCUMENTS)
    assert [
        stage(spark, empty_df, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(
    spark, data_dir
):
    docs_df = spark.createDataFrame(
        [(0, "kari", None, None, None), (1, "123", None, None, None)], DOCUMENTS
    )
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs_df, data_dir), "doc_id"
    ) == [0]
