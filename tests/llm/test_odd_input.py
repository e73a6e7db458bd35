"""Contract tests for all document operators: nulls, duplicate rows, column name collisions and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from lakeweir.llm.decontamination import flag_contamination
from lakeweir.llm.language import identify_language, train_language_model
from lakeweir.llm.licenses import scan_licenses
from lakeweir.llm.line_dedup import remove_repeated_lines
from lakeweir.llm.minhash_dedup import group_near_duplicates
from lakeweir.llm.mixing import MixtureConfig, plan_mixture
from lakeweir.llm.substring_dedup import remove_repeated_words
from lakeweir.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_clashing_columns

TEXT = "\n".join(f"line {i} of a made-up text under the MIT License" for i in range(6))
PASSTHROUGH_COLUMNS = [
    "spans",
    "words",
    "start",
    "hash",
    "node",
    "component",
    "first",
    "tokens",
    "feature",
    "item",
    "a.b",
]
OUTPUT_COLUMNS = [
    "n_removed",
    "removed_spans",
    "n_words",
    "kept",
    "score",
    "matches",
    "contaminated",
    "rate",
]

OPERATORS = {
    "bytes": remove_repeated_bytes,
    "words": remove_repeated_words,
    "lines": remove_repeated_lines,
    "near": group_near_duplicates,
    "licenses": scan_licenses,
    "language": lambda df: identify_language(
        df, train_language_model(df.withColumn("lang", lit("en")))
    ),
    "contamination": lambda df: flag_contamination(
        df, df.withColumn("item_id", col("doc_id"))
    ),
    "mixing": lambda df: plan_mixture(
        df, df.withColumn("domain", lit("all")), MixtureConfig({"all": 1})
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_treats_duplicate_rows_identically(spark, name):
    input_rows = [
        (None, TEXT),
        (None, TEXT),
        (-5, TEXT),
        (-5, TEXT),
        (2**62, f"{TEXT} more"),
        (2**62, f"{TEXT} more"),
    ]
    input_rows += enumerate([*EDGE_CASE_TEXTS, "long " * 50_000])
    result_df = OPERATORS[name](
        with_clashing_columns(
            make_documents(spark, input_rows), *PASSTHROUGH_COLUMNS, *OUTPUT_COLUMNS
        )
    )
    output_rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(row.doc_id for row in output_rows) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    assert len(set(map(repr, output_rows))) == len(set(input_rows))
    assert {row.text for row in output_rows if row.doc_id in (None, -5)} == {TEXT}
    assert {row[column] for row in output_rows for column in PASSTHROUGH_COLUMNS} == {
        "theirs"
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](make_documents(spark, [])).collect() == []
