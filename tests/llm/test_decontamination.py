import random
from itertools import combinations

import pytest

from lakeweir.llm.decontamination import OverlapRule, find_overlaps, flag_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id long, text string"


def overlaps(doc: list[str], item: list[str]) -> bool:
    window, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
    return window >= 8 and any(
        sum(
            a != b
            for a, b in zip(doc[doc_start : doc_start + window], item[item_start:])
        )
        <= max_mismatches
        for doc_start in range(len(doc) - window + 1)
        for item_start in range(len(item) - window + 1)
    )


def test_allows_at_most_two_mismatches_in_thirteen_words(spark):
    item = [f"w{i}" for i in range(13)]
    changes = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ", ".join(
            "OTHER" if pos in changed else word.upper() for pos, word in enumerate(item)
        )
        for changed in changes
    ]
    flagged_df = flag_contamination(
        make_documents(spark, texts),
        spark.createDataFrame([(7, " ".join(item))], ITEMS_SCHEMA),
    )
    assert collect_by_id(flagged_df, "contaminated") == {
        doc_id: len(changed) == 2 for doc_id, changed in enumerate(changes)
    }


@pytest.mark.parametrize("max_broadcast_seeds", [0, 10_000])
def test_matches_brute_force_with_and_without_broadcast(spark, max_broadcast_seeds):
    rng = random.Random(9)
    items = [random_words(rng, length, 12) for length in (5, 8, 12, 13, 14, 25, 40)]
    docs = []
    for _ in range(300):
        excerpt = rng.choice(items)[rng.choice([0, 0, 1, 9]) :]
        excerpt = [word if rng.random() < 0.85 else "changed" for word in excerpt]
        docs.append(
            [
                *random_words(rng, rng.randrange(9), 12),
                *excerpt,
                *random_words(rng, rng.randrange(9), 12),
            ]
        )
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    flagged_df = flag_contamination(
        make_documents(spark, map(" ".join, docs)),
        benchmark_df,
        max_broadcast_seeds=max_broadcast_seeds,
    )
    assert collect_by_id(flagged_df, "item_ids") == {
        doc_id: [item_id for item_id, item in enumerate(items) if overlaps(doc, item)]
        for doc_id, doc in enumerate(docs)
    }


def test_finds_overlap_at_end_of_long_text(spark):
    item = " ".join(random_words(random.Random(1), 30))
    overlaps_df = find_overlaps(
        make_documents(spark, ["filler " * 300_000 + item]),
        spark.createDataFrame([(4, item)], ITEMS_SCHEMA),
    )
    assert rows(overlaps_df) == [(0, 4, 300_000 + offset, 13) for offset in range(18)]


def test_handles_edge_case_and_duplicate_benchmark_items(spark):
    first, second = (" ".join(random_words(random.Random(seed), 15)) for seed in (1, 2))
    benchmark_df = spark.createDataFrame(
        [(1, first), (1, first), (None, second), *enumerate(EDGE_CASE_TEXTS, 5)],
        ITEMS_SCHEMA,
    )
    docs_df = make_documents(spark, [first, second, *EDGE_CASE_TEXTS])
    flagged_df = flag_contamination(docs_df, benchmark_df).filter("contaminated")
    assert collect_by_id(flagged_df, "item_ids", "n_overlaps") == {
        0: ([1], 3),
        1: ([], 3),
    }
    assert (
        flag_contamination(docs_df, benchmark_df.limit(0))
        .filter("contaminated")
        .count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        OverlapRule(masks=("111111",))
