import os
import random

import numpy as np
import pytest

from lakeweir.llm import sorted_runs
from lakeweir.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_sequences_with_repeats,
    positions_to_spans,
)


def brute_force_dedup(texts: list, window: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        ngrams = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        kept_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in duplicate_positions
        )
        results[doc_id] = len(data), positions_to_spans(duplicate_positions), kept_bytes
        seen.update(ngrams)
    return results


def collect_results(df) -> dict:
    return collect_by_id(df, "n_bytes", "removed_spans", "kept_bytes")


@pytest.mark.parametrize("runs", [1, 2, 5, 33])
def test_loser_tree_merges_front_coded_runs_and_maintains_prefix_lengths(runs):
    rng = np.random.default_rng(runs)
    input_runs = [
        np.unique(rng.choice([0, 255], (rng.integers(1, 400), 8)), axis=0)
        for _ in range(runs)
    ]
    encoded_runs = [
        sorted_runs.front_encode(run.astype(np.uint8), run > 0) for run in input_runs
    ]
    prefix_lengths = np.concatenate([lengths for lengths, _ in encoded_runs])
    strings = sorted_runs.front_decode(
        prefix_lengths,
        b"".join(suffixes for _, suffixes in encoded_runs),
        np.vstack(input_runs) > 0,
    )
    assert np.array_equal(strings, np.vstack(input_runs))

    order, merged_prefix_lengths = sorted_runs.merge_runs(
        strings, prefix_lengths, [len(run) for run in input_runs]
    )
    expected = sorted(row.tobytes() for row in strings)
    assert sorted(order) == list(range(len(strings)))
    assert [row.tobytes() for row in strings[order]] == expected
    assert list(merged_prefix_lengths) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])),
    ]


def test_removes_only_duplicates_of_at_least_fifty_bytes(spark):
    passage = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWX"
    texts = [
        f"1{passage}2",
        f"3{passage}4",
        f"5{passage[:49]}6",
        passage[:25],
        passage[25:],
    ]
    assert collect_by_id(
        remove_repeated_bytes(make_documents(spark, texts)), "text"
    ) == dict(enumerate([texts[0], "34", *texts[2:]]))


def test_splitting_multibyte_character_yields_valid_utf8_text(spark):
    passage = "0123456789" * 5
    result = collect_by_id(
        remove_repeated_bytes(make_documents(spark, [f"{passage}é", f"a{passage}èb"])),
        "kept_bytes",
        "text",
    )
    assert result[1] == (b"a\xa8b", "ab")


@pytest.mark.parametrize(
    "window, settings",
    [
        (50, {}),
        (50, {"suffixes_per_task": 200, "max_fan": 3}),
        (23, {"suffixes_per_task": 40}),
        (7, {}),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, window, settings):
    sequences = random_sequences_with_repeats(
        random.Random(window), 150, ["a", "b", "\x00", "é"], 160
    )
    texts = [*EDGE_CASE_TEXTS, *map("".join, sequences)]
    assert collect_results(
        remove_repeated_bytes(make_documents(spark, texts), window, **settings)
    ) == brute_force_dedup(texts, window)


def test_handles_long_and_repetitive_texts(spark):
    random_text = "".join(random.Random(1).choices("abcdefgh ", k=70_000))
    texts = [
        "ab" * 30,
        random_text,
        "a" * 150_000,
        "ab" * 20_000,
        f"x{random_text[10_000:60_000]}y",
        "a" * 50,
    ]
    assert collect_results(
        remove_repeated_bytes(make_documents(spark, texts))
    ) == brute_force_dedup(texts, 50)
