import os
import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import numpy as np
import pytest

from lakeweir.llm.fm_index import FMIndex, WaveletTree
from lakeweir.llm.substring_dedup import remove_repeated_words
from lakeweir.storage import new_scratch_folder, scratch_scope
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_sequences_with_repeats,
    random_words,
    positions_to_spans,
)


def brute_force_dedup(texts: list, window: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        words, duplicate_positions = tuple((text or "").encode().split()), set()
        for start in range(len(words) - window + 1):
            if words[start : start + window] in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(words[start : start + window])
        results[doc_id] = (
            len(words),
            positions_to_spans(duplicate_positions),
            [word for pos, word in enumerate(words) if pos not in duplicate_positions],
        )
    return results


def collect_results(df) -> dict:
    results = collect_by_id(df, "n_words", "removed_spans", "text")
    return {
        doc_id: (n_words, spans, (text or "").encode().split())
        for doc_id, (n_words, spans, text) in results.items()
    }


def get_file_sizes(directories: list) -> dict:
    sizes = {}
    for directory in directories:
        for path in (
            os.path.join(parent, name)
            for parent, _, names in os.walk(directory)
            for name in names
        ):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes


def run_with_disk_usage(spark, texts: list, **settings) -> tuple[dict, int, int]:
    """Deduplicate the texts and return (results, peak shuffle and scratch bytes, remaining scratch bytes)."""
    shuffle_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    with scratch_scope(spark), ThreadPoolExecutor(1) as pool:
        scratch_dir = Path(urlparse(new_scratch_folder(spark, "any")).path).parent
        directories = [scratch_dir, *shuffle_dirs]
        done = Event()
        existing_files = get_file_sizes(directories)

        def monitor_disk_usage() -> int:
            max_bytes = 0
            while not done.wait(0.05):
                max_bytes = max(
                    max_bytes,
                    sum(
                        size
                        for path, size in get_file_sizes(directories).items()
                        if path not in existing_files
                    ),
                )
            return max_bytes

        monitor_future = pool.submit(monitor_disk_usage)
        try:
            result_df = remove_repeated_words(make_documents(spark, texts), **settings)
        finally:
            done.set()
        peak_bytes = monitor_future.result()
        return (
            collect_results(result_df),
            peak_bytes,
            sum(get_file_sizes([scratch_dir]).values()),
        )


def test_wavelet_tree_rank_matches_stable_sort():
    symbols = np.random.default_rng(0).integers(0, 37, 320)
    ranks = WaveletTree(symbols).sorted_rank(symbols, np.arange(len(symbols)))
    assert np.array_equal(ranks, symbols.argsort(kind="stable").argsort())


@pytest.mark.parametrize(
    "symbols",
    [
        [0],
        [0] * 64,
        [5],
        [0, 1] * 16,
        [3] * 200 + [0, 9],
        np.random.default_rng(1).zipf(1.5, 700) % 90,
    ],
    ids=["one", "constant", "gap", "even", "lopsided", "skewed"],
)
def test_wavelet_tree_ranks_any_symbol_at_any_position(symbols):
    symbols = np.array(symbols)
    query_symbols, positions = np.indices(
        (symbols.max() + 1, len(symbols) + 1)
    ).reshape(2, -1)
    expected = [
        np.sum(symbols < symbol) + np.sum(symbols[:pos] == symbol)
        for symbol, pos in zip(query_symbols, positions)
    ]
    assert np.array_equal(
        WaveletTree(symbols).sorted_rank(query_symbols, positions), expected
    )


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    samples = np.random.default_rng(2).zipf(1.3, 100_000)
    _, symbols, counts = np.unique(samples, return_inverse=True, return_counts=True)
    entropy = np.sum(counts * np.log2(len(symbols) / counts))
    assert (
        WaveletTree(symbols).bits
        < entropy + len(symbols)
        < 0.7 * len(symbols) * np.log2(len(counts))
    )


@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    passages = [
        bytes(rng.choices([1, 2, 3], k=rng.randint(1, 30))) + b"\0" for _ in range(40)
    ]
    joined = b"".join(passages)
    ends = np.cumsum([len(passage) for passage in passages]) - 1
    starts = np.append(0, ends[:-1] + 1)
    expected = {
        (passage_id, pos - start): length
        for passage_id, (start, end) in enumerate(zip(starts, ends))
        for pos in range(start, end)
        for length in range(2, end - pos + 1)
        if joined[pos : pos + length] in joined[:start]
    }
    text = np.frombuffer(joined, np.uint8).astype(np.int32)
    match_batches = FMIndex(text).long_matches(text, starts, ends, starts, threshold=2)
    assert {
        (passage_id, offset): length
        for batch in match_batches
        for passage_id, offset, length in zip(*batch)
    } == expected


def test_removes_twenty_word_duplicate_and_preserves_remaining_whitespace(spark):
    passage = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(passage),
        "Title\n\n" + "\t".join(passage) + " end.\nBye",
        " ".join(passage[1:]),
        " ".join(passage).upper(),
    ]
    assert collect_by_id(
        remove_repeated_words(make_documents(spark, texts)), "text"
    ) == dict(enumerate([texts[0], "Title\n\nend.\nBye", *texts[2:]]))


@pytest.mark.parametrize(
    "window, settings",
    [
        (20, {}),
        (20, {"passages_per_shard": 40, "max_fan": 3}),
        (8, {"passages_per_shard": 300}),
        (3, {}),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, window, settings):
    rng = random.Random(window)
    sequences = random_sequences_with_repeats(
        rng, 150, ["a", "A", "é\xa0b", "\x00", "\x1c"], 70
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(word + rng.choice([" ", "\n", "\t\r "]) for word in words)
            for words in sequences
        ),
    ]
    assert collect_results(
        remove_repeated_words(make_documents(spark, texts), window, **settings)
    ) == brute_force_dedup(texts, window)


def test_handles_long_and_repetitive_texts(spark):
    words = random_words(random.Random(1), 40_000)
    texts = [
        " ".join(words),
        "la " * 100_000,
        " ".join(["start", *words[5_000:38_000], "end"]),
        "la " * 20,
    ]
    assert collect_results(
        remove_repeated_words(make_documents(spark, texts))
    ) == brute_force_dedup(texts, 20)


def test_second_pass_does_not_double_disk_usage(spark):
    rng = random.Random(2)
    sequences = [random_words(rng, 500, vocabulary=10**9) for _ in range(400)]
    texts = [
        " ".join(words)
        for words in [*sequences, *(sequence[100:140] for sequence in sequences[::8])]
    ]
    one_pass_result, one_pass_peak_bytes, _ = run_with_disk_usage(spark, texts)
    two_pass_result, two_pass_peak_bytes, remaining_bytes = run_with_disk_usage(
        spark, texts, passages_per_shard=700, max_fan=8
    )
    assert one_pass_result == two_pass_result == brute_force_dedup(texts, 20)
    assert two_pass_peak_bytes < 1.6 * one_pass_peak_bytes
    assert remaining_bytes < 0.1 * one_pass_peak_bytes


def test_multi_pass_handles_input_with_no_full_window(spark):
    result_df = remove_repeated_words(make_documents(spark, EDGE_CASE_TEXTS), max_fan=3)
    assert collect_results(result_df) == brute_force_dedup(EDGE_CASE_TEXTS, 20)


def test_spans_are_not_broadcast(spark, capsys):
    remove_repeated_words(make_documents(spark, ["la " * 30] * 2)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
