import random

from lakeweir.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_sequences_with_repeats,
)


def brute_force(texts: list) -> dict:
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        lines, duplicate_positions = text.split("\n") if text else [], set()
        for start in range(len(lines) - 2):
            window = tuple(line.strip(" \t\r") for line in lines[start : start + 3])
            if window in seen and any(window):
                duplicate_positions.update(range(start, start + 3))
            seen.add(window)
        deduped_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in duplicate_positions
        )
        results[doc_id] = text and deduped_text, len(lines), len(duplicate_positions)
    return results


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\r\n b\nc\nd\ny",
        "a\nb\nz\nc\nd",
        "p\nq\nr\np\nq\nr",
        "b\nc\nd",
    ]
    assert collect_by_id(
        remove_repeated_lines(make_documents(spark, texts)), "text", "n_removed"
    ) == {
        0: (texts[0], 0),
        1: ("x\ny", 4),
        2: (texts[2], 0),
        3: ("p\nq\nr", 3),
        4: ("", 3),
    }


def test_matches_brute_force(spark, many_tasks):
    sequences = random_sequences_with_repeats(
        random.Random(3), 200, ["", " ", "a", "a\r", *"bcdefghijklmnopé"], 8
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map("\n".join, sequences),
        "same\n" * 50_000,
    ]
    assert collect_by_id(
        remove_repeated_lines(make_documents(spark, texts)),
        "text",
        "n_lines",
        "n_removed",
    ) == brute_force(texts)
