"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n\n\n",
    "x",
    "\x00\x00",
    "héllo wörld 世界 🙂",
]


def make_documents(spark, texts, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts with IDs assigned from 0.

    Rows are reversed to expose any dependence on input order.
    """
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string").coalesce(
        num_partitions
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in names})


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``key``, with a single value for one column or a tuple for several."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def random_sequences_with_repeats(
    rng: random.Random, count: int, alphabet: list[str], span_length_limit: int
) -> list[list[str]]:
    """Generate sequences that mix random symbols, short repeating patterns and copies of earlier spans."""
    sequences = []
    for _ in range(count):
        sequence = []
        sequences.append(sequence)
        for _ in range(rng.randrange(6)):
            length = rng.randrange(span_length_limit)
            source = rng.choice(sequences)
            random_draw = rng.random()
            if random_draw < 0.5 and source:
                start = rng.randrange(len(source))
                sequence += source[start : start + length]
            elif random_draw < 0.65:
                sequence += (rng.choices(alphabet, k=rng.randint(1, 3)) * length)[
                    :length
                ]
            else:
                sequence += rng.choices(alphabet, k=length)
    rng.shuffle(sequences)
    return sequences


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
