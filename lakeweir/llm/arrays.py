"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """64-bit values mixed one to one, so that every bit of a result depends on every bit of its input."""
    for seed in (-1, -2):
        values = (values ^ (values >> 32)) * odd_multiplier(seed)
    return values ^ (values >> 32)


def odd_multiplier(seed: int) -> np.uint64:
    return np.uint64(xxh3_64_intdigest(b"%d" % seed) | 1)


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive 64-bit symbols."""
    for number, step in enumerate(_doubling_steps(length)):
        symbols = symbols[:-step] * odd_multiplier(number) + symbols[step:]
    return symbols


def rolling_minima(values: np.ndarray, length: int) -> np.ndarray:
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(length: int) -> Iterator[int]:
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it. The first does."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def non_singleton_mask(opens_group: np.ndarray) -> np.ndarray:
    """Whether each row's group has other rows, given which rows open a group."""
    return ~(opens_group & np.roll(opens_group, -1))


def group_minima(values: np.ndarray, opens_group: np.ndarray) -> np.ndarray:
    """For each row, the least value of its group."""
    return np.minimum.reduceat(values, np.flatnonzero(opens_group))[
        np.cumsum(opens_group) - 1
    ]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """The integer keys and the rows of each group, from batches in which a group's rows are consecutive."""
    current, parts = None, []
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(group_start_mask(*columns))
        group_keys = zip(*[column[starts].tolist() for column in columns])
        for key, (start, end) in zip(group_keys, pairwise([*starts, len(batch)])):
            if parts and key != current:
                yield current, pa.Table.from_batches(parts)
                parts = []
            current = key
            parts.append(batch.slice(start, end - start))
    if parts:
        yield current, pa.Table.from_batches(parts)
