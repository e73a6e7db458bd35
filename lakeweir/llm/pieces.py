"""Split texts into content-defined chunks, so that identical windows of symbols can be co-located.

Each window's anchor is its minimizer: the short n-gram inside it with the smallest hash. Identical windows
have identical anchors regardless of position, and adjacent windows usually share one. A chunk is a sequence
of consecutive windows with the same anchor, so partitioning chunks by anchor shuffles only a few copies of
the text rather than every window separately.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from lakeweir.llm.arrays import (
    group_start_mask,
    odd_multiplier,
    mix64,
    rolling_hashes,
    rolling_minima,
)

LOCATION_DTYPE = np.dtype([("route", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])

# Small enough for a buffer's hashes to fit in the CPU cache.
_BUFFER_SYMBOLS = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Chunks:
    """Chunk locations (``places``, see :data:`LOCATION_DTYPE`) and ``contents``, with one row per chunk."""

    places: np.ndarray
    contents: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def take(self, indices: np.ndarray) -> Chunks:
        return Chunks(self.places.take(indices), self.contents.take(indices, axis=0))

    @classmethod
    def joined(cls, parts: Sequence[Chunks]) -> Chunks:
        return cls(
            np.concatenate([part.places for part in parts]),
            np.concatenate([part.contents for part in parts]),
        )


@dataclass(frozen=True)
class ChunkBoundaries:
    """Each chunk's start, anchor and end offsets within a buffer, and its location in the corpus."""

    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class DocumentBuffer:
    """Document ``parts`` treated as one concatenated sequence, with each part's document ID and source offset."""

    parts: Sequence[Sequence]
    doc_ids: Sequence[int]
    offsets: Sequence[int]

    def cut(
        self,
        symbols: np.ndarray,
        window_size: int,
        anchor_size: int,
        hot_keys: np.ndarray,
    ) -> ChunkBoundaries:
        """Compute the buffer's chunk boundaries, given its symbols as 64-bit integers.

        A window whose anchor's routing key is in ``hot_keys`` (which must be sorted) becomes its own chunk. It is
        keyed by a hash of the whole window, which reduces the skew caused by very common anchors.
        """
        lengths = np.array([len(part) for part in self.parts])
        part_starts = np.cumsum(lengths) - lengths
        part_idx = np.repeat(np.arange(len(lengths)), lengths - window_size + 1)
        starts = np.arange(len(part_idx)) + part_idx * (window_size - 1)

        hashes = rolling_hashes(symbols, anchor_size) * odd_multiplier(-3)
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchors = (
            rolling_minima(indexed_hashes, window_size - anchor_size + 1)[starts]
            & _POSITION_MASK
        ).view(np.int64)
        first_windows = np.flatnonzero(group_start_mask(anchors))
        window_counts = np.diff(first_windows, append=len(anchors))
        anchors = anchors[first_windows]
        routing_keys = mix64(hashes[anchors])

        if (
            len(hot_keys)
            and (
                is_hot := hot_keys.take(
                    hot_keys.searchsorted(routing_keys), mode="clip"
                )
                == routing_keys
            ).any()
        ):
            chunk_idx = np.repeat(
                np.arange(len(first_windows)), np.where(is_hot, window_counts, 1)
            )
            first_windows = (
                first_windows[chunk_idx]
                + np.arange(len(chunk_idx))
                - chunk_idx.searchsorted(chunk_idx)
            )
            window_counts = np.where(is_hot, 1, window_counts)[chunk_idx]
            anchors = np.where(
                is_hot[chunk_idx], starts[first_windows], anchors[chunk_idx]
            )
            routing_keys = np.where(
                is_hot[chunk_idx],
                mix64(rolling_hashes(symbols, window_size)[starts[first_windows]]),
                routing_keys[chunk_idx],
            )

        starts = starts[first_windows]
        part_idx = part_idx[first_windows]
        locations = np.empty(len(first_windows), LOCATION_DTYPE)
        locations["route"], locations["doc_id"] = (
            routing_keys,
            np.array(self.doc_ids)[part_idx],
        )
        locations["start"] = starts + (np.array(self.offsets) - part_starts)[part_idx]
        return ChunkBoundaries(
            starts, anchors, starts + window_counts + window_size - 1, locations
        )


def iter_document_buffers(
    documents: Iterable[tuple[int, Sequence]], window_size: int
) -> Iterator[DocumentBuffer]:
    """Yield buffers that cover every window exactly once. Long documents span several buffers, with overlap."""
    pending_parts, num_symbols = [], 0
    for doc_id, symbols in documents:
        for offset in range(0, len(symbols) - window_size + 1, _BUFFER_SYMBOLS):
            part = symbols[offset : offset + _BUFFER_SYMBOLS + window_size - 1]
            pending_parts.append((part, doc_id, offset))
            num_symbols += len(part)
            if num_symbols >= _BUFFER_SYMBOLS:
                yield DocumentBuffer(*zip(*pending_parts))
                pending_parts, num_symbols = [], 0
    if pending_parts:
        yield DocumentBuffer(*zip(*pending_parts))
