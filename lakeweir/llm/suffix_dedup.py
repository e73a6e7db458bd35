"""Deduplicate byte sequences across documents using a distributed sparse suffix array.

Suffixes starting at anchors (see :mod:`lakeweir.llm.pieces`) are sorted with a merge sort that tracks longest
common prefixes, or LCPs (Bingmann, Sanders and Schimek, 2020): tasks sort locally, exchange front-coded runs,
and merge them with loser trees. Every repeated window contains an anchor, so the suffixes of both occurrences
fall in the same interval of the array. Their LCP extends the match to the right, and the bytes stored from
before each anchor extend it to the left. Matches are exact and never rely on hash equality.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    substring,
    transform,
    when,
)

from lakeweir.llm.arrays import group_start_mask, group_minima, non_singleton_mask
from lakeweir.llm.corpus import (
    SPANS_TYPE,
    join_annotations,
    gaps_between_spans,
    text_or_empty,
)
from lakeweir.llm.pieces import ChunkBoundaries, Chunks, DocumentBuffer
from lakeweir.llm.repeats import (
    RepeatFinder,
    PackedRuns,
    find_repeated_spans,
    build_repeat_ranges,
)
from lakeweir.llm.sorted_runs import (
    common_prefix_lengths,
    front_decode,
    front_encode,
    merge_runs,
    argsort_strings,
)

_ANCHOR_BYTES = 16
_SIZES_DTYPE = np.dtype([("prefix", "<i2"), ("parts", np.uint8, 2)])


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    suffixes_per_task: int = 300_000,
    max_fan: int = 512,
) -> DataFrame:
    """Remove repeated bytes from ``text``, adding ``n_bytes`` (original size), ``removed_spans`` and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it is in a window of ``min_bytes`` bytes that also occurs in a
    document with a smaller ``doc_id``. Windows are matched against the original input and never cross document
    boundaries. Repeats within a single document are ignored. Spans are maximal, zero-based and end-exclusive.
    ``kept_bytes`` holds exactly the remaining bytes, while ``text`` also drops partial characters at span
    boundaries. Null text stays null and has zero bytes.

    ``suffixes_per_task`` limits task memory and ``max_fan`` limits the number of runs per merge. Neither
    affects the result.
    """
    finder = SuffixSorter(min_bytes, min(_ANCHOR_BYTES, min_bytes))
    spans_df = find_repeated_spans(
        docs, finder, suffixes_per_task, max_fan
    ).withColumnRenamed("spans", "removed_spans")
    data = text_or_empty().cast("binary")
    spans = coalesce("removed_spans", array().cast(SPANS_TYPE))
    segments = transform(
        gaps_between_spans(spans, length(data)),
        lambda gap: substring(data, gap["start"] + 1, gap["length"]).cast("string"),
    )
    valid_utf8 = transform(
        segments, lambda s: btrim(make_valid_utf8(s), lit("\N{REPLACEMENT CHARACTER}"))
    )
    annotated = join_annotations(docs, spans_df).withColumns(
        {
            "n_bytes": length(data).cast("long"),
            "removed_spans": spans,
            "kept_bytes": array_join(segments, "").cast("binary"),
        }
    )
    # Replace text in a separate projection; otherwise a lambda would read the new text instead of the original.
    return annotated.withColumn(
        "text",
        when(F.size(spans) > 0, array_join(valid_utf8, "")).otherwise(col("text")),
    )


@dataclass(frozen=True)
class SuffixSorter(RepeatFinder):
    """Repeat finder that stores each chunk as a fixed-width sort key.

    The key consists of the suffix (from the anchor to the end of the chunk), zero padding, the left context
    (the bytes before the anchor), and the lengths of the left context and the suffix.
    """

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.window > 255:
            raise ValueError("Repeats are looked for with windows of at most 255 bytes")

    @property
    def lead(self) -> int:
        """The maximum number of bytes before a chunk's anchor."""
        return self.window - self.anchor

    @property
    def width(self) -> int:
        return _align_to_8_bytes(self.window + self.lead + 2)

    def symbols(self, text: bytes) -> bytes:
        return text

    def numbers(self, buffer: DocumentBuffer) -> np.ndarray:
        return np.frombuffer(b"".join(buffer.parts), np.uint8).astype(np.uint64)

    def contents(self, buffer: DocumentBuffer, bounds: ChunkBoundaries) -> np.ndarray:
        padded = np.frombuffer(
            b"".join([bytes(self.lead), *buffer.parts, bytes(self.window)]), np.uint8
        )
        context = sliding_window_view(padded, self.lead + self.window)[bounds.anchors]
        left_len = bounds.anchors - bounds.starts
        right_len = bounds.ends - bounds.anchors
        prefix_masks = np.tri(context.shape[1] + 1, context.shape[1], -1, np.uint8)
        context *= prefix_masks.take(self.lead + right_len, axis=0) - prefix_masks.take(
            self.lead - left_len, axis=0
        )

        keys = np.zeros((len(context), self.width), np.uint8)
        keys[:, : self.window], keys[:, -2 - self.lead : -2] = (
            context[:, self.lead :],
            context[:, : self.lead],
        )
        keys[:, -2], keys[:, -1] = left_len, right_len
        return keys

    def reduce(self, chunks: Chunks) -> tuple[Chunks, np.ndarray]:
        chunks = chunks.take(argsort_strings(chunks.contents))
        first_rows, repeats = self._equal_keys(
            chunks, common_prefix_lengths(chunks.contents)
        )
        return chunks.take(first_rows), repeats

    def pack(self, contents: np.ndarray) -> tuple[np.ndarray, bytes]:
        sizes = np.empty(len(contents), _SIZES_DTYPE)
        sizes["parts"] = contents[:, -2:]
        sizes["prefix"], encoded = front_encode(
            contents, self._text_bytes(sizes["parts"])
        )
        return sizes.view(np.int32), encoded

    def merge(self, runs: PackedRuns, last: bool) -> tuple[Chunks, np.ndarray]:
        sizes = runs.sizes.view(_SIZES_DTYPE)
        chunks = Chunks(
            runs.places,
            front_decode(sizes["prefix"], runs.data, self._text_bytes(sizes["parts"])),
        )
        chunks.contents[:, -2:] = sizes["parts"]
        order, lcp = merge_runs(chunks.contents, sizes["prefix"], runs.lengths)
        chunks = chunks.take(order)
        first_rows, repeats = self._equal_keys(chunks, lcp)
        chunks = chunks.take(first_rows)
        lcp = lcp[lcp < self.width]
        return chunks, (
            np.vstack([repeats, *self._partial_matches(chunks, lcp)])
            if last
            else repeats
        )

    def _text_bytes(self, part_lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the key bytes that hold text, given the left context and suffix lengths."""
        prefix_masks = np.tri(self.width + 1, self.width, -1, bool)
        left_len, right_len = part_lengths.T.astype(np.int64)
        return prefix_masks.take(right_len, axis=0) | (
            prefix_masks[-3] ^ prefix_masks.take(self.width - 2 - left_len, axis=0)
        )

    def _equal_keys(
        self, chunks: Chunks, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the earliest row for each key in the sorted chunks, and repeat ranges for the duplicate rows.

        A duplicate in the same document as the earliest row is not itself a repeat. It is removed only where
        the preceding occurrence is removed.
        """
        is_new_key = lcp < self.width
        key_ids = np.cumsum(is_new_key) - 1
        first_rows = np.flatnonzero(is_new_key)
        rows = np.flatnonzero(non_singleton_mask(is_new_key))
        rows = rows[
            np.lexsort(
                (
                    chunks.places["start"][rows],
                    chunks.places["doc_id"][rows],
                    key_ids[rows],
                )
            )
        ]
        locations = chunks.places.take(rows)
        is_first = group_start_mask(key_ids[rows])
        first_rows[key_ids[rows[is_first]]] = rows[is_first]

        in_later_doc = locations["doc_id"] > group_minima(locations["doc_id"], is_first)
        distance = np.where(in_later_doc, 0, np.diff(locations["start"], prepend=0))
        num_windows = (
            chunks.contents[rows, -2:].sum(axis=1, dtype=np.int64) - self.window + 1
        )
        return (
            first_rows,
            build_repeat_ranges(locations, num_windows, distance)[
                in_later_doc | (~is_first & (distance > 0))
            ],
        )

    def _partial_matches(self, chunks: Chunks, lcp: np.ndarray) -> list[np.ndarray]:
        """Find repeated windows among sorted, distinct chunks that share an anchor.

        Two windows starting ``offset`` bytes before their anchors are equal if their reversed left contexts
        have an LCP of at least ``offset`` and the LCP of their suffixes covers the rest of the window.
        """
        rows = np.flatnonzero(non_singleton_mask(lcp < self.anchor))
        locations = chunks.places.take(rows)
        keys = chunks.contents.take(rows, axis=0)
        right_lcp = lcp[rows]
        left_len = keys[:, -2].copy()
        right_len = keys[:, -1].copy()
        reversed_left = np.zeros(
            (len(rows), _align_to_8_bytes(self.lead + 1)), np.uint8
        )
        reversed_left[:, : self.lead] = keys[:, -2 - self.lead : -2][:, ::-1]
        order = argsort_strings(reversed_left)
        left_lcp = common_prefix_lengths(reversed_left.take(order, axis=0))
        rank = order.argsort()

        repeats = []
        for offset in range(self.lead + 1):
            candidates = np.flatnonzero(
                (left_len >= offset) & (right_len >= self.window - offset)
            )
            right_groups = np.cumsum(right_lcp < self.window - offset)
            left_groups = np.cumsum(left_lcp < offset)
            window_keys = right_groups[candidates] << 32 | left_groups[rank[candidates]]
            order = window_keys.argsort(kind="stable")
            doc_ids = locations["doc_id"][candidates[order]]
            duplicate_rows = candidates[order][
                doc_ids > group_minima(doc_ids, group_start_mask(window_keys[order]))
            ]
            windows = locations.take(duplicate_rows)
            windows["start"] += left_len[duplicate_rows] - offset
            repeats.append(build_repeat_ranges(windows, 1))
        return repeats


def _align_to_8_bytes(size: int) -> int:
    return (size + 7) // 8 * 8
