"""Deduplicate word sequences across a corpus using one FM-index per shard.

Searching every shard for every document would be quadratic in corpus size. Passages are therefore sharded
by content (see :mod:`lakeweir.llm.pieces`), so each is queried against a single index: that of the shard
containing all its candidate matches. Backward search computes matching statistics against earlier passages,
and matches that span a full window are reported.
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    flatten,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from lakeweir.functions.columns import bind
from lakeweir.llm.arrays import group_start_mask, non_singleton_mask, hash_words
from lakeweir.llm.corpus import (
    SPANS_TYPE,
    with_struct_fields,
    join_annotations,
    hint_shuffle_join,
    gaps_between_spans,
    text_or_empty,
)
from lakeweir.llm.fm_index import TERMINATOR, FMIndex
from lakeweir.llm.pieces import ChunkBoundaries, Chunks, DocumentBuffer
from lakeweir.llm.repeats import (
    RepeatFinder,
    PackedRuns,
    find_repeated_spans,
    build_repeat_ranges,
)

_ANCHOR_WORDS = 5
_PASSAGE_BATCH_SIZE = 8192


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    passages_per_shard: int = 60_000,
    max_fan: int = 512,
) -> DataFrame:
    """Remove repeated word sequences from ``text``, adding ``n_words`` (original count) and ``removed_spans``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is in a
    window of ``min_words`` consecutive words that also starts earlier, either in a document with a smaller
    ``doc_id`` or in the same document. Windows are matched against the original input. Spans are maximal,
    zero-based, end-exclusive word ranges. Retained words keep their trailing whitespace. Null text stays null
    and has zero words.

    ``passages_per_shard`` limits the index size and ``max_fan`` limits the number of runs a task emits.
    Neither affects the result.
    """
    finder = PassageRepeatFinder(min_words, min(_ANCHOR_WORDS, min_words))
    spans_df = find_repeated_spans(
        docs, finder, passages_per_shard, max_fan
    ).withColumnRenamed("spans", "removed_spans")
    spans = coalesce("removed_spans", array().cast(SPANS_TYPE))

    def remove_spans(words: Column) -> Column:
        gaps = gaps_between_spans(spans, size(words))
        retained_words = flatten(
            transform(gaps, lambda gap: F.slice(words, gap["start"] + 1, gap["length"]))
        )
        return struct(
            when(size(spans) > 0, array_join(retained_words, ""))
            .otherwise(col("text"))
            .alias("text"),
            size(words).cast("long").alias("n_words"),
            spans.alias("removed_spans"),
        )

    tokens = regexp_extract_all(text_or_empty(), lit(r"\S+\s*"), 0)
    return with_struct_fields(
        join_annotations(docs, hint_shuffle_join(spans_df)),
        bind(tokens, remove_spans),
        "text",
        "n_words",
        "removed_spans",
    )


@dataclass(frozen=True)
class PassageRepeatFinder(RepeatFinder):
    """Repeat finder that stores each chunk as a passage of words joined by single spaces."""

    symbol_bytes = 6
    spare_route_bits = 24

    def symbols(self, text: bytes) -> list[bytes]:
        return text.split()

    def numbers(self, buffer: DocumentBuffer) -> np.ndarray:
        return hash_words(chain.from_iterable(buffer.parts))

    def contents(self, buffer: DocumentBuffer, bounds: ChunkBoundaries) -> np.ndarray:
        words = list(chain.from_iterable(buffer.parts))
        passages = (
            b" ".join(words[start:end])
            for start, end in zip(bounds.starts.tolist(), bounds.ends.tolist())
        )
        return np.fromiter(passages, object)

    def pack(self, contents: np.ndarray) -> tuple[np.ndarray, bytes]:
        return np.fromiter(map(len, contents), np.int32), b"".join(contents)

    def merge(self, runs: PackedRuns, last: bool) -> tuple[Chunks, np.ndarray]:
        passages = (
            runs.data[start:end]
            for start, end in pairwise([0, *np.cumsum(runs.sizes).tolist()])
        )
        return self.reduce(Chunks(runs.places, np.fromiter(passages, object)))

    def reduce(self, chunks: Chunks) -> tuple[Chunks, np.ndarray]:
        """Find repeats among passages that share an anchor, dropping fully repeated passages from later stages."""
        routes = chunks.places["route"]
        rows = routes.argsort()
        rows = rows[non_singleton_mask(group_start_mask(routes[rows]))]
        sort_keys = [
            chunks.places[field][rows] for field in ("route", "start", "doc_id")
        ]
        order = np.lexsort(sort_keys)
        candidate_rows = rows[order][
            group_start_mask(*[key[order] for key in sort_keys])
        ]

        keep_mask = np.ones(len(chunks), bool)
        keep_mask[rows] = False
        windows = chunks.places[:0]
        if len(candidate_rows):
            windows, keep_mask[candidate_rows] = self._search(
                chunks.take(candidate_rows)
            )
        return chunks.take(np.flatnonzero(keep_mask)), build_repeat_ranges(windows, 1)

    def _search(self, chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
        """Return the locations of repeated windows and a mask of passages with at least one unseen window.

        ``chunks`` must be in corpus order.
        """
        passages = pa.array(chunks.contents, pa.large_binary()).dictionary_encode()
        words = pc.split_pattern(passages.dictionary, " ")
        bounds = words.offsets.to_numpy().astype(np.int64)
        text = np.insert(
            words.flatten().dictionary_encode().indices.to_numpy() + 1,
            bounds[1:],
            TERMINATOR,
        )
        bounds += np.arange(len(bounds))
        index = FMIndex(text)

        # Distinct passages are indexed once, in first-seen order, so earlier passages form a prefix of the text.
        passage_ids = passages.indices.to_numpy()
        starts = bounds[passage_ids]
        ends = bounds[passage_ids + 1] - 1
        limits = np.append(0, np.maximum.accumulate(ends)[:-1])
        first_row_per_anchor = np.unique(chunks.places["route"], return_index=True)[1]
        query_rows = np.delete(np.arange(len(chunks)), first_row_per_anchor)

        matches = [chunks.places[:0]]
        unseen_counts = ends - starts - self.window + 1
        for batch_start in range(0, len(query_rows), _PASSAGE_BATCH_SIZE):
            batch = query_rows[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
            for passage, offset, _ in index.long_matches(
                text, starts[batch], ends[batch], limits[batch], self.window
            ):
                windows = chunks.places.take(batch[passage])
                windows["start"] += offset
                matches.append(windows)
                unseen_counts[batch[passage]] -= 1
        return np.concatenate(matches), unseen_counts > 0
