"""Spark job for exact substring deduplication: co-locate identical windows and collect the repeated spans.

Each task splits its documents into chunks, deduplicates them locally, and shuffles the rest in compressed runs
to cells (logical partitions) chosen by routing key. Cell size is bounded, so the number of cells grows with the
corpus. Beyond ``max_fanout`` cells, runs would be too small to shuffle efficiently, so the shuffle takes
several steps, each of which partitions on one digit of the routing key and deduplicates again.
Every step writes its runs to disk, so multi-step shuffles execute in waves, one subset of the cells at a time.

A :class:`RepeatFinder` implements duplicate detection within a cell.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, length, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from lakeweir.llm.arrays import group_start_mask, iter_sorted_groups
from lakeweir.llm.corpus import SPANS_TYPE, select_non_null_texts, materialize_stage
from lakeweir.llm.pieces import (
    LOCATION_DTYPE,
    ChunkBoundaries,
    Chunks,
    DocumentBuffer,
    iter_document_buffers,
)
from lakeweir.storage import filed_by

# Routing keys take 8 bytes each, so the hot key list is at most 8 MB.
_MAX_HOT_KEYS = 1_000_000
_HOT_KEY_SAMPLE_HITS = 32
# When these limits leave fewer tasks than cells, a task processes several cells sequentially.
_PIECES_WORTH_A_TASK, _MAX_TASKS = 50_000, 100_000
# One wave's shuffle files add up to about a quarter of the total size of all runs.
_WAVES_PER_STEP = 4

_RUN_FIELDS = ("places", "sizes", "data")
_REPEAT_FIELDS = ("doc_id", "start", "end", "distance")
# A message holds either a run addressed to a cell or a detected repeat.
_MESSAGE_SCHEMA = pa.schema(
    {"cell": pa.int64()}
    | dict.fromkeys(_RUN_FIELDS, pa.binary())
    | dict.fromkeys(_REPEAT_FIELDS, pa.int64())
)


@dataclass(frozen=True)
class PackedRuns:
    """The concatenated runs received by a cell, in the format produced by :meth:`RepeatFinder.pack`."""

    lengths: list[int]
    places: np.ndarray
    sizes: np.ndarray
    data: bytes


def build_repeat_ranges(
    locations: np.ndarray,
    window_counts: np.ndarray | int,
    distance: np.ndarray | int = 0,
) -> np.ndarray:
    """Build ``(doc_id, start, end, distance)`` rows covering ``window_counts`` windows from each location.

    Distance 0 marks the windows as repeats. Any other distance is a back-reference: a window is a repeat if
    the window ``distance`` positions earlier is one.
    """
    return np.column_stack(
        np.broadcast_arrays(
            locations["doc_id"],
            locations["start"],
            locations["start"] + window_counts,
            distance,
        )
    )


@dataclass(frozen=True)
class RepeatFinder(ABC):
    """Strategy for finding repeated sequences of ``window`` symbols in chunks with anchors of ``anchor`` symbols."""

    window: int
    anchor: int

    # Typical size of a symbol in bytes, used to estimate the number of chunks.
    symbol_bytes = 1
    # Number of routing key bits that remain when a chunk reaches its final cell.
    spare_route_bits = 0

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "A window needs at least one symbol, and must hold its anchor"
            )

    @abstractmethod
    def symbols(self, text: bytes) -> Sequence:
        """Tokenize a text into the sequence of symbols that windows slide over."""

    @abstractmethod
    def numbers(self, buffer: DocumentBuffer) -> np.ndarray:
        """Encode each symbol in a buffer as a 64-bit integer. Equal symbols must get equal values."""

    @abstractmethod
    def contents(
        self, buffer: DocumentBuffer, boundaries: ChunkBoundaries
    ) -> np.ndarray:
        """Extract the payload to store for each chunk."""

    @abstractmethod
    def reduce(self, chunks: Chunks) -> tuple[Chunks, np.ndarray]:
        """Deduplicate new chunks map-side. Return the chunks to shuffle and repeat ranges for the rest."""

    @abstractmethod
    def pack(self, contents: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Serialize a run's contents as one integer per chunk and a byte string."""

    @abstractmethod
    def merge(self, runs: PackedRuns, last: bool) -> tuple[Chunks, np.ndarray]:
        """Deduplicate a cell's runs, as in :meth:`reduce`. If ``last`` is set, every repeat must be found."""


def find_repeated_spans(
    docs: DataFrame, finder: RepeatFinder, chunks_per_cell: int, max_fanout: int = 512
) -> DataFrame:
    """Return the maximal ``spans`` of symbols covered by repeated windows, for each ``doc_id`` that has any."""
    texts = select_non_null_texts(docs).withColumn("text", col("text").cast("binary"))
    sc = docs.sparkSession.sparkContext
    estimated_symbols = (
        texts.agg(F.sum(length("text"))).first()[0] or 0
    ) / finder.symbol_bytes
    estimated_chunks = estimated_symbols * 2 / (finder.window - finder.anchor + 2)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_cells = max(
        math.ceil(estimated_chunks / chunks_per_cell), shuffle_partitions, 2
    )
    num_steps = math.ceil(math.log(num_cells, max_fanout))
    exchange = _MultiStageShuffle(
        finder, chunks_per_cell, math.ceil(num_cells ** (1 / num_steps)), num_steps
    )
    hot_keys = sc.broadcast(_find_skewed_routes(texts, finder, chunks_per_cell / 4))

    # Sort the input so that a retried task produces exactly the same output.
    messages = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: exchange.begin(batches, hot_keys.value),
        from_arrow_schema(_MESSAGE_SCHEMA),
    )
    num_tasks = min(
        num_cells,
        max(shuffle_partitions, math.ceil(estimated_chunks / _PIECES_WORTH_A_TASK)),
        _MAX_TASKS,
    )
    shuffle_fn = _shuffle_messages if num_steps == 1 else _shuffle_in_waves
    repeats = (
        shuffle_fn(messages, exchange, num_tasks)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return materialize_stage(
        repeats.mapInArrow(
            lambda batches: _repeats_to_spans(batches, finder.window),
            f"doc_id long, spans {SPANS_TYPE}",
        )
    )


@dataclass(frozen=True)
class _MultiStageShuffle:
    """Radix-partition chunks into ``fan ** steps`` cells.

    Each step replaces one digit of a chunk's cell ID with the next digit of its routing key. The most
    significant digit is replaced first, so after the first step a run stays within one range of cells.
    """

    finder: RepeatFinder
    pieces_per_cell: int
    fan: int
    steps: int

    def begin(
        self, texts: Iterable[pa.RecordBatch], hot_keys: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        pending_chunks, num_chunks = [], 0
        for buffer, boundaries in _segment_texts(texts, self.finder, hot_keys):
            pending_chunks.append(
                Chunks(boundaries.places, self.finder.contents(buffer, boundaries))
            )
            num_chunks += len(boundaries.places)
            if num_chunks >= self.pieces_per_cell:
                yield from self._enter(pending_chunks)
                num_chunks = 0
        if pending_chunks:
            yield from self._enter(pending_chunks)

    def advance(
        self, messages: Iterable[pa.RecordBatch], step: int
    ) -> Iterator[pa.RecordBatch]:
        current_cell, pending_runs = None, []
        for batch in messages:
            if batch["cell"].null_count:
                yield batch.filter(batch["cell"].is_null())
                batch = batch.filter(batch["cell"].is_valid())
            for target_cell, *run in zip(
                batch["cell"].to_pylist(), *[batch[field] for field in _RUN_FIELDS]
            ):
                if pending_runs and target_cell != current_cell:
                    yield from self._settle(current_cell, pending_runs, step)
                current_cell = target_cell
                pending_runs.append(
                    [zstandard.decompress(field.as_py()) for field in run]
                )
        if pending_runs:
            yield from self._settle(current_cell, pending_runs, step)

    def _enter(self, pending_chunks: list[Chunks]) -> Iterator[pa.RecordBatch]:
        """Deduplicate new chunks and emit the messages for the first shuffle step. Clears ``pending_chunks``."""
        chunks = Chunks.joined(pending_chunks)
        num_cells = self.fan**self.steps
        pending_chunks.clear()
        source_cell = xxh3_64_intdigest(chunks.places[0].tobytes()) % num_cells
        chunks.places["route"] %= num_cells << self.finder.spare_route_bits
        chunks, repeats = self.finder.reduce(chunks)
        yield _repeats_to_messages(repeats)
        yield from self._send(chunks, source_cell, 0)

    def _settle(
        self, cell: int, pending_runs: list[list[bytes]], step: int
    ) -> Iterator[pa.RecordBatch]:
        """Merge a cell's runs, emitting its repeats and any runs for the next step. Clears ``pending_runs``."""
        lengths = [
            len(locations) // LOCATION_DTYPE.itemsize
            for locations, _, _ in pending_runs
        ]
        locations, sizes, data = map(b"".join, zip(*pending_runs))
        pending_runs.clear()
        runs = PackedRuns(
            lengths,
            _decode_byte_planes(locations, lengths, LOCATION_DTYPE),
            _decode_byte_planes(sizes, lengths, np.int32),
            data,
        )
        chunks, repeats = self.finder.merge(runs, last=step == self.steps)
        yield _repeats_to_messages(repeats)
        if step < self.steps:
            yield from self._send(chunks, cell, step)

    def _send(self, chunks: Chunks, cell: int, step: int) -> Iterator[pa.RecordBatch]:
        chunks.places["route"], digits = np.divmod(chunks.places["route"], self.fan)
        digits = digits.astype(np.min_scalar_type(self.fan))
        stride = self.fan ** (self.steps - 1 - step)
        order = digits.argsort(kind="stable")
        for indices in np.split(order, np.flatnonzero(group_start_mask(digits[order])))[
            1:
        ]:
            run = chunks.take(indices)
            sizes, data = self.finder.pack(run.contents)
            fields = (
                _encode_byte_planes(run.places),
                _encode_byte_planes(sizes.astype(np.int32)),
                data,
            )
            message = {
                name: zstandard.compress(field)
                for name, field in zip(_RUN_FIELDS, fields)
            }
            message["cell"] = (
                cell + (int(digits[indices[0]]) - cell // stride % self.fan) * stride
            )
            yield pa.RecordBatch.from_pylist([message], _MESSAGE_SCHEMA)


def _shuffle_messages(
    messages: DataFrame, exchange: _MultiStageShuffle, tasks: int
) -> DataFrame:
    """Run the messages through every shuffle step and return the detected repeats."""
    # Assign cells round-robin, which balances better than hashing. Repeats pass through, partitioned by doc_id.
    partition_id = pmod(coalesce("cell", "doc_id"), lit(tasks)).cast("int")
    for step in range(1, exchange.steps + 1):
        shuffled_messages = messages.repartitionById(
            tasks, partition_id
        ).sortWithinPartitions("cell")
        messages = shuffled_messages.mapInArrow(
            lambda batches, step=step: exchange.advance(batches, step), messages.schema
        )
    return messages.select(*_REPEAT_FIELDS)


def _shuffle_in_waves(
    messages: DataFrame, exchange: _MultiStageShuffle, tasks: int
) -> DataFrame:
    """Run :func:`_shuffle_messages` in waves, staging the runs once and freeing shuffle files between waves."""
    num_waves = min(_WAVES_PER_STEP * exchange.steps, exchange.fan)
    cells_per_digit = exchange.fan ** (exchange.steps - 1)
    tasks = min(tasks, math.ceil(exchange.fan / num_waves) * cells_per_digit)
    highest_digit = floor(col("cell") / cells_per_digit)
    wave_id = coalesce(
        floor(highest_digit * num_waves / exchange.fan), pmod("doc_id", lit(num_waves))
    )
    with filed_by(messages.withColumn("wave", wave_id), "wave") as staged_messages:
        waves = [
            staged_messages.where(col("wave") == i).drop("wave")
            for i in range(num_waves)
        ]
        return reduce(
            DataFrame.union,
            [
                materialize_stage(_shuffle_messages(wave, exchange, tasks))
                for wave in waves
            ],
        )


def _segment_texts(
    texts: Iterable[pa.RecordBatch], finder: RepeatFinder, hot_keys: np.ndarray
) -> Iterator[tuple[DocumentBuffer, ChunkBoundaries]]:
    documents = (
        (doc_id, finder.symbols(text.as_py()))
        for batch in texts
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
    )
    for buffer in iter_document_buffers(documents, finder.window):
        yield buffer, buffer.cut(
            finder.numbers(buffer), finder.window, finder.anchor, hot_keys
        )


def _find_skewed_routes(
    texts: DataFrame, finder: RepeatFinder, skew_threshold: float
) -> np.ndarray:
    """Return the sorted routing keys estimated from a sample to have more than ``skew_threshold`` chunks.

    These hot keys only affect load balancing, never results.
    """
    fraction = min(_HOT_KEY_SAMPLE_HITS / skew_threshold, 1.0)

    def extract_routing_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, boundaries in _segment_texts(batches, finder, np.empty(0, np.uint64)):
            yield pa.record_batch(
                {"route": boundaries.places["route"].astype(np.int64)}
            )

    key_counts = (
        texts.sample(fraction, seed=0)
        .mapInArrow(extract_routing_keys, "route long")
        .groupBy("route")
        .count()
    )
    hot_keys = (
        key_counts.where(col("count") > skew_threshold * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return np.sort(hot_keys.toArrow()["route"].to_numpy().view(np.uint64))


def _encode_byte_planes(rows: np.ndarray) -> bytes:
    """Transpose rows into byte planes (all first bytes, then all second bytes, etc.), which compress far better."""
    return rows.view(np.uint8).reshape(len(rows), -1).T.tobytes()


def _decode_byte_planes(
    planes: bytes, lengths: Sequence[int], dtype: np.dtype
) -> np.ndarray:
    row_bytes = np.dtype(dtype).itemsize
    runs = np.split(
        np.frombuffer(planes, np.uint8), np.cumsum(lengths)[:-1] * row_bytes
    )
    return (
        np.ascontiguousarray(np.hstack([run.reshape(row_bytes, -1) for run in runs]).T)
        .view(dtype)
        .ravel()
    )


def _repeats_to_messages(repeats: np.ndarray) -> pa.RecordBatch:
    """Convert repeat ranges to messages, merging adjacent ranges with the same document and distance."""
    doc_ids, starts, ends, distances = repeats[
        np.lexsort((repeats[:, 1], repeats[:, 0]))
    ].T
    is_range_start = group_start_mask(doc_ids, distances) | (starts != np.roll(ends, 1))
    repeat_columns = [
        doc_ids[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
        distances[is_range_start],
    ]
    null_columns = [
        pa.nulls(len(repeat_columns[0]), _MESSAGE_SCHEMA.field(name).type)
        for name in ("cell", *_RUN_FIELDS)
    ]
    return pa.record_batch([*null_columns, *repeat_columns], schema=_MESSAGE_SCHEMA)


def _repeats_to_spans(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Resolve each document's repeat ranges into the spans covered by its repeated windows."""
    for (doc_id,), rows in iter_sorted_groups(batches, ["doc_id"]):
        repeats = sorted(
            zip(*[rows[field].to_numpy().tolist() for field in _REPEAT_FIELDS[1:]])
        )
        is_repeated = np.zeros(max(end for _, end, _ in repeats), bool)
        for start, end, distance in repeats:
            if distance:
                is_repeated[start:end] |= np.resize(
                    is_repeated[start - distance : start][: end - start], end - start
                )
            else:
                is_repeated[start:end] = True
        if len(starts := np.flatnonzero(is_repeated).astype(np.int32)):
            gaps = np.flatnonzero(starts[1:] - starts[:-1] > window_size)
            spans = pa.StructArray.from_arrays(
                [starts[[0, *gaps + 1]], starts[[*gaps, -1]] + window_size],
                ["start", "end"],
            )
            yield pa.record_batch(
                {
                    "doc_id": [doc_id],
                    "spans": pa.ListArray.from_arrays([0, len(spans)], spans),
                }
            )
