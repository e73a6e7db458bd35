"""Identify a text's language by estimating its cross entropy against a sample of each language.

A text is parsed greedily into phrases, each the longest substring that also occurs in the sample plus the first
mismatching byte. A suffix automaton of the sample finds those matches in one step per byte. The number
of phrases, times the bits needed to encode one, estimates the cross entropy (Ziv and Merhav, 1993),
and the language with the lowest estimate is predicted.

Prediction takes a single pass with no shuffle. Automaton transitions are vectorized across text chunks in NumPy.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from lakeweir.llm.corpus import with_struct_fields, sample_per_group, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PASSAGE_CHARS = 256
_CHUNK_BYTES = 256
_CHUNKS_PER_BATCH = 8192
# The unknown-language baseline scores best only if encoding the text as raw bytes saves more than this many bits.
_FOREIGN_PRIOR_BITS = 64

_PADDING, _SPACE = 0, ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class PhraseAutomaton:
    """A sample's suffix automaton as a flat transition table. States are row offsets, and 0 is the root.

    ``columns`` maps a byte to its column. A mismatch resets to the root, and padding leaves the state unchanged.
    """

    table: np.ndarray
    columns: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, sample: bytes) -> PhraseAutomaton:
        alphabet = [_PADDING, *sorted(set(sample))]
        columns = np.full(256, len(alphabet), np.uint8)
        columns[alphabet] = range(len(alphabet))
        transitions = _build_suffix_automaton(columns[list(sample)].tolist())
        table = np.zeros((len(transitions), len(alphabet) + 1), np.int32)
        table[:, _PADDING] = np.arange(len(transitions))
        for state, targets in enumerate(transitions):
            for column, target in targets.items():
                table[state, column] = target
        return cls(table.ravel() * table.shape[1], columns, math.log2(len(sample)) + 8)

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        states = np.zeros(chunks.shape[1], np.int32)
        phrase_counts = np.zeros(chunks.shape[1], np.int16)
        for row in chunks:
            states = self.table.take(states + self.columns.take(row))
            phrase_counts += (states == 0) & (row != _PADDING)
        return phrase_counts + (states != 0)


@dataclass(frozen=True)
class LanguageModel:
    automata: dict[str, PhraseAutomaton]

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's best language and probability, normalized over all languages plus an unknown class."""
        normalized = [
            normalize_text(text) if any(map(str.isalpha, text)) else b""
            for text in texts
        ]
        if not self.automata:
            return [(UNDETERMINED, 0.0)] * len(texts)
        bits = self.code_lengths(normalized)
        baseline_bits = (
            8.0 * np.array([len(text) for text in normalized]) + _FOREIGN_PRIOR_BITS
        )
        scores = np.exp2(
            -bits.min(axis=0)
            - np.logaddexp2.reduce(-np.vstack([bits, baseline_bits]), axis=0)
        )
        languages = list(self.automata)
        return [
            (languages[best_index], min(score, 1.0)) if text else (UNDETERMINED, 0.0)
            for text, best_index, score in zip(
                normalized, bits.argmin(axis=0), scores.tolist()
            )
        ]

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the code length in bits for each language (row) and text (column). Phrases never span chunks."""
        counts = [math.ceil(len(text) / _CHUNK_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(count * _CHUNK_BYTES, bytes([_PADDING]))
            for text, count in zip(texts, counts)
        )
        chunks = np.frombuffer(padded, np.uint8).reshape(-1, _CHUNK_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        bits = np.zeros((len(self.automata), len(texts)))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            batch = np.ascontiguousarray(chunks[batch_slice].T)
            for row, automaton in zip(bits, self.automata.values()):
                row += np.bincount(
                    text_indices[batch_slice],
                    automaton.count_phrases(batch),
                    len(texts),
                )
        return bits * [
            [automaton.bits_per_phrase] for automaton in self.automata.values()
        ]


def train_language_model(
    labelled_docs: DataFrame, passages_per_language: int = 192
) -> LanguageModel:
    """Train a model on rows of ``text`` and ``lang``, ignoring rows with no language or no letters.

    Each language uses at most ``passages_per_language`` distinct 256-character passages, sampled deterministically
    by text hash. This bounds the model size, since an automaton has at most two states per byte.
    """
    num_offsets = greatest(F.length("text") - _PASSAGE_CHARS + 1, lit(1))
    passage = substring(
        "text", (pmod(xxhash64("text"), num_offsets) + 1).cast("int"), _PASSAGE_CHARS
    )
    passages = labelled_docs.filter(col("lang") != UNDETERMINED).select(
        "lang", passage.alias("passage")
    )
    valid_passages = passages.filter(col("passage").rlike(r"\p{L}"))
    sampled_passages = sample_per_group(
        valid_passages, "lang", passages_per_language, MAX_LANGUAGES
    )
    samples = defaultdict(bytes)
    for language, text, _ in sorted(sampled_passages.collect()):
        samples[language] += normalize_text(text)
    return LanguageModel(
        {language: PhraseAutomaton.of(sample) for language, sample in samples.items()}
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to each document, based only on its full text.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model is empty.
    Text that matches no trained language gets the closest one, with a score near 0. Ties are broken alphabetically.
    """
    # Only plain values can be broadcast to executors that do not have this package installed.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        {lang: vars(automaton) for lang, automaton in model.automata.items()}
    )

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        local_model = LanguageModel(
            {
                lang: PhraseAutomaton(**fields)
                for lang, fields in broadcast_model.value.items()
            }
        )
        for texts in batches:
            sub_batches = (
                texts[start : start + 1000].to_pylist()
                for start in range(0, len(texts), 1000)
            )
            yield pa.array(
                [
                    result
                    for batch in sub_batches
                    for result in local_model.predict(batch)
                ],
                result_type,
            )

    return with_struct_fields(
        docs, predict_language(text_or_empty()), "lang_pred", "score"
    )


def normalize_text(text: str) -> bytes:
    """Return lowercase UTF-8 with a single space around each word. Non-letter ASCII characters separate words."""
    text_bytes = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY), np.uint8
    )
    in_word = text_bytes != _SPACE
    return b" " + text_bytes[1:][in_word[1:] | in_word[:-1]].tobytes()


def _build_suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Return each state's transitions in the suffix automaton, whose paths from state 0 are the input's substrings."""
    transitions: list[dict[int, int]] = [{}]
    link, max_length, last = [-1], [0], 0

    def add_state(targets: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(targets)
        link.append(suffix_link)
        max_length.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_length[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = link[last] = transitions[state][symbol]
        if max_length[target] > max_length[state] + 1:
            link[target] = link[last] = add_state(
                dict(transitions[target]), link[target], max_length[state] + 1
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = link[last]
                state = link[state]
    return transitions
