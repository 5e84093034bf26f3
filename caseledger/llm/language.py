"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed, left to right, into the longest phrases that occur in a language's
sample. The phrase count times the log of the sample length estimates the text's cross-entropy, and
the language with the lowest estimate is predicted. Text is normalized to lowercase UTF-8, with each
run of non-letter ASCII characters collapsed to a single space.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
)

from caseledger.llm.batches import sanitize_text, with_computed_columns
from caseledger.llm.hashing import hashed_fraction
from caseledger.llm.suffix_automaton import SuffixAutomaton

UNDETERMINED_LANGUAGE = "und"

_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b) in string.ascii_lowercase else 32 for b in range(256)
)
_LETTER_PATTERN = r"\p{L}"
_PASSAGE_PATTERN = r"(?s).{1,200}\S{0,56}"
_MIN_SAMPLE_BYTES = 256

# Parsing is vectorized over lanes of this many bytes. Each lane's start state is speculated from a
# warm-up over the end of the previous lane, and the lane is reparsed if that state proves wrong.
_LANE_LENGTH = 256
_WARMUP_LENGTH = 64


@dataclass(frozen=True)
class LanguageModel:
    """A text sample per language, ordered from the most to the least common language."""

    samples: dict[str, bytes]

    def count_phrases(self, texts: list[str]) -> np.ndarray:
        """Return the phrase counts as a matrix of shape (languages, texts)."""
        normalized = _normalize_texts(texts)
        padded = np.zeros(-(-len(normalized) // _LANE_LENGTH) * _LANE_LENGTH, np.uint8)
        padded[: len(normalized)] = self._symbols[normalized]
        lanes = padded.reshape(-1, _LANE_LENGTH).T.copy()
        text_offsets = np.flatnonzero(normalized == 0)
        start_masks = (
            _find_phrase_starts(table, lanes)[: len(normalized)]
            for table in self._tables
        )
        return np.array(
            [
                np.add.reduceat(mask, text_offsets, dtype=np.int32) - 1
                for mask in start_masks
            ]
        )

    def identify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence score for each text."""
        if not self.samples:
            return np.full(len(texts), UNDETERMINED_LANGUAGE), np.zeros(len(texts))
        bits_per_phrase = np.log2([[len(sample)] for sample in self.samples.values()])
        costs = self.count_phrases(texts) * bits_per_phrase / bits_per_phrase.mean()
        predictions = np.array(list(self.samples))[costs.argmin(axis=0)]
        confidence = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        return (
            np.where(has_letters, predictions, UNDETERMINED_LANGUAGE),
            confidence * has_letters,
        )

    @cached_property
    def _symbols(self) -> np.ndarray:
        """Lookup table from byte to 1-based symbol ID, with 0 for bytes not in any sample."""
        is_used = np.isin(
            np.arange(256), np.frombuffer(b"".join(self.samples.values()), np.uint8)
        )
        return (np.cumsum(is_used) * is_used).astype(np.uint8)

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        symbol_map = self._symbols.tobytes()
        num_symbols = int(self._symbols.max()) + 1
        return [
            _build_transition_table(sample.translate(symbol_map), num_symbols)
            for sample in self.samples.values()
        ]


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    sample_bytes: int = 1 << 18,
) -> LanguageModel:
    """Train a model by uniformly sampling distinct passages from each language's documents.

    The ``sample_bytes`` budget is split equally across languages; raises ``ValueError`` if that
    leaves under 256 bytes each. A task needs up to 8 bytes of memory per sample byte per alphabet
    symbol. Rows with a null label or no letters are ignored, and passages are deduplicated.
    """
    labelled = docs.select(col(label).cast("string"), sanitize_text(text)).toDF(
        "label", "text"
    )
    labelled = labelled.filter(
        col("label").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    max_languages = sample_bytes // _MIN_SAMPLE_BYTES
    sizes = labelled.groupBy("label").agg(F.sum(octet_length("text")).alias("size"))
    sizes = dict(sizes.orderBy(desc("size"), "label").take(max_languages + 1))
    if len(sizes) > max_languages:
        raise ValueError(
            f"sample_bytes={sample_bytes} is too small for over {max_languages} languages."
        )
    bytes_per_language = sample_bytes // max(len(sizes), 1)

    passage_col = explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0))
    passages = labelled.select("label", passage_col.alias("passage"))
    sample_key = hashed_fraction("passage")
    samples = dict.fromkeys(sizes, b"")
    rates = {lang: 2 * bytes_per_language / size for lang, size in sizes.items()}
    while rates:
        rate = map_from_arrays(lit(list(rates)), lit(list(rates.values())))[
            col("label")
        ]
        sampled = passages.filter(
            (sample_key < rate) & col("passage").rlike(_LETTER_PATTERN)
        )
        sampled = sampled.distinct().withColumn("draw", sample_key)
        sampled = sorted(sampled.collect(), key=lambda row: row.draw)
        for lang in rates:
            joined = " ".join(row.passage for row in sampled if row.label == lang)
            samples[lang] = _normalize_texts([joined])[
                1 : bytes_per_language + 1
            ].tobytes()
        # A heavily duplicated language has fewer distinct passages than its size suggests, so
        # retry it at a higher sampling rate.
        undersampled = [
            lang for lang in rates if len(samples[lang]) < bytes_per_language
        ]
        rates = {lang: 4 * rates[lang] for lang in undersampled if rates[lang] < 1}
    return LanguageModel(samples)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its confidence (0 to 1) as ``score``.

    Each extra phrase divides a language's odds by e. Ties go to the language with the most
    training text. Texts that are null or have no letters get ``und`` and 0, as do all texts if the
    model is empty. Each row is parsed in full and independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        LanguageModel(model.samples)
    )

    def identify_batch(texts: pa.Array):
        return broadcast_model.value.identify(texts.to_pylist())

    return with_computed_columns(
        docs, identify_batch, "lang_pred string, score double", sanitize_text(text)
    )


def _normalize_texts(texts: list[str]) -> np.ndarray:
    """Normalize and concatenate the texts, each padded with spaces and preceded by a zero byte."""
    parts = (
        b"\0 %s " % text.lower().encode().translate(_LETTER_TRANSLATION_TABLE)
        for text in texts
    )
    encoded = np.frombuffer(b"".join(parts), np.uint8)
    return encoded[np.append(True, (encoded[1:] != 32) | (encoded[:-1] != 32))]


def _build_transition_table(sample: bytes, num_symbols: int) -> np.ndarray:
    """Build the sample's suffix automaton as a table in which a mismatch starts a new phrase.

    Row ``s < num_symbols`` is the state "a phrase has just started with symbol s"; the automaton's
    states follow. Entries are row indices premultiplied by ``num_symbols``, so adding the next
    symbol gives a flat index into the table.
    """
    automaton = SuffixAutomaton()
    automaton.add(sample)
    transitions = automaton.moves
    root = automaton.moves[0]
    rows = [
        transitions[root[symbol]] if symbol in root else {}
        for symbol in range(num_symbols)
    ] + transitions
    table = np.tile(np.arange(num_symbols, dtype=np.int32), (len(rows), 1))
    for row, row_transitions in enumerate(rows):
        for symbol, state in row_transitions.items():
            table[row, symbol] = num_symbols + state
    table *= num_symbols
    return table


def _find_phrase_starts(table: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Return a flat mask of the symbols that start a phrase. ``lanes`` has one lane per column."""
    num_symbols = table.shape[1]
    transitions = table.ravel()
    state = np.zeros(lanes.shape[1], np.int32)
    for symbols in lanes[-_WARMUP_LENGTH:]:
        state[1:] = transitions.take(state[1:] + symbols[:-1])
    speculated_states = state.tolist()
    starts = np.empty(lanes.shape, bool)
    for step, symbols in enumerate(lanes):
        state = transitions.take(state + symbols)
        starts[step] = state < num_symbols * num_symbols

    end_states = state.tolist()
    transitions_view = memoryview(transitions)
    for lane in range(1, len(end_states)):
        if (state := end_states[lane - 1]) != speculated_states[lane]:
            path = [
                state := transitions_view[state + symbol]
                for symbol in lanes[:, lane].tolist()
            ]
            starts[:, lane], end_states[lane] = (
                np.array(path) < num_symbols * num_symbols,
                state,
            )
    return starts.T.ravel()
