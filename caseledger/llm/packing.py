"""Sequence packing for tokenised documents using best-two-fit bin packing.

The algorithm is from Friesen and Langston (1991). Pieces of equal length are interchangeable, so
it runs once for the whole corpus on the length histogram, which has at most ``capacity`` entries.
Spark then assigns each piece to a slot that the packing plan reserves for its length.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from caseledger.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    sanitize_text,
    temp_column_name,
)
from caseledger.llm.vocabularies import read_vocabulary
from caseledger.operators.skew import with_preceding_sums
from caseledger.sources.scratch import materialize

_BATCH_BYTES = 2 << 20
_CACHE_BYTES = 5 << 20
_ID_BYTES = 4


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split the result if it exceeds ``capacity``.

    Returns ``(key, piece, start, length, ids)``. When a document is split, its first piece holds
    the remainder and the others are full. ``ids`` are little-endian unsigned 32-bit integers. A
    null or empty text yields only ``end_id``. Rows are processed independently, even if they share
    a key. The tokenizer defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    definition = read_vocabulary(tokenizer_file, "byte_bpe_50k.json")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_batch(texts: pa.Array, keys: pa.Array):
        pieces = []
        for row_idx, ids in enumerate(
            _get_encoder(broadcast_definition.value).encode(texts)
        ):
            ids += pack("<I", end_id)
            bounds = [0, *reversed(range(len(ids) // _ID_BYTES, 0, -capacity))]
            for piece_idx, (start, stop) in enumerate(pairwise(bounds)):
                piece_ids = ids[start * _ID_BYTES : stop * _ID_BYTES]
                pieces.append((row_idx, piece_idx, start, stop - start, piece_ids))
        row_indices, *columns = zip(*pieces)
        return keys.take(list(row_indices)), *columns

    input_df = docs.select(sanitize_text(text), key)
    schema = f"`{key}` {input_df.dtypes[1][1]}, piece int, start bigint, length bigint, ids binary"
    return map_batches(input_df, tokenize_batch, schema, _BATCH_BYTES)


def pack_pieces(
    pieces: DataFrame, *, key: str = "doc_id", capacity: int = 2048
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Every row, including duplicates, gets its own slot, and sequences have no gaps. Pieces of equal
    length are assigned in ``key`` order, nulls first. Raises ``ValueError`` unless every ``length``
    is between 1 and ``capacity``.
    """
    row_id_col = temp_column_name()
    pieces = pieces.drop("sequence_id", "offset")
    pieces = materialize(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    lengths = pieces.select(row_id_col, col(key).alias("key"), "length")
    length_counts = dict(lengths.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every piece must have a length of 1 to {capacity}.")

    # A run is one slot repeated across all sequences of a pattern. Runs and pieces are both
    # ordered by length, so they can be matched by position.
    runs, n_sequences = [], 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offsets = np.cumsum([0, *pattern])
        runs += [
            (length, n_sequences, offset, repeats)
            for length, offset in zip(pattern, offsets)
        ]
        n_sequences += repeats
    sizes, first_sequence_ids, offsets, repeats = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    run_starts = np.cumsum(repeats) - repeats

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        global_rank = (
            run_starts[sizes.searchsorted(length.to_numpy())] + rank.to_numpy()
        )
        run_idx = run_starts.searchsorted(global_rank, "right") - 1
        fields = (
            first_sequence_ids[run_idx] + global_rank - run_starts[run_idx],
            offsets[run_idx],
        )
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    ranked = with_preceding_sums(lengths, ["length"], ["key", row_id_col], rank=lit(1))
    assignments = ranked.select(
        row_id_col, inline(array(assign_slot("length", "rank")))
    )
    return pieces.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, offsets)`` rows, with one offset per piece."""
    parts = array_sort(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Run best-two-fit on a length histogram, yielding each length pattern and its repeat count.

    Each sequence is filled greedily with the longest piece that fits. If it then has free space and
    more than one piece, its shortest piece is swapped for the best pair of unpacked pieces, provided
    they fill more of the space. The same pattern would recur while enough pieces remain, so all its
    repeats are emitted in one step.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        pattern, free_space, evicted = [], capacity, 0
        while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
            length = int(candidates[-1])
            count = min(int(remaining[length]), free_space // length)
            pattern += [length] * count
            remaining[length] -= count
            free_space -= length * count
        if len(pattern) > 1 and (
            pair := _find_best_pair(remaining, pattern[-1], pattern[-1] + free_space)
        ):
            evicted = pattern.pop()
            remaining[evicted] += 1
            np.subtract.at(remaining, pair, 1)
            pattern += pair
        required = Counter(pattern).items()
        repeats = max(
            0,
            min(
                (remaining[size] - (size == evicted)) // count
                for size, count in required
            ),
        )
        np.subtract.at(remaining, pattern, repeats)
        yield pattern, int(repeats) + 1


def _find_best_pair(
    remaining: np.ndarray, current_length: int, max_total: int
) -> list[int]:
    """Return the two available lengths with the largest sum up to ``max_total``.

    Ties go to the most balanced pair. The result is empty if no sum exceeds ``current_length``.
    """
    sizes = np.flatnonzero(remaining[:max_total])
    shorter = sizes[2 * sizes <= max_total][::-1]
    longer = sizes[sizes.searchsorted(max_total - shorter, "right") - 1]
    totals = (shorter + longer) * ((shorter < longer) | (remaining[shorter] > 1))
    if totals.max(initial=0) <= current_length:
        return []
    return [int(longer[totals.argmax()]), int(shorter[totals.argmax()])]


class _CachingEncoder:
    """A tokenizer wrapper that caches token IDs per word when they do not depend on context.

    This holds for plain byte-level BPE, where a token never spans a word and the whitespace after it.
    """

    def __init__(self, definition: bytes):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(re.fullmatch("[!-~]+", token.content) for token in added_tokens)
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and None not in map(self._tokenizer.token_to_id, ByteLevel.alphabet())
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [np.array(ids, "<u4").tobytes() for ids in self._encode_each(texts)]
        data, bounds = flatten_bytes(texts)
        is_boundary = _find_word_ends(data)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        dict_encoded = pa.concat_arrays(
            [self._words, unflatten_bytes(data, word_bounds)]
        ).dictionary_encode()
        words = dict_encoded.dictionary
        n_cached = len(self._words)
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words[n_cached:])]
        )
        ids, id_bounds = flatten_bytes(word_ids.take(dict_encoded.indices[n_cached:]))

        # Frequent words tend to appear first, so evict the newer half when the cache is full.
        cumulative_bytes = flatten_bytes(words)[1][1:]
        is_full = len(cumulative_bytes) and cumulative_bytes[-1] > _CACHE_BYTES
        n_retained = (
            cumulative_bytes.searchsorted(_CACHE_BYTES // 2) if is_full else len(words)
        )
        self._words, self._word_ids = words[:n_retained], word_ids[:n_retained]
        return unflatten_bytes(
            ids, id_bounds[word_bounds.searchsorted(bounds)]
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks to amortise the tokenizer's per-call overhead.

        Words are only concatenated where the tokenizer will split them apart again.
        """
        data, bounds = flatten_bytes(words)
        chunk_bounds = bounds[
            ~_find_word_ends(data)[bounds] | (np.arange(len(bounds)) % 64 == 0)
        ]
        encoded_chunks = self._encode_each(
            unflatten_bytes(data, chunk_bounds).cast(pa.string())
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), "<u4")
        token_offsets = np.cumsum(self._token_bytes[ids]).searchsorted(bounds, "right")
        return unflatten_bytes(ids, token_offsets * _ID_BYTES)

    def _encode_each(self, texts: pa.Array) -> Iterator[list[int]]:
        for text in texts.to_pylist():
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag each offset where a space or line feed follows printable ASCII or U+00C0 to U+07FF."""
    separators = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A)) + 1
    prev_byte = data[separators - 1]
    lead_byte = data[np.maximum(separators - 2, 0)]
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[separators] = (0x20 < prev_byte) & (prev_byte < 0x7F) | (
        0xC3 <= lead_byte
    ) & (lead_byte <= 0xDF)
    return is_word_end


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _CachingEncoder:
    return _CachingEncoder(definition)
