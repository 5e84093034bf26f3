"""SentencePiece segmentation sampling for subword regularisation (Kudo, 2018), and decoding.

Sampling uses forward-filtering backward-sampling over the lattice of all segmentations of a text.
The forward pass sums the weights of the paths that reach each byte; the backward pass then samples
one path, piece by piece, in proportion to its weight. The lattice splits into independent segments
wherever no piece spans two adjacent bytes, so the forward pass runs once per distinct segment and
the backward pass is vectorised across all segments.

The text is not normalised, and out-of-vocabulary characters, including U+2581, use byte fallback.
Decoding is therefore lossless.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from caseledger.llm.batches import unflatten_bytes, flatten_bytes, with_computed_columns
from caseledger.llm.hashing import splitmix64
from caseledger.llm.vocabularies import read_vocabulary

_DEFAULT_MODEL = "piece_bpe_32k.model"
_BATCH_BYTES = 1 << 19
_NO_PIECE = -1
# With this many active segments or fewer, a vectorised step costs more than it saves.
_MIN_VECTORIZED_SEGMENTS = 16


def sample_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    alpha: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Add ``ids``, a segmentation sampled in proportion to its probability to the power ``alpha``.

    Sampling is deterministic in the row's key, its text and ``seed``, so reruns, retries and
    duplicate rows get the same result; a null key is treated like any other. A null text yields
    null and an empty text an empty array. The model, by default ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``, must support byte fallback.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(model_file, _DEFAULT_MODEL)
    )

    def sample_batch(texts: pa.Array, seeds: pa.Array):
        return [_get_vocabulary(model_bc.value).sample(texts, seeds.to_numpy(), alpha)]

    inputs = make_valid_utf8(text), xxhash64(lit(seed), key)
    return with_computed_columns(
        docs, sample_batch, "ids array<int>", *inputs, slice_size=_BATCH_BYTES
    )


def decode_pieces(
    df: DataFrame,
    model_file: str | None = None,
    *,
    ids: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Add ``output``, the text decoded from ``ids``, or null if ``ids`` is null.

    Null, unknown and control ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(
        read_vocabulary(model_file, _DEFAULT_MODEL)
    )

    def decode_batch(id_lists: pa.Array):
        return [_get_vocabulary(model_bc.value).decode(id_lists)]

    decoded_df = with_computed_columns(df, decode_batch, f"`{output}` binary", col(ids))
    return decoded_df.withColumn(output, make_valid_utf8(col(output).cast("string")))


class PieceVocabulary:
    """The vocabulary of a SentencePiece model, with a log-probability for each piece.

    Unigram scores are used directly. BPE models only provide ranks, so their probabilities are
    estimated with Zipf's law.
    """

    def __init__(self, definition: bytes):
        model = SentencePieceProcessor(model_proto=definition)
        piece_ids = range(model.vocab_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError("A model without byte pieces cannot spell every text.")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.ordinary = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self.spellings = [b""] * (len(piece_ids) + 1)
        for piece_id in self.ordinary:
            self.spellings[piece_id] = (
                model.id_to_piece(piece_id).replace("▁", " ").encode()
            )
        for byte, piece_id in enumerate(self.byte_ids):
            self.spellings[piece_id] = bytes([byte])
        self.prefix = (
            b" " if model.encode("a", out_type=str)[0].startswith("▁") else b""
        )

        scores = np.array([model.get_score(piece_id) for piece_id in self.ordinary])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_probabilities = np.full(len(piece_ids), scores.min())
        self.log_probabilities[self.ordinary] = scores

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, using the corresponding random seed."""
        raw = texts.fill_null("").cast(pa.binary())
        prefixed = pc.binary_join_element_wise(self.prefix, raw, b"")
        data, bounds = flatten_bytes(pc.if_else(pc.equal(raw, b""), raw, prefixed))
        sampled_ids = np.full(len(data), _NO_PIECE, np.int32)
        if len(data):
            self._draw(data, bounds, seeds, alpha, sampled_ids)
        ends = np.flatnonzero(sampled_ids != _NO_PIECE)
        offsets = pa.array(ends.searchsorted(bounds), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, sampled_ids[ends], mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> list[bytes | None]:
        """Decode each list of piece ids to bytes."""
        empty_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy()
        ids = np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        offsets = pa.array(np.cumsum([0, *lengths]), pa.int32())
        pieces = pa.ListArray.from_arrays(
            offsets, self._spelled.take(ids), mask=id_lists.is_null()
        )
        texts = pc.binary_join(pieces, b"").to_pylist()
        return [text and text.removeprefix(self.prefix) for text in texts]

    def _draw(self, data, bounds, seeds, alpha: float, sampled_ids: np.ndarray) -> None:
        """Run the backward pass, writing each piece id to ``sampled_ids`` at its last byte."""
        is_spanned = self._spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary = np.concatenate([[True], ~is_spanned, [True]])
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = unflatten_bytes(data, segment_bounds).dictionary_encode()
        distinct_data, distinct_bounds = flatten_bytes(segments.dictionary)
        first_edge, ids, sizes, thresholds = self._filter_forward(
            distinct_data, distinct_bounds, alpha
        )

        def sample_edges(pos, node_offset, rng_offset) -> np.ndarray:
            draws = (splitmix64(pos + rng_offset) >> 11) * 2.0**-53
            edge = first_edge[pos + node_offset]
            pending = np.flatnonzero(draws >= thresholds[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[draws[pending] >= thresholds[edge[pending]]]
            return edge

        pos, stop_pos = segment_bounds[1:] - 1, segment_bounds[:-1] - 1
        node_offset = (
            distinct_bounds[1:][segments.indices.to_numpy()] - segment_bounds[1:]
        )
        rng_offset = np.repeat(
            seeds - bounds[:-1], np.diff(segment_bounds.searchsorted(bounds))
        )
        while len(pos) > _MIN_VECTORIZED_SEGMENTS:
            edge = sample_edges(pos, node_offset, rng_offset)
            sampled_ids[pos] = ids[edge]
            pos -= sizes[edge]
            active = np.flatnonzero(pos > stop_pos)
            pos, stop_pos, node_offset, rng_offset = (
                values[active] for values in (pos, stop_pos, node_offset, rng_offset)
            )
        # A draw depends only on its byte position, so sample all remaining bytes, then backtrack.
        for first, last, *offsets in zip(stop_pos + 1, pos, node_offset, rng_offset):
            edge = sample_edges(np.arange(first, last + 1), *offsets)
            path = _backtrack(sizes[edge].tolist())
            sampled_ids[first + path] = ids[edge[path]]

    def _filter_forward(self, data: np.ndarray, bounds: np.ndarray, alpha: float):
        """Run the forward pass over a batch of segments.

        Return the index of each byte's first incoming edge and, for each edge, its piece id, its
        size in bytes and its cumulative probability among the edges that end at the same byte.
        """
        depth = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
        ends, ids = self._edges(data, depth)
        # Bytes at one depth depend only on shallower ones, so their edges are processed together.
        order = np.argsort(depth[ends] * len(data) + ends, kind="stable")
        ends, ids = ends[order], ids[order]
        sizes = self._sizes[ids]
        sources = np.where(sizes > depth[ends], len(data), ends - sizes)
        edge_offsets = np.flatnonzero(
            np.diff(ends, prepend=_NO_PIECE, append=_NO_PIECE)
        )
        nodes = ends[edge_offsets[:-1]]
        in_degrees = np.diff(edge_offsets)
        level_offsets = np.flatnonzero(
            np.diff(depth[nodes], prepend=_NO_PIECE, append=_NO_PIECE)
        )

        weights = alpha * self.log_probabilities[ids]
        forward = np.zeros(len(data) + 1)
        for low, high in zip(level_offsets[:-1].tolist(), level_offsets[1:].tolist()):
            edges = slice(edge_offsets[low], edge_offsets[high])
            weights[edges] += forward[sources[edges]]
            starts = edge_offsets[low:high] - edge_offsets[low]
            forward[nodes[low:high]] = np.logaddexp.reduceat(weights[edges], starts)

        thresholds = np.exp(weights - forward[ends])
        for rank in range(1, in_degrees.max()):
            edges = edge_offsets[:-1][in_degrees > rank] + rank
            thresholds[edges] += thresholds[edges - 1]
        thresholds[edge_offsets[1:] - 1] = 1.0
        first_edge = np.zeros(len(data), np.intp)
        first_edge[nodes] = edge_offsets[:-1]
        return first_edge, ids, sizes, thresholds

    def _edges(
        self, data: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last byte index and id of every piece match in a segment, longest first."""
        children, node_piece_ids = self._reversed_trie
        char_index = np.cumsum(data & 0xC0 != 0x80)
        has_piece = np.zeros(char_index[-1] + 1, bool)
        matches = []
        ends = np.arange(len(data))
        node = np.zeros(len(data), np.intp)
        lookback = 0
        while len(ends):
            node = children[node << 8 | data[ends - lookback]].astype(np.intp)
            ids = node_piece_ids[node]
            hits = np.flatnonzero(ids != _NO_PIECE)
            matches.append((ends[hits], ids[hits]))
            last_char = char_index[ends[hits]]
            has_piece[last_char[last_char == char_index[ends[hits] - lookback]]] = True
            lookback += 1
            active = np.flatnonzero((node != 0) & (depth[ends] >= lookback))
            ends, node = ends[active], node[active]
        fallback_pos = np.flatnonzero(~has_piece[char_index])
        ends, ids = zip(
            *reversed(matches), (fallback_pos, self.byte_ids[data[fallback_pos]])
        )
        return np.concatenate(ends), np.concatenate(ids)

    @cached_property
    def _spelled(self) -> pa.Array:
        return pa.array(self.spellings, pa.binary())

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.array(list(map(len, self.spellings)))

    @cached_property
    def _spanned(self) -> np.ndarray:
        """Lookup table of the byte pairs that can occur within one piece or UTF-8 character."""
        is_spanned = np.zeros((256, 256), bool)
        is_spanned[:, 0x80:0xC0] = True
        pairs = {pair for piece in self.spellings for pair in zip(piece, piece[1:])}
        for pair in pairs:
            is_spanned[pair] = True
        return is_spanned.ravel()

    @cached_property
    def _reversed_trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Trie of the reversed pieces, as a child table and the piece id of each node.

        The child table is indexed by ``node * 256 + byte`` and holds 0 where there is no child.
        """
        transitions, terminals = {}, {}
        for piece_id in self.ordinary:
            node = 0
            for byte in reversed(self.spellings[piece_id]):
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminals[node] = piece_id
        children = np.zeros(
            (len(transitions) + 1) << 8, np.min_scalar_type(len(transitions))
        )
        children[list(transitions)] = list(transitions.values())
        node_piece_ids = np.full(len(transitions) + 1, _NO_PIECE)
        node_piece_ids[list(terminals)] = list(terminals.values())
        return children, node_piece_ids


def _backtrack(steps: list[int]) -> np.ndarray:
    """Return the positions visited from the last one, moving back by ``steps[pos]`` each time."""
    path = [len(steps) - 1]
    while (pos := path[-1] - steps[path[-1]]) >= 0:
        path.append(pos)
    return np.array(path)


@lru_cache(maxsize=1)
def _get_vocabulary(definition: bytes) -> PieceVocabulary:
    return PieceVocabulary(definition)
