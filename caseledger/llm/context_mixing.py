"""A bit-level language model based on logistic context mixing (Mahoney, 2005).

The input consists of *fragments*: a three-byte context prefix followed by the bytes to predict.
Five predictors estimate the probability that the next bit is 1, conditioned on the last 1, 2, 3
and 5 bytes and on the whole fragment so far. A gate selects a weight set from the confidence level
of the longest known context, the weighted log-odds are summed, and an adaptive probability map
refines the result.

The weights and the map are trained online: each step predicts its bits before updating on them.
Mixers trained on different text can be averaged. Parameters are frozen after training, so scores
do not depend on scoring order and held-out text never leaks into the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from caseledger.llm.batches import flatten_bytes
from caseledger.llm.hashing import splitmix64

PREFIX_BYTES = 3
CONTEXT_ORDERS = (1, 2, 3, 5)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1

_CONFIDENCE_LEVELS = 16
_NUM_GATES = (NUM_PREDICTORS + 1) * _CONFIDENCE_LEVELS
_WEIGHT_ROW_OFFSETS = np.arange(NUM_PREDICTORS)[:, None, None] * _NUM_GATES
_MAX_LOG_ODDS = 12
_PROBABILITY_MAP_KNOTS = 2 * _MAX_LOG_ODDS + 2
_BYTES_PER_STEP = 128
_CHUNK_BYTES = 128 * _BYTES_PER_STEP
# Frequent bytes are split into weighted samples, each at most 1 / _TARGET_SAMPLES of all
# occurrences.
_TARGET_SAMPLES = 1 << 15
# Maximum number of distinct bytes held in memory and shuffled together during training.
_SHUFFLE_BUFFER_BYTES = 4 * _CHUNK_BYTES


class _FragmentBatch:
    """The target bytes of a batch of fragments. An *event* is a context hash and the next byte."""

    def __init__(self, fragments: pa.Array):
        self.data, offsets = flatten_bytes(fragments)
        fragment_ids = np.repeat(
            np.arange(len(fragments), dtype=np.int32), np.diff(offsets)
        )
        depth = np.arange(len(self.data)) - offsets[fragment_ids]
        prefix_sums = np.cumsum(
            np.append(np.uint64(0), splitmix64(depth << 8 | self.data))
        )
        self.places = np.flatnonzero(depth >= PREFIX_BYTES)
        self.owner = fragment_ids[self.places]
        self.depth = depth[self.places]
        context_hashes = (
            prefix_sums[self.places] - prefix_sums[self.places - self.depth]
        )
        self.longest_events = context_hashes << 8 | self.data[self.places]

    def events(self, indices: np.ndarray) -> list[np.ndarray]:
        """Return each predictor's events for the selected bytes, shortest context first."""
        positions = self.places[indices]
        depth = self.depth[indices]
        context_hashes = np.zeros(len(positions), np.uint64)
        events = []
        for order in range(1, max(CONTEXT_ORDERS) + 1):
            context_hashes = splitmix64(
                context_hashes ^ self.data[positions - np.minimum(order, depth)]
            )
            if order in CONTEXT_ORDERS:
                events.append(context_hashes << 8 | self.data[positions])
        return [*events, self.longest_events[indices]]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one byte index per distinct combination of events, and the inverse mapping."""
        encoded = pa.array(self.longest_events).dictionary_encode()
        inverse = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.intp)
        unique_indices[inverse] = np.arange(len(inverse))
        return unique_indices, inverse


@dataclass(frozen=True)
class _BitFeatures:
    """Per-bit mixer features and labels. The last two axes of every array are (byte, bit)."""

    inputs: np.ndarray
    gates: np.ndarray
    earlier_bits: np.ndarray
    values: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> _BitFeatures:
        return _BitFeatures(
            *(array.take(indices, axis=-2) for array in vars(self).values())
        )


class ContextCounts:
    """Next-byte counts per context, built from a table of ``context`` and ``followers``.

    Each follower is packed as ``count * 256 + byte``. A context with no row was never observed.
    """

    def __init__(self, table: pa.Table):
        follower_lists = table["followers"].combine_chunks()
        followers = follower_lists.flatten().to_numpy()
        contexts = np.repeat(
            table["context"].to_numpy(), follower_lists.value_lengths().to_numpy()
        )
        events = (contexts << 8 | followers & 0xFF).view(np.uint64)
        order = np.argsort(events)
        self._events = events[order]
        self._totals = np.append(0, np.cumsum(followers[order] >> 8))

    def opinions(
        self, events: np.ndarray, unseen: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds and confidence level for each bit of the events.

        The level encodes the approximate number of observations and whether they all agreed. It
        is 0 if there were none.
        """
        unique_events, inverse = np.unique(events, return_inverse=True)
        zeros, ones = self._bit_counts(unique_events, unseen).transpose(0, 2, 1)
        count_bucket = np.minimum(
            np.frexp(zeros + ones)[1] // 2, _CONFIDENCE_LEVELS // 2 - 1
        )
        confidence = (_CONFIDENCE_LEVELS + 2 * count_bucket + (zeros * ones == 0)) * (
            zeros + ones > 0
        )
        return (
            np.log((ones + 0.4) / (zeros + 0.4))[inverse],
            confidence.astype(np.uint8)[inverse],
        )

    def _bit_counts(self, events: np.ndarray, unseen: bool) -> np.ndarray:
        """Count the zeros and ones that followed each event's context and its byte's earlier bits.

        Sorted events that share a bit prefix are contiguous, so each count is the difference of
        two prefix sums. With ``unseen``, the current occurrence is excluded (leave-one-out);
        otherwise the mixer would overfit to contexts whose only observation is the target itself.
        """
        counts = np.empty((2, 8, len(events)), np.int64)
        is_set = np.empty((8, len(events)), bool)
        low = self._totals[self._events.searchsorted(events >> 8 << 8)]
        high = self._totals[self._events.searchsorted(events | 0xFF, "right")]
        for bit, shift in enumerate(range(7, -1, -1)):
            middle = self._totals[
                self._events.searchsorted((events >> shift | 1) << shift)
            ]
            counts[0, bit], counts[1, bit] = middle - low, high - middle
            is_set[bit] = events >> shift & 1
            low = np.where(is_set[bit], middle, low)
            high = np.where(is_set[bit], high, middle)
        if unseen:
            counts -= np.stack([~is_set, is_set])
        return counts.astype(np.float32)


class Mixer:
    """The weights and adaptive probability map that combine the predictors (about 30 kB)."""

    def __init__(self):
        self.weights = np.full(
            (NUM_PREDICTORS, _NUM_GATES), 1 / NUM_PREDICTORS, np.float32
        )
        # Additive corrections to the mixed log-odds, indexed by the byte's bit prefix and the knot.
        self.corrections = np.zeros(256 * _PROBABILITY_MAP_KNOTS, np.float32)

    @property
    def parameters(self) -> np.ndarray:
        """The weights followed by the probability map, as one flat array."""
        return np.append(self.weights, self.corrections)

    @parameters.setter
    def parameters(self, values: np.ndarray) -> None:
        self.weights.flat, self.corrections[:] = np.split(values, [self.weights.size])

    def learn(
        self, fragments: pa.Array, frequencies: np.ndarray, counts: ContextCounts
    ) -> np.ndarray:
        """Run one online AdaGrad pass over the fragments, weighted by their ``frequencies``.

        The fragments must already be included in ``counts``. Returns the number of bits that each
        entry of ``parameters`` was trained on.
        """
        batch = _FragmentBatch(fragments)
        unique_indices, inverse = batch.distinct()
        occurrences = np.bincount(inverse, frequencies[batch.owner])
        sample_counts = np.ceil(
            occurrences / max(occurrences.sum() / _TARGET_SAMPLES, 1)
        ).astype(np.intp)
        mean_weight = occurrences.sum() / max(sample_counts.sum(), 1)
        sample_weights = (occurrences / sample_counts / mean_weight).astype(np.float32)

        weight_grad_sq = np.ones_like(self.weights)
        map_grad_sq = np.ones_like(self.corrections)
        gate_usage = np.zeros(_NUM_GATES)
        map_usage = np.zeros(len(self.corrections))
        for chunk, sample_order in _iter_shuffled_chunks(sample_counts):
            features = _extract_bit_features(
                counts, batch.events(unique_indices[chunk]), unseen=True
            )
            for start in range(0, len(sample_order), _BYTES_PER_STEP):
                step_indices = sample_order[start : start + _BYTES_PER_STEP]
                bits = features[step_indices]
                bit_weights = sample_weights[chunk][step_indices, None].repeat(
                    8, axis=1
                )
                mixed, knots, fraction, refined = self._predict(bits)
                error = (bits.values - _sigmoid(mixed)) * bit_weights
                _adagrad_step(
                    self.weights,
                    weight_grad_sq,
                    bits.gates + _WEIGHT_ROW_OFFSETS,
                    error * bits.inputs,
                )
                error = bits.values - _sigmoid(refined)
                knot_pairs = np.array([knots, knots + 1])
                knot_weights = np.array([1 - fraction, fraction]) * bit_weights
                _adagrad_step(
                    self.corrections, map_grad_sq, knot_pairs, error * knot_weights
                )
                gate_usage += np.bincount(
                    bits.gates.ravel(), bit_weights.ravel(), _NUM_GATES
                )
                map_usage += np.bincount(
                    knot_pairs.ravel(), knot_weights.ravel(), len(map_usage)
                )
        return np.append(np.tile(gate_usage, NUM_PREDICTORS), map_usage) * mean_weight

    def cost(self, fragments: pa.Array, counts: ContextCounts) -> np.ndarray:
        """Return the negative log-likelihood, in bits, of each fragment's target bytes."""
        batch = _FragmentBatch(fragments)
        unique_indices, inverse = batch.distinct()
        nats = np.empty(len(unique_indices))
        for start in range(0, len(unique_indices), _CHUNK_BYTES):
            chunk = slice(start, start + _CHUNK_BYTES)
            bits = _extract_bit_features(
                counts, batch.events(unique_indices[chunk]), unseen=False
            )
            error_log_odds = self._predict(bits)[-1] * (1 - 2 * bits.values)
            nats[chunk] = np.log1p(np.exp(error_log_odds)).sum(axis=1, dtype=float)
        return np.bincount(batch.owner, nats[inverse], len(fragments)) / math.log(2)

    def _predict(self, bits: _BitFeatures) -> tuple[np.ndarray, ...]:
        """Return the mixed log-odds, lower knot, interpolation fraction and refined log-odds."""
        mixed = sum(
            weights[bits.gates] * inputs
            for weights, inputs in zip(self.weights, bits.inputs)
        )
        mixed = np.clip(mixed, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        lower = np.floor(mixed)
        knots = (
            bits.earlier_bits * _PROBABILITY_MAP_KNOTS
            + lower.astype(np.intp)
            + _MAX_LOG_ODDS
        )
        fraction = mixed - lower
        correction = (
            self.corrections[knots] * (1 - fraction)
            + self.corrections[knots + 1] * fraction
        )
        return mixed, knots, fraction, mixed + correction


def count_events(
    fragments: pa.Array, counts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct events and their frequencies, weighting the fragments by ``counts``."""
    batch = _FragmentBatch(fragments)
    unique_indices, inverse = batch.distinct()
    weights = np.bincount(inverse, counts.to_numpy()[batch.owner])
    events, inverse = np.unique(
        np.concatenate(batch.events(unique_indices)), return_inverse=True
    )
    return events.view(np.int64), np.bincount(
        inverse, np.tile(weights, NUM_PREDICTORS)
    ).astype(np.int64)


def get_distinct_contexts(fragments: pa.Array) -> np.ndarray:
    """Return the distinct contexts whose counts are needed to predict the fragments."""
    batch = _FragmentBatch(fragments)
    events = np.concatenate(batch.events(batch.distinct()[0]))
    return pa.array(events.view(np.int64) >> 8).unique().to_numpy()


def _iter_shuffled_chunks(
    sample_counts: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield evenly sized chunks of bytes, each with shuffled indices repeated once per sample."""
    num_chunks = math.ceil(len(sample_counts) / _SHUFFLE_BUFFER_BYTES)
    for chunk_id in range(num_chunks):
        chunk = slice(chunk_id, None, num_chunks)
        indices = np.repeat(np.arange(len(sample_counts[chunk])), sample_counts[chunk])
        yield chunk, indices[np.argsort(splitmix64(np.arange(len(indices))))]


def _extract_bit_features(
    counts: ContextCounts, events: list[np.ndarray], unseen: bool
) -> _BitFeatures:
    inputs, gates = [], 0
    for rank, predictor_events in enumerate(events):
        log_odds, confidence = counts.opinions(predictor_events, unseen)
        inputs.append(log_odds)
        gates = np.maximum(
            gates, (confidence + rank * _CONFIDENCE_LEVELS) * (confidence > 0)
        )
    bit_prefixes = ((events[0] & 0xFF).astype(np.intp) | 0x100)[:, None] >> np.arange(
        7, -1, -1
    )
    values = (bit_prefixes & 1).astype(np.float32)
    return _BitFeatures(
        np.stack(inputs), gates.astype(np.intp), bit_prefixes >> 1, values
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _adagrad_step(
    params: np.ndarray,
    grad_sq_sum: np.ndarray,
    indices: np.ndarray,
    grad_terms: np.ndarray,
) -> None:
    gradient = np.bincount(indices.ravel(), grad_terms.ravel(), params.size)
    gradient = gradient.astype(np.float32).reshape(params.shape)
    grad_sq_sum += gradient**2
    params += 0.1 * gradient / np.sqrt(grad_sq_sum)
