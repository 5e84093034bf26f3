"""Binary fuse filter (Graf and Lemire, 2022): static set membership in about 9 bits per key."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from caseledger.llm.hashing import splitmix64


@dataclass(frozen=True)
class FuseFilter:
    """An immutable approximate membership filter with 8-bit fingerprints.

    Each key maps to one cell in each of three consecutive segments, and the XOR of those cells is
    its fingerprint. There are no false negatives, and the false positive rate is 1 in 256.
    """

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from 64-bit keys, which may contain duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing parameters recommended by the paper for three cells per key.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_cells = (
            max(math.ceil(size * size_factor / segment_length), 3) * segment_length
        )
        for seed in count():
            slots, fingerprints = _locate(keys, seed, segment_length, num_cells)
            layers = _peel_keys(slots, num_cells)
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        cells = np.zeros(num_cells, np.uint8)
        for peeled, assigned_cells in reversed(layers):
            cells[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                cells[slots[:, peeled]]
            )
        return cls(seed, segment_length, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = _locate(
            keys, self.seed, self.segment_length, len(self.cells)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[slots])
            == fingerprints
        )


def _locate(keys: np.ndarray, seed: int, segment_length: int, num_cells: int):
    """Return the keys' cell indices, with shape ``(3, len(keys))``, and their fingerprints."""
    key_hash = splitmix64(splitmix64(keys) + seed)
    offset_hash = splitmix64(key_hash)
    segment = (key_hash >> 8) % (num_cells // segment_length - 2)
    slots = [
        (segment + i) * segment_length + (offset_hash >> 20 * i) % segment_length
        for i in range(3)
    ]
    return np.array(slots, np.intp), key_hash.astype(np.uint8)


def _peel_keys(
    slots: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively peel keys from singleton cells; return (key indices, cells) for each layer."""
    key_counts = np.bincount(slots.ravel(), minlength=num_cells)
    key_index_sums = np.zeros(num_cells, np.intp)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers, candidate_cells = [], np.arange(num_cells)
    while len(singletons := candidate_cells[key_counts[candidate_cells] == 1]):
        peeled, first_indices = np.unique(key_index_sums[singletons], return_index=True)
        layers.append((peeled, singletons[first_indices]))
        candidate_cells = slots[:, peeled].ravel()
        np.subtract.at(key_counts, candidate_cells, 1)
        np.subtract.at(key_index_sums, candidate_cells, np.tile(peeled, 3))
    return layers
