"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' shingles.

One-permutation hashing uses a single hash to assign a shingle to a bin and rank it within that bin
(Li, Owen and Zhang, 2012). For densification, each empty bin follows its own probe sequence until
it finds a non-empty bin (Shrivastava, 2017). As in b-bit MinHash, only the lowest bits of each bin
are stored, and the estimate corrects for chance collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from caseledger.llm.batches import sanitize_text, with_computed_columns
from caseledger.llm.hashing import as_hex, splitmix64, shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. Fingerprints are comparable only within the same configuration."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill 64-bit words."
            )

    def with_fingerprint(
        self, docs: DataFrame, *, text: str = "text", output: str = "fingerprint"
    ) -> DataFrame:
        """Add an ``output`` column with the bins packed into 64-bit words, without a shuffle.

        The fingerprint depends only on the full text, so duplicate texts get equal fingerprints.
        Null, empty and blank texts share one fingerprint, which is dissimilar to all others.
        """

        def compute_fingerprints(texts: pa.Array):
            return [list(map(self.fingerprint, texts.to_pylist()))]

        return with_computed_columns(
            docs, compute_fingerprints, f"`{output}` array<bigint>", sanitize_text(text)
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints; null if either is."""
        low_bit_mask = np.uint64(_EMPTY_BIN // (2**self.bits - 1)).view(np.int64).item()

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifts = (
                shiftrightunsigned(left_word.bitwiseXOR(right_word), bit)
                for bit in range(self.bits)
            )
            folded = reduce(lambda acc, shifted: acc.bitwiseOR(shifted), shifts)
            return bit_count(folded.bitwiseAND(low_bit_mask))

        mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda a, b: a + b
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def fingerprint(self, text: str) -> np.ndarray:
        """Compute the fingerprint of a single text."""
        hashes = shingle_hashes(text, self.shingle_words)
        min_hashes = np.full(self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(min_hashes, (hashes % self.bins).astype(np.intp), hashes >> 1)
        is_empty = min_hashes == _EMPTY_BIN
        if len(hashes) and is_empty.any():
            source_bins = _first_probe_attempts(self.bins)[is_empty][
                :, ~is_empty
            ].argmin(axis=1)
            min_hashes[is_empty] = min_hashes[~is_empty][source_bins]
        # Salt with the bin index so that bins filled from the same source collide independently.
        bin_values = (
            splitmix64(min_hashes + np.arange(self.bins, dtype=np.uint64))
            % 2**self.bits
        )
        bit_offsets = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (
            (bin_values.reshape(-1, len(bit_offsets)) << bit_offsets)
            .sum(axis=1)
            .view(np.int64)
        )


def fingerprint_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return array_join(transform(fingerprint, as_hex), "")


@cache
def _first_probe_attempts(bins: int) -> np.ndarray:
    """Return a matrix whose entry (i, j) is the first attempt at which bin i probes bin j."""
    not_probed = np.iinfo(np.int32).max
    first_attempts = np.full((bins, bins), not_probed, np.int32)
    bin_ids = np.arange(bins)
    remaining = bins * bins
    attempt = 0
    while remaining:
        probed = splitmix64(bin_ids + attempt * bins) % bins
        is_new = first_attempts[bin_ids, probed] == not_probed
        first_attempts[bin_ids[is_new], probed[is_new]] = attempt
        remaining = remaining - is_new.sum()
        attempt = attempt + 1
    return first_attempts
