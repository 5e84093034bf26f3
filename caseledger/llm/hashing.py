"""Hash functions for word shingles and integers."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, lpad, shiftrightunsigned, xxhash64
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
SEED = 42


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """Return the XXH64 of each space-joined shingle of ``shingle_words`` words, with duplicates.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words yields
    a single shingle, and a text with no words yields none.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit integer hash that doubles as a counter-based PRNG."""
    values = (values.astype(np.uint64, copy=False) + 1) * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hashed_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across runs and retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def as_hex(word: Column | str) -> Column:
    """Format a 64-bit word, treated as unsigned, as 16 lowercase hex digits."""
    return lower(lpad(F.hex(word), 16, "0"))
