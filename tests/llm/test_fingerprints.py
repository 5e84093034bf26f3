from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from caseledger.llm.fingerprints import MinHash, fingerprint_hex
from caseledger.llm.hashing import splitmix64, shingle_hashes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)


def estimate_similarities(spark, minhash, pairs):
    docs = make_documents(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], other=pa.string()
    )
    fingerprinted = minhash.with_fingerprint(
        minhash.with_fingerprint(docs), text="other", output="second"
    )
    rows = fingerprinted.select(
        "doc_id", minhash.likeness("fingerprint", "second")
    ).collect()
    return np.array([similarity for _, similarity in sorted(rows)])


def jaccard(*texts):
    left, right = (set(shingle_hashes(text, 5)) for text in texts)
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("words", [1, 9, 40, 2000])
def test_fingerprint_matches_per_bin_probing_reference(words):
    def hash64(value):
        return splitmix64(np.array([value], np.uint64)).item()

    text = random_text(words, words)
    num_bins = 32
    bin_minima = {}
    for value in sorted(shingle_hashes(text, 5).tolist()):
        bin_minima.setdefault(value % num_bins, value >> 1)
    packed = 0
    for bin_index in range(num_bins):
        probes = (
            hash64(bin_index + attempt * num_bins) % num_bins for attempt in count()
        )
        source_bin = (
            bin_index
            if bin_index in bin_minima
            else next(filter(bin_minima.__contains__, probes))
        )
        packed |= hash64(bin_minima[source_bin] + bin_index) % 4 << 2 * bin_index
    assert MinHash(num_bins, bits=2).fingerprint(text).view(np.uint64).tolist() == [
        packed
    ]


@pytest.mark.parametrize(("bits", "words"), [(1, 600), (4, 600), (4, 20), (16, 60)])
def test_estimates_are_unbiased_for_full_and_sparse_bins(spark, bits, words):
    texts = [
        (random_text(i, words), random_text(i + 1000, i % 5 * words // 4))
        for i in range(300)
    ]
    pairs = [(text, f"{text} {suffix}") for text, suffix in texts]
    errors = estimate_similarities(spark, MinHash(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.01
    assert errors.std() < 0.06


def test_unrelated_single_word_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, MinHash(), [(f"a{i}", f"b{i}") for i in range(200)]
        ).max()
        < 0.1
    )


def test_null_empty_and_blank_texts_are_equivalent(spark):
    pairs = [(None, ""), ("", " \n"), (None, "word")]
    assert estimate_similarities(spark, MinHash(), pairs) == pytest.approx(
        [1, 1, 0], abs=0.05
    )


def test_edge_case_rows_get_one_fingerprint_each(spark):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "fingerprint", "bins"
    )
    result = MinHash().with_fingerprint(docs)
    fingerprints = [
        row[0] for row in result.select(fingerprint_hex("fingerprint")).collect()
    ]
    assert [len(fingerprint) for fingerprint in fingerprints] == [256] * len(
        EDGE_CASE_ROWS
    )
    assert len(set(fingerprints)) == 8
    assert_conflicting_columns_preserved(result, "bins")
    assert MinHash().with_fingerprint(make_documents(spark, [])).collect() == []


def test_rejects_bin_count_not_aligned_to_64_bit_words():
    with pytest.raises(ValueError, match="64-bit"):
        MinHash(bins=10)
