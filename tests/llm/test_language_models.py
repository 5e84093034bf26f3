import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caseledger.llm import lm_scoring, queries
from caseledger.llm.context_mixing import ContextCounts, Mixer
from caseledger.llm.lm_scoring import score_texts, train_text_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted

# The last word of this suffix is frequent, but too long to be broadcast.
COMMON_SUFFIX = " The remarkable end " + "z" * 70
TRAINING_ROWS = [
    (i, random_text(i, 80) + COMMON_SUFFIX) for i in range(60)
] + EDGE_CASE_ROWS[:-1]


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_unigram_scores(rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total()
    denominator = counts.total() + len(counts) + 1
    counts_per_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return sort_rows(
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            sum(math.log10((c + 1) / denominator) for c in token_counts),
        )
        for doc_id, token_counts in counts_per_doc
    )


def bits_with_contexts(text):
    """Yield the five contexts, the partial byte and the value of each bit of the normalized text."""
    prev_tail = b"   "
    for token in tokenize(text):
        word = token + b" "
        for i, byte in enumerate(word):
            history = (prev_tail if i < 2 else b" ") + word[:i]
            contexts = [
                history[-1:],
                history[-2:],
                history[-3:],
                history[-5:].rjust(5, history[:1]),
                history,
            ]
            for shift in range(7, -1, -1):
                yield list(enumerate(contexts)), (
                    byte | 256
                ) >> shift + 1, byte >> shift & 1
        prev_tail = (b"  " + word)[-3:]


def reference_bit_cost(mixer, counts, text):
    total = 0
    for contexts, partial_byte, bit in bits_with_contexts(text):
        inputs, weight_set = [], 0
        for context in contexts:
            zeros = counts[context, partial_byte, 0]
            ones = counts[context, partial_byte, 1]
            inputs.append(math.log((ones + 0.4) / (zeros + 0.4)))
            if zeros + ones:
                confidence = min((zeros + ones).bit_length() // 2, 7)
                weight_set = ((context[0] + 1) * 8 + confidence) * 2 + (
                    zeros * ones == 0
                )
        logit = np.clip(mixer.weights[:, weight_set] @ inputs, -12, 12)
        logit += np.interp(
            logit, range(-12, 14), mixer.corrections.reshape(256, -1)[partial_byte]
        )
        total += math.log2(1 + math.exp(-logit if bit else logit))
    return total


@pytest.fixture(scope="module")
def model(spark):
    return train_text_model(
        with_conflicting_columns(
            make_documents(spark, TRAINING_ROWS), "count", "fragment"
        )
    )


def test_scores_are_independent_of_broadcast_size_and_row_order(spread_out, model):
    rows = TRAINING_ROWS[:20] + EDGE_CASE_ROWS
    scores = []
    for broadcast_size, input_rows in ((0, rows), (30, rows[::-1]), (10_000, rows)):
        docs = with_conflicting_columns(
            make_documents(spread_out, input_rows), "bits", "count", "n_known", "score"
        )
        scored = score_texts(docs, model, common_fragments=broadcast_size)
        actual = scored.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
        )
        assert_same_rows(
            collect_sorted(actual), reference_unigram_scores(rows, TRAINING_ROWS)
        )
        scores.append(collect_sorted(scored.select("doc_id", "score")))
        assert_same_rows(scores[-1], scores[0])
    assert all(-math.inf < score < 0 for _, score in scores[0])
    assert_conflicting_columns_preserved(scored, "bits", "count")


@pytest.mark.parametrize("block_bytes", [20, 1 << 18])
def test_context_mixing_matches_per_bit_reference(
    spark, model, monkeypatch, block_bytes
):
    monkeypatch.setattr(lm_scoring, "_FRAGMENT_BYTES", block_bytes)
    counts = Counter(
        (context, partial_byte, bit)
        for _, text in TRAINING_ROWS
        for contexts, partial_byte, bit in bits_with_contexts(text)
        for context in contexts
    )
    texts = [
        TRAINING_ROWS[0][1],
        random_text(100, 50) + " remarkably",
        *[text for _, text in EDGE_CASE_ROWS[:-1]],
    ]
    for row in score_texts(make_documents(spark, enumerate(texts)), model).collect():
        text = texts[row.doc_id]
        expected_bits = reference_bit_cost(model.mixer, counts, text)
        assert row.score == pytest.approx(-expected_bits * math.log10(2), rel=1e-4)
        assert row.bits_per_byte == pytest.approx(
            expected_bits / len(b" ".join(tokenize(text)) + b" "), 1e-4
        )


def test_next_byte_probabilities_sum_to_one(model):
    counts = ContextCounts(model.contexts.toArrow())
    for context in (b" re", b"   ", b"\xff\0q"):
        costs = model.mixer.cost(
            pa.array([context + bytes([byte]) for byte in range(256)]), counts
        )
        assert np.sum(2**-costs) == pytest.approx(1, abs=1e-4)


def test_learned_weights_outperform_uniform_weights_on_unseen_text(model):
    counts = ContextCounts(model.contexts.toArrow())
    words = pa.array([b" %s " % token for token in tokenize(random_text(500, 2000))])
    assert (
        model.mixer.cost(words, counts).sum() < 0.95 * Mixer().cost(words, counts).sum()
    )


def test_mixer_trains_on_trailing_bytes_of_long_words(spark):
    mixer = train_text_model(make_documents(spark, [(1, "z" * 70 + "é")])).mixer
    corrections_after_two_high_bits = mixer.corrections.reshape(256, -1)[0b111]
    assert corrections_after_two_high_bits.any()


def test_training_weights_bits_by_occurrence_count(model):
    fragments = model.fragments.toArrow()
    counts = ContextCounts(model.contexts.toArrow())
    mixer = Mixer()
    bit_counts = mixer.learn(
        fragments["fragment"].combine_chunks(), fragments["count"].to_numpy(), counts
    )
    expected = sum(
        8 * (len(token) + 1) for _, text in TRAINING_ROWS for token in tokenize(text)
    )
    assert bit_counts[mixer.weights.size :].sum() == pytest.approx(expected)


def test_multi_block_mixer_training_is_independent_of_partitioning(
    spread_out, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_FRAGMENT_BYTES", 200)
    docs = make_documents(spread_out, TRAINING_ROWS)
    mixer_a, mixer_b = (
        train_text_model(docs.repartition(num_partitions)).mixer
        for num_partitions in (1, 5)
    )
    assert mixer_a.parameters == pytest.approx(mixer_b.parameters, abs=1e-6)
    assert mixer_a.parameters != pytest.approx(Mixer().parameters, abs=1e-2)


def test_model_contains_all_training_contexts(model):
    bits = (bit for _, text in TRAINING_ROWS for bit in bits_with_contexts(text))
    assert model.contexts.count() == len(
        {context for contexts, _, _ in bits for context in contexts}
    )


def test_empty_model_costs_eight_bits_per_byte(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, EDGE_CASE_ROWS[:-1])
    empty_model = train_text_model(empty_docs)
    for row in score_texts(docs, empty_model).collect():
        assert (row.n_known, row.base_score, row.bits_per_byte) == (
            0,
            0,
            pytest.approx(8),
        )
    assert score_texts(empty_docs, empty_model).collect() == []


def test_query_matches_unigram_reference_and_outperforms_zlib_on_held_out_text(
    spark, sample
):
    rows = queries.read_documents(spark, sample).select("doc_id", "text").collect()
    held_out = {
        doc_id: text
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    actual = collect_sorted(queries.language_model_scores(spark, sample))
    expected = reference_unigram_scores(
        rows, [row for row in rows if row[0] not in held_out]
    )
    assert_same_rows([(row[0], *row[2:6]) for row in actual], expected)
    assert {row[0] for row in actual if row[1]} == held_out.keys()

    normalized = b" ".join(
        token for text in held_out.values() for token in tokenize(text)
    )
    total_bits = -sum(row[6] for row in actual if row[1]) / math.log10(2)
    assert total_bits < 0.8 * 8 * len(zlib.compress(normalized, 9))
