import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from caseledger.llm import queries
from caseledger.llm.piece_sampling import PieceVocabulary, decode_pieces, sample_pieces
from caseledger.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary(None, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(definition):
    return PieceVocabulary(definition)


def all_segmentations(text, piece_to_id):
    if not text:
        yield ()
    for size in range(1, len(text) + 1):
        if text[:size] in piece_to_id:
            yield from (
                (piece_to_id[text[:size]], *rest)
                for rest in all_segmentations(text[size:], piece_to_id)
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_sampled_segmentations_follow_exact_distribution(pieces, alpha):
    text, num_samples = "there  été", 60_000
    piece_to_id = {
        pieces.spellings[piece_id].decode(): piece_id for piece_id in pieces.ordinary
    }
    weights = {
        path: math.exp(alpha * pieces.log_probabilities[list(path)].sum())
        for path in all_segmentations(f" {text}", piece_to_id)
    }
    sampled = pieces.sample(
        pa.array([text] * num_samples), np.arange(num_samples) << 20, alpha
    )
    observed = Counter(map(tuple, sampled.to_pylist()))
    assert observed.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) <= 5 * math.sqrt(expected) + 2


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text() | st.text(" ▁a\n<s>0x")),
    st.integers(-(2**63), 2**63 - 1),
)
def test_arbitrary_text_round_trips(pieces, texts, seed):
    ids = pieces.sample(pa.array(texts, pa.string()), np.full(len(texts), seed), 0.2)
    assert pieces.decode(ids) == [
        text if text is None else text.encode() for text in texts
    ]


def test_sampling_long_run_is_independent_of_batch_size(pieces):
    text = "a" * 3000 + " remarkable"
    single, batched = (
        pieces.sample(pa.array([text] * n), np.full(n, 5), 0.2) for n in (1, 40)
    )
    assert batched.to_pylist() == single.to_pylist() * 40


def test_sentencepiece_decodes_sampled_ids(pieces, definition):
    texts = [random_text(1, 200), " Größe:\t12 📋  漢字\n"]
    ids = pieces.sample(pa.array(texts), np.arange(2), 0.2).to_pylist()
    assert SentencePieceProcessor(model_proto=definition).decode(ids) == texts


def test_sampling_depends_on_key_and_seed_but_not_other_rows(spark):
    rows = [(i, random_text(i % 2, 60)) for i in range(40)]
    sampled = collect_sorted(sample_pieces(make_documents(spark, rows)))
    assert (
        collect_sorted(sample_pieces(make_documents(spark, rows[::-3]).repartition(5)))
        == sampled[::3]
    )
    reseeded = collect_sorted(sample_pieces(make_documents(spark, rows), seed=1))
    assert len({tuple(ids) for _, _, ids in sampled + reseeded}) == 80


def test_edge_case_rows_round_trip(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (8, "a" * 20_000)]),
        "ids",
        "decoded",
        "seed",
    )
    result = decode_pieces(sample_pieces(docs))
    rows = result.collect()
    assert [row.decoded for row in rows] == [row.text for row in docs.collect()]
    assert [row.ids for row in rows[:2]] == [None, []]
    assert len({tuple(row.ids) for row in rows if row.doc_id == 4}) == 1
    assert_conflicting_columns_preserved(result, "seed")
    assert decode_pieces(sample_pieces(make_documents(spark, []))).collect() == []


def test_decode_handles_special_and_invalid_ids(spark, pieces):
    letter_id, utf8_lead_byte_id = pieces.byte_ids[[ord("a"), 0xC3]].tolist()
    ids = [1, None, -5, 10**6, letter_id, utf8_lead_byte_id, 2]
    assert (
        decode_pieces(spark.createDataFrame([(ids,)], "ids array<int>")).first()[1]
        == "a\ufffd"
    )


def test_query_is_lossless(spark, sample):
    lossless_counts = (
        queries.sampled_segmentations(spark, sample).groupBy("lossless").count()
    )
    assert collect_sorted(lossless_counts) == [
        (True, queries.read_documents(spark, sample).count())
    ]
