import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseledger.llm import queries
from caseledger.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_sequences,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, capacity, tokenizer_name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for piece_no, (start, token_ids) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            pieces.append(
                (doc_id, piece_no, start, len(token_ids), token_ids.tobytes())
            )
    return sort_rows(pieces)


def reference_bin_packing(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]
        if len(current_bin) > 1 and pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (
                    Counter([*remaining, current_bin.pop()]) - Counter(best_pair)
                ).elements(),
                reverse=True,
            )
            current_bin += best_pair
        bins.append(current_bin)
    return bins


def group_by_sequence(rows, capacity):
    """Group rows by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=15), st.integers(1, 4))
def test_plan_matches_reference_bin_packing(lengths, copies):
    plan = plan_sequences(Counter(lengths * copies), 20)
    bins = [pattern for pattern, count in plan for _ in range(count)]
    assert bins == reference_bin_packing(lengths * copies, 20)


def test_swapping_one_piece_for_two_saves_a_sequence():
    plan = list(plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert plan == [([5, 3, 2], 1), ([4, 4, 2], 1)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    alphabet = " \n\t\xa0\x1c\x85\u180e\u2003\u200b\u3000\ufeff'stA1.é📋"
    rows = EDGE_CASE_ROWS[:-1] + [
        (i, random_text(i, 12, alphabet)) for i in range(100, 600)
    ]
    pieces = tokenize_into_pieces(
        make_documents(spark, rows), tokenizer_file(name), capacity=16
    )
    assert collect_sorted(pieces) == reference_pieces(rows, 16, name)


def test_packs_and_assembles_edge_case_rows_losslessly(spread_out):
    rows = EDGE_CASE_ROWS + [
        (i, random_text(i % 3, 20 + i % 3)) for i in range(100, 400)
    ]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(make_documents(spread_out, rows), "ids"), capacity=512
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces, "offset", "rank", "key"), capacity=512
    )
    assert collect_sorted(packed.select(pieces.columns)) == reference_pieces(rows, 512)
    assert_conflicting_columns_preserved(packed, "rank", "key")

    sequences = group_by_sequence(packed.collect(), 512)
    assert collect_sorted(assemble_sequences(packed)) == [
        (
            seq_id,
            b"".join(row.ids for row in sequences[seq_id]),
            [row.offset for row in sequences[seq_id]],
        )
        for seq_id in range(len(sequences))
    ]


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(make_documents(spark, [])))
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 10"):
        pack_pieces(
            spark.createDataFrame([(1, length)], "doc_id int, length int"), capacity=10
        )


def test_query_sequence_count_is_near_optimal(spark, sample):
    rows = queries.read_documents(spark, sample).select("doc_id", "text").collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 2048)
    ]
    packed = queries.packed_pieces(spark, sample).collect()
    assert sorted(row[:5] for row in packed) == expected
    lower_bound = math.ceil(sum(row.length for row in packed) / 2048)
    assert len(group_by_sequence(packed, 2048)) <= 1.005 * lower_bound
