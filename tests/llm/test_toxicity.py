"""Tests for toxicity scoring. Made-up words stand in for toxic terms."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseledger.llm import queries
from caseledger.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["blurg", "klumpf", "zwock"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed):
    words = random_text(seed, 100).split()
    rng = random.Random(seed)
    for pos in rng.sample(range(100), 3):
        words[pos] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_toxic_text(i) if i % 4 == 0 else random_text(i, 100))
        for i in range(300)
    ]
    duplicates = [
        (i, f"{make_toxic_text(0)} harmless filler {random_text(1, 5)}")
        for i in range(400, 600, 4)
    ]
    labels = [(i, int(i % 4 == 0)) for i, _ in rows + duplicates] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows + duplicates + EDGE_CASE_ROWS), "toxic", "key"
    )
    return train_toxicity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def reference_segments(scores, offset=0):
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    if not any(score > 0 for score in scores):
        return []
    start, stop = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    return [
        *reference_segments(scores[:start], offset),
        (offset + start, offset + stop, sum(scores[start:stop])),
        *reference_segments(scores[stop:], offset + stop),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_recursive_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(scores)


def test_duplicate_toxic_documents_do_not_make_benign_words_toxic(model):
    assert sorted(model.log_odds) == INSULTS
    assert model.pooled_log_odds < 0


def test_finds_all_passage_offsets_in_long_text(spark, model):
    text = f"İ Blurg, zwock klumpf! {LONG_TEXT} klumpf a KLUMPF zwock"
    row = score_toxicity(make_documents(spark, [(1, text)]), model).drop("text").first()
    passages = [text[passage.start : passage.stop] for passage in row.passages]
    assert passages == ["Blurg, zwock klumpf", "klumpf a KLUMPF zwock"]
    assert row.predicted == 1


def test_toxic_word_scores_lower_in_longer_text(model):
    short_result, long_result = (
        model.assess(f"{text} blurg", 0.05) for text in (random_text(1, 20), LONG_TEXT)
    )
    assert short_result[0] > long_result[0]
    assert (len(short_result[3]), len(long_result[3])) == (1, 0)


def test_rare_word_forms_are_pooled_by_stem(spark):
    rows = [
        (i, random_text(i, 100) + f" gump{i} gump{i}x" * (i % 4 == 0))
        for i in range(200)
    ]
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i, _ in rows], LABEL_SCHEMA
    )
    stem_model = train_toxicity_model(make_documents(spark, rows), labels)
    assert stem_model.assess(f"Gumpish {random_text(999, 50)} gumpers", 0.05)[1] == 1


def test_classifies_unseen_documents(spark, model):
    rows = [
        (i, make_toxic_text(i) if i % 2 else random_text(i, 100))
        for i in range(1000, 1100)
    ]
    scored = score_toxicity(make_documents(spark, rows), model).collect()
    assert all(row.predicted == row.doc_id % 2 == (row.score >= 0.5) for row in scored)


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark, model):
    scored = score_toxicity(
        with_conflicting_columns(
            make_documents(spark, EDGE_CASE_ROWS), "score", "toxic"
        ),
        model,
    )
    assert scored.filter(
        "score BETWEEN 0 AND 0.1 AND size(passages) = 0"
    ).count() == len(EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(scored, "toxic")
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 0), (2, 1)]])
def test_scores_are_zero_without_training_words_from_both_classes(spark, labels):
    docs = make_documents(spark, EDGE_CASE_ROWS[:-1])
    degenerate_model = train_toxicity_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert {row.score for row in score_toxicity(docs, degenerate_model).collect()} == {
        0
    }


def test_predicts_held_out_labels(spark, sample):
    scores = queries.toxicity_scores(spark, sample).filter("held_out")
    rows = scores.join(queries.read_labels(spark, sample), "doc_id").collect()
    assert {row.toxic for row in rows if row.predicted} == {1}
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.92
