import re

import pyarrow as pa
import pytest

from caseledger.llm import queries
from caseledger.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)

ALPHABETS = {"north": "adeinorst", "south": "aeiklmopu", "east": "аеикнорст"}


def make_labelled_documents(spark, rows):
    return make_documents(spark, rows, lang=pa.string())


def brute_force_phrases(text, sample):
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    num_phrases = start = 0
    while start < len(normalized):
        stop = start + 1
        while stop < len(normalized) and normalized[start : stop + 1] in sample:
            stop += 1
        num_phrases, start = num_phrases + 1, stop
    return num_phrases


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, random_text(i, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(20)
    ]
    duplicates = [(0, random_text(99, 200), "north")] * 300
    invalid_rows = [
        (1, "without a label", None),
        (2, None, "none"),
        (3, "123", "digits"),
    ]
    return train_language_model(
        make_labelled_documents(spark, rows + duplicates + invalid_rows),
        sample_bytes=9000,
    )


def test_language_samples_are_balanced_despite_duplicates(model):
    assert [
        (lang, len(lang_sample)) for lang, lang_sample in model.samples.items()
    ] == [
        ("north", 3000),
        ("east", 3000),
        ("south", 3000),
    ]


def test_phrase_counts_match_brute_force(model):
    texts = [text or "" for _, text in EDGE_CASE_ROWS[:-1]]
    texts += [
        random_text(i, 40 * i, alphabet)
        for alphabet in ALPHABETS.values()
        for i in range(1, 12)
    ]
    texts += [model.samples["north"].decode() * 2, "a" * 3001, "so an " * 900]
    expected = [
        [brute_force_phrases(text, lang_sample) for text in texts]
        for lang_sample in model.samples.values()
    ]
    assert model.count_phrases(texts).tolist() == expected


def test_prediction_uses_full_text(spark, model):
    text = (
        random_text(1, 3000, ALPHABETS["south"])
        + " "
        + random_text(2, 30_000, ALPHABETS["east"])
    )
    assert (
        identify_languages(make_documents(spark, [(1, text)]), model).first().lang_pred
        == "east"
    )


def test_tie_resolves_to_first_language():
    languages, scores = LanguageModel({"b": b" same ", "a": b" same "}).identify(
        ["same"]
    )
    assert (languages.tolist(), scores.tolist()) == (["b"], [0.5])


def test_only_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(
        with_conflicting_columns(
            make_documents(spark, EDGE_CASE_ROWS), "score", "label"
        ),
        model,
    )
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letters = bool(re.search("[A-Za-z]", row.text or ""))
        assert (row.lang_pred != "und") == (row.lang_pred in ALPHABETS) == has_letters
        assert 1 / 3 <= row.score <= 1 if has_letters else row.score == 0
    assert_conflicting_columns_preserved(result, "label")


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(make_labelled_documents(spark, []))
    assert identify_languages(
        make_documents(spark, [(1, "word")]), empty_model
    ).first()[2:] == ("und", 0)
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_predictions_are_accurate_on_held_out_documents(spark, sample):
    predictions = queries.predicted_languages(spark, sample).filter("held_out")
    rows = predictions.join(queries.read_documents(spark, sample), "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 100
