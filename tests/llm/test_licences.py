import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseledger.llm import queries, queries_sql
from caseledger.llm.licence_templates import TEMPLATES
from caseledger.llm.licences import LicenceScanner, scan_licences
from caseledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

SCANNER = LicenceScanner()
MIT_WORDS = TEMPLATES["mit"][0].split()


def scan_spans(text, scanner=SCANNER):
    return scanner.scan(text)[2]


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_match_brute_force(templates, text):
    automaton = SuffixAutomaton()
    for template in templates:
        automaton.add(template)
    expected = [
        max(
            size
            for size in range(stop + 1)
            if text[stop - size : stop] in "|".join(templates)
        )
        for stop in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.matching_statistics(text)] == expected


@given(st.lists(st.sampled_from("abcx"), max_size=30))
def test_finds_all_overlapping_and_nested_phrases(words):
    phrases = {"a a": "one", "a a b": "two", "b a a b": "three", "c a": "four"}
    scanner = LicenceScanner({"long": ["c b a a b c a a"]}, phrases, min_match=2)
    expected = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases.items()
        if " ".join(words[i:]).startswith(phrase)
    ]
    assert scanner.scan(" ".join(words))[1] == sorted(expected)


def test_each_template_matches_only_its_own_label():
    for label, variants in TEMPLATES.items():
        for variant in variants:
            ((start, stop, matched_label, template_start, template_stop, coverage),) = (
                scan_spans(f"xx yy {variant} zz")
            )
            assert (start, stop - 2, matched_label, template_start, coverage) == (
                2,
                template_stop,
                label,
                0,
                1,
            )


def test_matches_are_chained_across_edited_words():
    edited = [*MIT_WORDS[:20], "xx", "yy", *MIT_WORDS[21:50], *MIT_WORDS[58:]]
    ((start, _, label, template_start, _, coverage),) = scan_spans(" ".join(edited))
    assert (start, label, template_start) == (0, "mit", 0)
    assert 0.85 < coverage < 0.95


@pytest.mark.parametrize(
    "words",
    [
        MIT_WORDS[:40],
        MIT_WORDS[45:] + MIT_WORDS[:45],
        [*MIT_WORDS[:45], random_text(1, 50, "xyz"), *MIT_WORDS[45:]],
    ],
)
def test_ignores_short_reordered_or_distant_fragments(words):
    assert scan_spans(" ".join(words)) == []


def test_finds_every_occurrence_of_repeated_licence():
    assert [span[2] for span in scan_spans(" ".join(MIT_WORDS * 200))] == ["mit"] * 200


def test_tied_spans_resolve_to_alphabetically_first_label():
    scanner = LicenceScanner({"b": ["x y z"], "a": ["x y z"]}, {})
    assert scan_spans("x y z", scanner) == [(0, 3, "a", 0, 3, 1)]


def test_handles_edge_cases_and_licence_at_end_of_long_text(spark):
    notice = "Under the MIT-License; GNU General Public License, version 3."
    rows = [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} {notice}")]
    result = scan_licences(
        with_conflicting_columns(make_documents(spark, rows), "labels", "words")
    ).drop("text")
    assert result.filter("score = 0 AND size(labels) = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert result.filter("n_words = 0").count() == 4
    licensed_row = result.filter("doc_id = 9").first()
    assert (licensed_row.phrases, licensed_row.labels, licensed_row.score) == (
        [(320_000, "mit")],
        ["gpl-3", "mit"],
        1,
    )
    assert_conflicting_columns_preserved(result, "words")
    assert scan_licences(make_documents(spark, [])).collect() == []


def test_named_licences_match_sql(spark, sample):
    result = queries.licence_findings(spark, sample)
    assert_matches_sql(
        result.drop("labels", "score", "spans"), queries_sql.NAMED_LICENCES, sample
    )
    for base_labels, labels in (
        result.select("base_labels", "labels").distinct().collect()
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
