import random
import re
from os.path import commonprefix

import pytest

from caseledger.llm import line_dedup, queries
from caseledger.llm.line_dedup import remove_repeated_lines
from caseledger.sources.scratch import materialize
from tests.llm.support import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted


def within(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits:
        return False
    if left == right or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    steps = (1, 1), (1, 0), (0, 1)
    return any(
        within(left[prefix_len + a :], right[prefix_len + b :], max_edits - 1)
        for a, b in steps
    )


def brute_force_line_dedup(rows, max_edits, min_chars=1):
    seen_by_length, results = {}, []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if line.strip() and len(line) >= min_chars:
                lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
                if any(
                    within(line, seen, max_edits)
                    for length in lengths
                    for seen in seen_by_length.get(length, ())
                ):
                    removed.append(line_no)
                seen_by_length.setdefault(len(line), set()).add(line)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((doc_id, deduped_text, len(lines), removed))
    return results


def make_near_duplicate_corpus(max_length):
    """Generate documents with lines of every length, each copied with zero to three random edits."""
    rng, lines = random.Random(max_length), []
    for length in [*range(max_length), *range(max_length)]:
        original = rng.choices("ab é📋", k=length)
        for num_edits in (0, 0, 1, 1, 1, 2, 3)[rng.randrange(3) :]:
            line = list(original)
            for _ in range(num_edits):
                pos = rng.choice(
                    [0, len(line), len(line) // 2, rng.randint(0, len(line))]
                )
                line[pos : pos + rng.randint(0, 1)] = rng.choices(
                    "abc", k=rng.randint(0, 1)
                )
            lines.append("".join(line))
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]


@pytest.mark.parametrize(
    ("edits", "longest", "min_chars"), [(0, 20, 4), (1, 150, 1), (2, 16, 1)]
)
def test_line_dedup_matches_brute_force(spread_out, edits, longest, min_chars):
    rows = make_near_duplicate_corpus(longest)
    docs = make_documents(spread_out, rows)
    result = remove_repeated_lines(docs, max_edits=edits, min_chars=min_chars)
    assert collect_sorted(result) == brute_force_line_dedup(rows, edits, min_chars)


def test_deduplicates_boilerplate_shared_by_all_documents(spread_out):
    rows = [
        (i, f"Accept all cookies\nYou are visitor number {i * 7919}")
        for i in range(600)
    ]
    assert collect_sorted(
        remove_repeated_lines(make_documents(spread_out, rows))
    ) == brute_force_line_dedup(rows, 1)


def test_handles_edge_case_rows(spark):
    long_line = LONG_TEXT[:300_000]
    rows = [
        (None, "first line\nonly here"),
        (1, None),
        (2, ""),
        (3, "first line\n\n \nfirst line!\n"),
        (4, "\ntwice in the table"),
        (4, "\ntwice in the table"),
        (5, "firstline"),
        (6, long_line),
        (7, f"{long_line[:200_000]}#{long_line[200_000:]}\n#{long_line}#"),
    ]
    conflicting_columns = "line", "doc", "place", "hash", "number"
    result = remove_repeated_lines(
        with_conflicting_columns(
            make_documents(spark, rows), "n_lines", *conflicting_columns
        )
    )
    assert collect_sorted(
        result.select("doc_id", "text", "n_lines", "removed_lines")
    ) == [
        (1, None, 0, []),
        (2, "", 1, []),
        (3, "first line\n\n \n", 5, [3]),
        (4, "\ntwice in the table", 2, []),
        (4, "\ntwice in the table", 2, []),
        (5, "", 1, [0]),
        (6, long_line, 1, []),
        (7, f"#{long_line}#", 2, [0]),
        (None, "only here", 2, [0]),
    ]
    assert_conflicting_columns_preserved(result, *conflicting_columns)


def test_handles_document_with_many_lines(spark):
    docs = make_documents(spark, [(1, "the same line\n" * 100_000 + "and another")])
    assert (
        remove_repeated_lines(docs).select("text").first().text
        == "the same line\nand another"
    )


def test_keeps_shared_line_once_for_duplicate_doc_ids(spark):
    docs = make_documents(spark, [(1, "shared line\nnorth"), (1, "shared line\nwest")])
    texts = [row.text for row in remove_repeated_lines(docs).collect()]
    assert sorted("\n".join(texts).split("\n")) == ["north", "shared line", "west"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs(spark, sample, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", record_plan_and_materialize)
    result = record_plan_and_materialize(queries.deduplicated_lines(spark, sample))
    rows = queries.read_documents(spark, sample).select("doc_id", "text").collect()
    assert collect_sorted(result) == brute_force_line_dedup(rows, 1)
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))
