import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import substring

from caseledger import Database
from caseledger.llm import exact_dedup, queries, queries_sql
from caseledger.llm.exact_dedup import TextStore, find_exact_duplicates
from caseledger.llm.fuse_filter import FuseFilter
from tests.llm.support import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from tests.support import assert_matches_sql, sort_rows, collect_sorted


def verdicts(rows):
    rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda r: (r[0] is not None, r[0]),
    )
    group_sizes = Counter(text for _, text in rows)
    last_index = {text: i for i, (_, text) in enumerate(rows)}
    digests = {text: hashlib.sha256(text.encode()).hexdigest() for text in group_sizes}
    return sort_rows(
        (
            doc_id,
            rows[last_index[text]][0],
            group_sizes[text],
            i == last_index[text],
            digests[text],
        )
        for i, (doc_id, text) in enumerate(rows)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100, 11_500, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size)
    fuse_filter = FuseFilter.of(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(-np.arange(1, 100_000)).mean() < 0.005
    assert size < 100_000 or len(fuse_filter.cells) < 1.2 * size


def test_exact_duplicates_query_matches_sql(spark, sample):
    result = queries.exact_duplicates(spark, sample)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, sample)


@pytest.mark.parametrize("batches", [1, 3])
def test_handles_edge_cases_and_hot_key_for_any_batch_count(spread_out, batches):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "one id"),
        (9, "One id "),
        *[(i, "hot") for i in range(100, 400)],
    ]
    docs = with_conflicting_columns(
        make_documents(spread_out, rows), "digest", "kept", "key", "row"
    )
    assert collect_sorted(find_exact_duplicates(docs, batches=batches)) == verdicts(
        rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []


def test_reopened_store_preserves_snapshots_and_deduplicates_texts(spark, tmp_path):
    first_batch = [(i, f"text {i % 40}") for i in range(5000, 5060)]
    second_batch = [(i, f"text {i % 1500}") for i in range(2000)]
    TextStore(spark, tmp_path).add_batch(make_documents(spark, first_batch))
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}

    store = TextStore(spark, tmp_path, shard_keys=100)
    assert store.add_batch(make_documents(spark, second_batch)) == 1
    assert collect_sorted(store.verdicts().drop("batch")) == verdicts(
        first_batch + second_batch
    )
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert Database(spark, tmp_path).snapshot()["texts_1"].dropna().count() == 1500 - 40


def test_hash_collisions_never_merge_different_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: substring(text, 1, 1).cast("binary")
    )
    store = TextStore(spark, tmp_path)
    for rows in ([(1, "apple")], [(2, "avocado")], [(3, "avocado")]):
        store.add_batch(make_documents(spark, rows))
    with pytest.raises(Exception, match="Different texts have the digest"):
        store.add_batch(make_documents(spark, [(4, "bean"), (5, "beet")]))
    assert [row[:3] for row in collect_sorted(store.verdicts())] == [
        (1, 1, 1),
        (2, 3, 2),
        (3, 3, 2),
    ]
