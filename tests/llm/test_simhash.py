import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from caseledger.llm import queries
from caseledger.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted


def signed(word):
    return word - (word >> 63 << 64)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def brute_force_groups(fingerprints, max_distance):
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = brute_force_groups([fp for _, fp in fingerprints], 3)
    non_null_docs = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in non_null_docs
                    if other_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_query_matches_brute_force(spark, sample):
    rows = queries.read_documents(spark, sample).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fp:016x}", component)
        for doc_id, fp, component in reference_components(rows)
    ]
    assert collect_sorted(queries.simhash_components(spark, sample)) == sorted(expected)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 1024), (3, 24), (1, 8), (0, 1)]
)
def test_oversized_buckets_preserve_clusters(spread_out, distance, bucket_size):
    rng, fingerprints = random.Random(1), [2**64 - 1]
    for _ in range(400):
        flipped_bits = rng.sample(range(3, 64, 3), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    groups = brute_force_groups(fingerprints, distance)
    distinct_df = spread_out.createDataFrame(
        [(signed(fp),) for fp in groups], "fingerprint bigint"
    )
    expected = [(signed(fp), min(map(signed, group))) for fp, group in groups.items()]
    assert collect_sorted(
        cluster_fingerprints(distinct_df, distance, bucket_size)
    ) == sorted(expected)


def test_handles_edge_case_rows_and_large_duplicate_group(spread_out):
    rows = EDGE_CASE_ROWS + [
        (i, random_text(1, 300) + " x" * (i % 3)) for i in range(100, 200)
    ]
    expected = [
        (doc_id, signed(fp), component)
        for doc_id, fp, component in reference_components(rows)
    ]
    docs = with_conflicting_columns(
        make_documents(spread_out, rows), "fingerprint", "component", "key"
    )
    assert collect_sorted(near_duplicate_groups(docs)) == sort_rows(expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for doc_id, *_ in collect_sorted(deduped_df)] == [
        -7,
        1,
        4,
        5,
        5,
        6,
        100,
        2**62,
        None,
    ]
    assert_conflicting_columns_preserved(deduped_df, "fingerprint", "component", "key")


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
