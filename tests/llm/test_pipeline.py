"""Tests for the corpus pipeline. Made-up words stand in for toxic terms."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from caseledger.llm.queries import read_documents
from caseledger.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "lang_pred",
    "n_lines",
    "document",
    "fingerprint",
)
FOOTER = "Subscribe to the newsletter"


def write_corpus(spark, folder, rows, labels):
    docs = make_documents(spark, [(*row, "xx") for row in rows], lang=pa.string())
    docs = docs.withColumn("source", lit(None).cast("string"))
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    with_conflicting_columns(docs, *CONFLICTING_COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture
def corpus(spark, tmp_path):
    clean = [(i, f"{random_text(i, 100)}\n{FOOTER}") for i in range(100, 200)]
    toxic = [
        (i, f"{random_text(i, 50)} blurg {random_text(i + 50, 50)} blurg")
        for i in range(200, 230)
    ]
    near_duplicates = [
        (300, f"one {random_text(300, 20_000)}"),
        (301, f"two {random_text(300, 20_000)}"),
    ]
    labels = [(i, int(i >= 200)) for i in range(100, 225)]
    return write_corpus(
        spark, tmp_path, EDGE_CASE_ROWS + clean + toxic + near_duplicates, labels
    )


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs, dropped_by_stage = read_documents(spark, corpus), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, corpus))
        assert filtered_df.dtypes == docs.dtypes
        dropped_df = (
            docs.select("doc_id")
            .exceptAll(filtered_df.select("doc_id"))
            .orderBy("doc_id")
        )
        docs, dropped_by_stage[name] = filtered_df, [
            row.doc_id for row in dropped_df.collect()
        ]
    assert dropped_by_stage == {
        "toxicity": list(range(200, 230)),
        "language_id": [None, -7, 1, 2, 3],
        "line_dedup": [],
        "simhash_near_dedup": [4, 301],
    }
    assert [
        row.doc_id for row in docs.filter(col("text").contains(FOOTER)).collect()
    ] == [100]
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert_conflicting_columns_preserved(docs, *CONFLICTING_COLUMNS)
    assert (
        corpus_pipeline.pack(spark, docs, corpus).filter("piece = 0").count()
        == docs.count()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_pipeline_retains_most_sample_documents(spark, sample):
    packed_count = corpus_pipeline.run(spark, sample).filter("piece = 0").count()
    assert 0.75 < packed_count / read_documents(spark, sample).count() < 0.95
