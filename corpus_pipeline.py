"""Filter, deduplicate and pack raw documents into a packing manifest for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage.
All stages but the last preserve the columns of ``docs``. See the individual operators for how
nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from caseledger.llm.language import (
    UNDETERMINED_LANGUAGE,
    identify_languages,
    train_language_model,
)
from caseledger.llm.line_dedup import remove_repeated_lines
from caseledger.llm.queries import (
    in_fold,
    build_packing_manifest,
    read_documents,
    read_labels,
)
from caseledger.llm.simhash import drop_near_duplicates
from caseledger.llm.toxicity import score_toxicity, train_toxicity_model
from caseledger.sources.scratch import materialize, short_lived_shuffles

# A language counts as identified if it is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic. Nothing is dropped unless the labels cover both classes."""
    model = train_toxicity_model(
        docs, read_labels(spark, sf_dir).filter(~in_fold(0, 5))
    )
    return (
        score_toxicity(_wrap_row_in_struct(docs), model)
        .filter("predicted = 0")
        .select("document.*")
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters (including null texts) or a low language score."""
    model = train_language_model(docs.filter(~in_fold(0, 5)))
    is_identified = (col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(_wrap_row_in_struct(docs), model)
        .filter(is_identified)
        .select("document.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line. Rows are kept even if left empty."""
    text = col("text")
    updated_doc = col("document").withField("text", text)
    updated_doc = updated_doc.withField("n_chars", length(text).cast("bigint")).alias(
        "document"
    )
    return (
        remove_repeated_lines(_wrap_row_in_struct(docs))
        .select(updated_doc)
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id per SimHash cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens, treating null texts as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select id, text and the full row as a struct, so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
