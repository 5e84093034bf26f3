"""Queries that apply the corpus operators to a directory's ``documents`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    crc32,
    equal_null,
    sha2,
    size,
    sort_array,
)

from caseledger.llm.exact_dedup import find_exact_duplicates
from caseledger.llm.hashing import as_hex
from caseledger.llm.language import identify_languages, train_language_model
from caseledger.llm.licences import scan_licences
from caseledger.llm.line_dedup import remove_repeated_lines
from caseledger.llm.lm_scoring import score_texts, train_text_model
from caseledger.llm.packing import tokenize_into_pieces, pack_pieces
from caseledger.llm.piece_sampling import decode_pieces, sample_pieces
from caseledger.llm.simhash import near_duplicate_groups
from caseledger.llm.toxicity import score_toxicity, train_toxicity_model


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to ``fold``.

    A null id yields null, so the row matches neither this predicate nor its negation.
    """
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training on 80% of the labels."""
    docs = read_documents(spark, sf_dir)
    is_held_out = in_fold(0, 5)
    model = train_toxicity_model(docs, read_labels(spark, sf_dir).filter(~is_held_out))
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "passages"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups_df = near_duplicate_groups(
        read_documents(spark, sf_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn("fingerprint", as_hex("fingerprint"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word and context-mixing models.

    One seventh of the documents is held out from training.
    """
    docs = read_documents(spark, sf_dir).select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    scored_df = score_texts(docs, train_text_model(docs.filter(~col("held_out"))))
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored_df.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack each document's pieces into sequences of at most 2048 tokens and return the manifest."""
    return build_packing_manifest(read_documents(spark, sf_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed position of each piece of ``docs``, with a checksum replacing its ids."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents."""
    docs = read_documents(spark, sf_dir)
    is_held_out = in_fold(0, 5)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences that each document names explicitly (the base matches) or quotes."""
    return scan_licences(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        "spans",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return remove_repeated_lines(read_documents(spark, sf_dir).select("doc_id", "text"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is retained."""
    return find_exact_duplicates(read_documents(spark, sf_dir))


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a segmentation of each document and flag whether it round-trips losslessly."""
    return decode_pieces(sample_pieces(read_documents(spark, sf_dir))).select(
        "doc_id",
        "ids",
        array_size("ids").alias("n_pieces"),
        sha2("decoded", 256).alias("decoded_sha256"),
        equal_null("decoded", "text").alias("lossless"),
    )
