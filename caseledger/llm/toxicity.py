"""Toxic passage detection using the maximal-scoring segments of a text's token log-odds.

Training compares each token's frequency in toxic and clean documents. Scoring finds all maximal
segments in one pass (Ruzzo and Tompa, 1999), computes each segment's p-value against clean text of
the same length (Karlin and Altschul, 1990 and 1993), and calibrates their joint significance into
a probability. Tokens are lower-cased runs of letters and digits. Tokens too rare to be scored
individually, such as inflected forms, are grouped by common prefix.
"""

from __future__ import annotations

import dataclasses
import math
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    when,
)

from caseledger.llm.batches import map_batches, sanitize_text, with_computed_columns
from caseledger.llm.hashing import hashed_fraction, shingle_hashes
from caseledger.sources.scratch import materialize

_TOKEN_PATTERN = re.compile(r"\w+")

# Dirichlet prior pseudocount per token, split between the classes by their share of all tokens.
PRIOR_COUNT = 2.0
# Minimum log-odds and G statistic (z = 4) for a token to get its own weight. All other tokens are
# pooled; otherwise a topic that is slightly more common in toxic texts would accumulate evidence.
MIN_LOG_ODDS = 2.0
MIN_G_STATISTIC = 16.0
STEM_LENGTHS = range(3, 9)

_SCORES_SCHEMA = """score double, predicted int, evidence double,
    passages array<struct<start: bigint, stop: bigint, log_odds: double, p_value: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxicity markers (tokens, or stems ending in ``*``) and calibration parameters.

    The default model is untrained and scores every text 0.
    """

    log_odds: dict[str, float] = field(default_factory=dict)
    pooled_log_odds: float = 0.0
    marker_share: float = 0.0
    intercept: float = -math.inf
    slope: float = 0.0

    @cached_property
    def _weigh(self) -> Callable[[str], float]:
        @lru_cache(maxsize=1 << 18)
        def get_log_odds(token: str) -> float:
            matches = (
                self.log_odds[term]
                for term in (token, *_get_stems(token))
                if term in self.log_odds
            )
            return next(matches, self.pooled_log_odds)

        return get_log_odds

    def assess(
        self, text: str, max_p_value: float
    ) -> tuple[float, int, float, list[tuple]]:
        """Return the score, prediction, evidence and significant passages of one text."""
        evidence, passages = 0.0, []
        tokens = _tokenize(text)
        if segments := find_maximal_segments(
            np.fromiter(map(self._weigh, tokens), float)
        ):
            # Log-odds in nats have a Gumbel scale of 1 and every segment starts at a marker, so in
            # clean text at most n * marker_share * exp(-s) segments are expected to score >= s.
            gumbel_loc = math.log(len(tokens) * self.marker_share)
            evidence = _joint_neg_log_p_value(
                [total - gumbel_loc for _, _, total in segments]
            )
            spans = [match.span() for match in _TOKEN_PATTERN.finditer(text)]
            passages = [
                (spans[start][0], spans[stop - 1][1], total, p_value)
                for start, stop, total in segments
                if (p_value := _gumbel_tail(total - gumbel_loc)) <= max_p_value
            ]
        score = float(_sigmoid(self.intercept + self.slope * math.log1p(evidence)))
        return score, int(score >= 0.5), evidence, passages


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = 20_000,
    max_markers: int = 100_000,
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled documents, sampled by a hash of their key.

    The model keeps at most the ``max_markers`` most significant markers. Null labels and null keys
    are ignored. A duplicate key counts once, using its smallest text, and is toxic if any of its
    labels is. If either class has no tokens, the model scores every text 0.
    """
    sample_df = _sample_labelled_docs(
        docs.select(key, text), labels.select(key, label), sample_rows
    )
    # Count a token once per distinct context so that duplicates and boilerplate do not dominate.
    contexts_df = map_batches(
        sample_df,
        _extract_token_contexts,
        "token string, context bigint, toxic boolean",
    )
    class_counts = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias(
        "clean"
    )
    counts_df = materialize(contexts_df.distinct().groupBy("token").agg(*class_counts))
    toxic_total, clean_total = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return ToxicityModel()

    markers = _select_markers(
        counts_df, toxic_total / (toxic_total + clean_total)
    ).take(max_markers)
    log_odds = {marker.token: marker.log_odds for marker in markers}
    # Avoid double counting: a stem's tokens are also counted in each of its shorter stems.
    disjoint_markers = [
        marker
        for marker in markers
        if marker.token[-1] != "*"
        or log_odds.keys().isdisjoint(_get_stems(marker.token[:-2]))
    ]
    prior = PRIOR_COUNT / (toxic_total + clean_total)
    toxic_share = sum(marker.toxic for marker in disjoint_markers) / toxic_total
    clean_share = sum(marker.clean for marker in disjoint_markers) / clean_total
    model = ToxicityModel(
        log_odds=log_odds,
        pooled_log_odds=math.log((1 - toxic_share + prior) / (1 - clean_share + prior)),
        marker_share=toxic_share + prior * len(markers),
    )
    calibration_data = np.array(
        score_toxicity(sample_df, model).select("evidence", "toxic").collect(), float
    )
    intercept, slope = _fit_platt_scaling(
        np.log1p(calibration_data[:, 0]), calibration_data[:, 1] > 0
    )
    return dataclasses.replace(model, intercept=intercept, slope=slope)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    max_p_value: float = 0.05,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``evidence`` and ``passages``.

    ``passages`` lists every segment with a p-value of at most ``max_p_value``, as half-open code
    point ranges; ties go to the shortest segment. ``evidence`` is the negative log of the segments'
    joint p-value. A null or empty text has zero evidence and scores the same as a text without
    markers. Each row is scored in full and independently, without a shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(dataclasses.replace(model))

    def score_batch(texts: pa.Array):
        return zip(
            *(model_bc.value.assess(doc, max_p_value) for doc in texts.to_pylist())
        )

    return with_computed_columns(docs, score_batch, _SCORES_SCHEMA, sanitize_text(text))


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, stop, total)`` for all maximal-scoring segments, in order, in O(n) time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each entry holds start, stop, the prefix sums at both, and the index of the nearest earlier
    # segment with a lower starting prefix sum.
    segments: list[tuple[int, int, float, float, int]] = []
    for start in np.flatnonzero(scores > 0).tolist():
        stop, low, high = start + 1, prefix_sums[start], prefix_sums[start + 1]
        prev_index = len(segments) - 1
        while prev_index >= 0:
            prev_start, _, prev_low, prev_high, prev_link = segments[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del segments[prev_index:]
            prev_index = prev_link
        segments.append((start, stop, low, high, prev_index))
    return [(start, stop, float(high - low)) for start, stop, low, high, _ in segments]


def _tokenize(text: str) -> list[str]:
    return list(map(str.lower, _TOKEN_PATTERN.findall(text)))


def _get_stems(token: str) -> list[str]:
    return [
        token[:length] + "*"
        for length in reversed(STEM_LENGTHS)
        if length <= len(token)
    ]


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    labels_df = labels.toDF("key", "label").dropna()
    labels_df = materialize(
        labels_df.groupBy("key").agg(F.max("label").cast("boolean").alias("toxic"))
    )
    hash_fraction = hashed_fraction("key")
    # Downsample first to keep the final sort small regardless of the number of labels.
    downsampled_df = labels_df.filter(hash_fraction * labels_df.count() < 2 * max_rows)
    sampled_labels_df = broadcast(downsampled_df.orderBy(hash_fraction).limit(max_rows))
    by_key = (
        docs.toDF("key", "text").join(sampled_labels_df, "key").groupBy("key", "toxic")
    )
    sample_df = by_key.agg(sanitize_text(F.min("text")).alias("text"))
    return materialize(sample_df.select("text", "toxic"))


def _extract_token_contexts(texts: pa.Array, toxic: pa.Array):
    tokens, contexts = [], []
    for text in texts.to_pylist():
        doc_tokens = _tokenize(text)
        tokens += doc_tokens
        contexts.append(
            shingle_hashes(" ".join(["^", *doc_tokens, "$"]), 3)[: len(doc_tokens)]
        )
    labels = np.repeat(toxic.to_pylist(), list(map(len, contexts)))
    return tokens, np.concatenate(contexts).view(np.int64), labels


def _select_markers(counts_df: DataFrame, toxic_fraction: float) -> DataFrame:
    """Select tokens, and stems of the other tokens, that indicate toxicity, by descending G."""

    def log_rate(count_col: str, class_fraction: float) -> Column:
        return log(col(count_col) / class_fraction + PRIOR_COUNT)

    def deviance(count_col: str, class_fraction: float) -> Column:
        observed = col(count_col)
        expected = (col("toxic") + col("clean")) * class_fraction
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    log_odds = log_rate("toxic", toxic_fraction) - log_rate("clean", 1 - toxic_fraction)
    g_statistic = deviance("toxic", toxic_fraction) + deviance(
        "clean", 1 - toxic_fraction
    )
    is_significant = (log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_G_STATISTIC)
    stems_df = (
        counts_df.filter(~is_significant)
        .withColumn("size", explode(lit(list(STEM_LENGTHS))))
        .filter("size <= length(token)")
        .groupBy(concat(left("token", "size"), lit("*")))
        .sum("toxic", "clean")
    )
    markers_df = (
        counts_df.union(stems_df)
        .filter(is_significant)
        .withColumn("log_odds", log_odds)
    )
    return markers_df.orderBy(g_statistic.desc(), "token")


def _gumbel_tail(normalized_score: float) -> float:
    return -math.expm1(-math.exp(-normalized_score))


def _joint_neg_log_p_value(normalized_scores: list[float]) -> float:
    """Return -log of the smallest p-value among the top segment and sums of the top k segments."""
    total, *remaining = sorted(normalized_scores, reverse=True)
    neg_log_p = total if total > 30 else -math.log(_gumbel_tail(total))
    for count, score in enumerate(remaining, start=2):
        if score <= 0:
            break
        total += score
        # This tail approximation is only valid for large sums.
        if total > count:
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            neg_log_p = max(
                neg_log_p, total - (count - 1) * math.log(total) + log_factorials
            )
    return neg_log_p


def _sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(values: np.ndarray, is_positive: np.ndarray) -> list[float]:
    """Fit Platt scaling and return the intercept and slope. Label smoothing keeps both finite."""
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    features = np.stack([np.ones_like(values), values], axis=1)

    def loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(2)
    while True:
        fitted = _sigmoid(features @ weights)
        hessian = (features.T * fitted * (1 - fitted)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - fitted))
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-9:
            return (weights + step).tolist()
        weights += step
