"""Text likelihood scoring with a context-mixing model and an add-one smoothed unigram baseline.

Texts are split on ASCII whitespace, with A-Z lower-cased, and terminated by an empty end token.
Context mixing runs on the normalised text, in which each token is followed by a space.

No context extends more than three bytes before the token, so a text decomposes into *fragments*:
three bytes of context plus the bytes predicted after them. Each token has a *start* fragment for
its first two bytes and a *word* fragment (the token padded with spaces) for the rest. Fragments are
highly repetitive, so they are counted first and the expensive bit-level computation runs once per
distinct fragment.

Counts are never pruned, so the count tables grow with the corpus. For both training and scoring,
each block of fragments is joined only to the counts of the contexts it uses.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from caseledger.functions.arithmetic import coalesce_zero, total
from caseledger.llm.batches import (
    map_batches,
    sanitize_text,
    temp_column_name,
    with_computed_columns,
)
from caseledger.llm.context_mixing import (
    PREFIX_BYTES,
    ContextCounts,
    Mixer,
    get_distinct_contexts,
    count_events,
)
from caseledger.operators.skew import join_dimension, get_shuffle_partitions
from caseledger.sources.scratch import materialize, short_lived_shuffles

# Each distinct word is processed once per batch, so larger batches than usual are more efficient.
_BATCH_BYTES = 4 << 20
# Each fragment byte needs over 100 bytes of memory while its events are processed.
_FRAGMENT_BYTES = 1 << 18
# Bounds the broadcast size in bytes, even when very long words are frequent.
_SHORT_BYTES = 64


@dataclass(frozen=True)
class TextModel:
    """A trained mixer with its ``(fragment, word, count)`` and ``(context, followers)`` tables."""

    mixer: Mixer
    fragments: DataFrame
    contexts: DataFrame


def train_text_model(docs: DataFrame, *, text: str = "text") -> TextModel:
    """Count all words and per-context byte occurrences in ``docs``, then train the mixer.

    The mixer is a bit classifier, also trained on every byte, weighted by frequency. Null texts
    are treated as empty and duplicate rows are counted each time. A model trained on no rows
    assigns a cost of 8 bits to every byte.
    """
    spark = docs.sparkSession
    with short_lived_shuffles(spark):
        texts = docs.select(sanitize_text(text))
        schema = "fragment binary, word boolean, count bigint"
        fragments = materialize(
            _merge_counts(map_batches(texts, _count_fragments, schema, _BATCH_BYTES))
        )
        contexts = materialize(_count_contexts(fragments.drop("word")))
        return TextModel(_train_mixer(fragments, contexts), fragments, contexts)


def score_texts(
    docs: DataFrame,
    model: TextModel,
    *,
    text: str = "text",
    common_fragments: int = 1 << 19,
) -> DataFrame:
    """Replace the text column with token counts and its log10 probability under both models.

    The counts are ``n_tokens``, ``n_known`` and ``train_tokens``. ``base_score`` sums the log10 of
    (count + 1) / (total training tokens + distinct training tokens + 1). ``score`` comes from the
    context-mixing model and is also reported as ``bits_per_byte`` of the normalised text. A null or
    empty text counts as one byte, for its end token.

    Of the ``common_fragments`` most frequent fragments, those up to 64 bytes long are broadcast.
    The rest are joined, so these limits do not affect the results. Rows are scored independently.
    """
    train_tokens, vocab_size = (
        model.fragments.filter("word").agg(total("count"), count("*")).first()
    )
    is_common = col("count") >= _get_count_threshold(model.fragments, common_fragments)
    is_common &= length("fragment") <= _SHORT_BYTES
    # Start fragments have a bit cost but do not contribute to the unigram model.
    count_cols = "fragment", when(col("word"), col("count")).otherwise(0).alias("count")
    with short_lived_shuffles(docs.sparkSession):
        common_costs = _with_bit_costs(
            model.fragments.filter(is_common).select(*count_cols), model
        )
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        common_costs.toArrow().combine_chunks()
    )

    def score_common_fragments(texts: pa.Array):
        batch = _TokenizedTexts(texts)
        lookup = broadcast_costs.value
        indices = pc.index_in(batch.fragments, lookup["fragment"])
        matched = lookup.select(["count", "bits"]).take(indices)
        counts, bits = (column.fill_null(0).to_numpy() for column in matched.columns)
        is_rare = indices.is_null().to_numpy(zero_copy_only=False)
        rare_fragments = batch.fragments.take(batch.codes[is_rare[batch.codes]])
        return (
            batch.n_tokens,
            batch.sum_by_text(counts > 0),
            batch.sum_by_text(np.log10(counts + 1)),
            batch.sum_by_text(bits),
            batch.sum_by_text(
                np.maximum(
                    pc.binary_length(batch.fragments).to_numpy() - PREFIX_BYTES, 0
                )
            ),
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(batch.sum_by_text(is_rare))), rare_fragments
            ),
        )

    row_id_col, bits_col, size_col, rare_col, sums_col = (
        temp_column_name() for _ in range(5)
    )
    schema = f"""n_tokens bigint, n_known bigint, base_score double,
        {bits_col} double, {size_col} bigint, {rare_col} array<binary>"""
    scored = with_computed_columns(
        docs,
        score_common_fragments,
        schema,
        sanitize_text(text),
        slice_size=_BATCH_BYTES,
    )
    scored = materialize(
        scored.drop(text).withColumn(row_id_col, monotonically_increasing_id())
    )
    occurrences = scored.select(
        col(row_id_col).alias("row"), explode(rare_col).alias("fragment")
    )
    rare_counts = model.fragments.filter(~is_common).select(*count_cols)
    rare_sums = _aggregate_rare_fragments(occurrences, rare_counts, model).toDF(
        row_id_col, sums_col
    )

    n_known, log_numerators, total_bits = (
        col(common_col) + coalesce_zero(col(sums_col)[rare_field])
        for common_col, rare_field in (
            ("n_known", "known"),
            ("base_score", "numerators"),
            (bits_col, "bits"),
        )
    )
    output_cols = {
        "n_known": n_known,
        "train_tokens": lit(train_tokens).cast("bigint"),
        "base_score": log_numerators
        - col("n_tokens") * math.log10(train_tokens + vocab_size + 1),
        "score": -total_bits * math.log10(2),
        "bits_per_byte": total_bits / col(size_col),
    }
    return (
        scored.join(rare_sums, row_id_col, "left")
        .withColumns(output_cols)
        .drop(row_id_col, bits_col, size_col, rare_col, sums_col)
    )


def _count_contexts(fragments: DataFrame) -> DataFrame:
    """Return each context in ``fragments`` with its next-byte counts (at most 256 entries)."""
    schema = "event bigint, count bigint"
    events = map_batches(
        _sort_for_context_locality(fragments), count_events, schema, _FRAGMENT_BYTES
    )
    byte = col("event").bitwiseAND(0xFF).alias("byte")
    events = events.select(shiftright("event", 8).alias("context"), byte, "count")
    # Events are pre-aggregated per batch, so no context is a hot key. Partitioning by context lets
    # both aggregations share one shuffle.
    events = _merge_counts(events.repartition("context"))
    next_byte_counts = collect_list(col("count") * 256 + col("byte"))
    return events.groupBy("context").agg(next_byte_counts.alias("followers"))


def _train_mixer(fragments: DataFrame, contexts: DataFrame) -> Mixer:
    """Train one mixer per block, then average each parameter weighted by its training bits."""
    blocks = _assign_training_blocks(fragments.select("fragment", "count"))
    block_params = _apply_per_block(
        blocks, contexts, _train_on_block, "place bigint, value float, bits double"
    )
    weighted_mean = F.sum(col("value") * col("bits")) / F.sum("bits")
    means = block_params.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
    mixer = Mixer()
    parameters = mixer.parameters
    parameters[means["place"].to_numpy()] = means["value"].to_numpy()
    mixer.parameters = parameters
    return mixer


def _assign_training_blocks(fragments: DataFrame) -> DataFrame:
    """Add a ``block`` ID derived only from the data, so training is reproducible on any cluster.

    Fragments with the same prefix share most contexts, so they go in the same block. Oversized
    prefix groups are salted across blocks.
    """
    size = length("fragment")
    target_bytes = _FRAGMENT_BYTES / 4
    n_blocks = fragments.agg(total(size)).first()[0] // _FRAGMENT_BYTES + 1
    with_prefix = fragments.withColumn(
        "lead", xxhash64(substring("fragment", 1, PREFIX_BYTES))
    )
    hot_prefixes = (
        with_prefix.groupBy("lead")
        .agg(ceil(F.sum(size) / target_bytes).alias("ways"))
        .filter("ways > 1")
    )
    with_prefix = join_dimension(
        with_prefix, materialize(hot_prefixes), ["lead"], "left", "fragment"
    )
    salt = pmod(xxhash64("fragment"), coalesce("ways", lit(1)))
    block_id = pmod(xxhash64("lead", salt), lit(n_blocks))
    return with_prefix.select("fragment", "count", block_id.alias("block"))


def _train_on_block(block: pa.Table, seen: pa.Table) -> pa.Table:
    block, mixer = block.sort_by("fragment"), Mixer()
    fragments = block["fragment"].combine_chunks()
    counts = block["count"].to_numpy()
    bits = mixer.learn(fragments, counts, ContextCounts(seen))
    trained_idx = np.flatnonzero(bits)
    return pa.table(
        {
            "place": trained_idx,
            "value": mixer.parameters[trained_idx],
            "bits": bits[trained_idx],
        }
    )


def _aggregate_rare_fragments(
    occurrences: DataFrame, counts: DataFrame, model: TextModel
) -> DataFrame:
    """Sum the score contributions of rare (non-broadcast) fragments for each ``row``."""
    sums = struct(
        count_if(col("count") > 0).alias("known"),
        F.sum(log10(col("count") + 1)).alias("numerators"),
        F.sum("bits").alias("bits"),
    )
    with short_lived_shuffles(occurrences.sparkSession):
        rare_counts = (
            occurrences.select("fragment")
            .distinct()
            .join(counts, "fragment", "left")
            .fillna(0)
        )
        with_costs = join_dimension(
            occurrences,
            _with_bit_costs(materialize(rare_counts), model),
            ["fragment"],
            "inner",
            "row",
        )
        return materialize(with_costs.groupBy("row").agg(sums.alias("sums")))


def _with_bit_costs(fragments: DataFrame, model: TextModel) -> DataFrame:
    """Add a ``bits`` cost column to distinct ``(fragment, count)`` rows, one block at a time."""
    mixer = model.mixer

    def compute_costs(block: pa.Table, seen: pa.Table) -> pa.Table:
        bits = mixer.cost(block["fragment"].combine_chunks(), ContextCounts(seen))
        return block.drop_columns("block").append_column("bits", pa.array(bits))

    schema = "fragment binary, count bigint"
    sorted_fragments = _sort_for_context_locality(fragments)
    blocks = materialize(
        map_batches(
            sorted_fragments, _to_block, f"{schema}, block bigint", _FRAGMENT_BYTES
        )
    )
    return materialize(
        _apply_per_block(
            blocks, model.contexts, compute_costs, f"{schema}, bits double"
        )
    )


def _apply_per_block(
    blocks: DataFrame,
    contexts: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block of fragments, cogrouped with the counts of its contexts."""
    required_contexts = blocks.groupBy("block").applyInArrow(
        _get_required_contexts, "block bigint, context bigint"
    )
    context_counts = required_contexts.join(contexts, "context")
    cogrouped = blocks.groupBy("block").cogroup(context_counts.groupBy("block"))
    return cogrouped.applyInArrow(func, schema)


def _sort_for_context_locality(fragments: DataFrame) -> DataFrame:
    """Sort fragments so adjacent rows share most contexts, which are then shuffled once per batch.

    Contexts still outnumber fragments, so small partitions must not be coalesced.
    """
    partitioned = fragments.repartitionByRange(
        get_shuffle_partitions(fragments.sparkSession), "fragment"
    )
    return partitioned.sortWithinPartitions("fragment")


def _to_block(fragments: pa.Array, counts: pa.Array):
    return (
        fragments,
        counts,
        np.full(len(counts), xxh64_intdigest(fragments[0].as_py()) >> 1),
    )


def _get_required_contexts(block: pa.Table) -> pa.Table:
    contexts = get_distinct_contexts(block["fragment"].combine_chunks())
    return pa.table(
        {"block": pa.repeat(block["block"][0], len(contexts)), "context": contexts}
    )


class _TokenizedTexts:
    """A dictionary-encoded batch: distinct ``fragments`` (words first), two ``codes`` per token."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        terminated = pc.if_else(
            pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
        )
        token_lists = pc.ascii_split_whitespace(terminated)
        tokens = token_lists.flatten().cast(pa.binary()).dictionary_encode()
        padded = pc.binary_join_element_wise(b"  ", tokens.dictionary, b" ", b"")
        words = pc.binary_slice(padded, 1, 1 << 31)
        word_codes = tokens.indices.to_numpy()

        suffixes = pc.binary_slice(padded, -PREFIX_BYTES, 1 << 31).dictionary_encode()
        prefixes = pc.binary_slice(padded, 2, PREFIX_BYTES + 1).dictionary_encode()
        # Each text's first token follows an end token, so its context is three spaces.
        prev_suffix_codes = suffixes.indices.to_numpy().astype(np.int64)[
            np.roll(word_codes, 1)
        ]
        prefix_codes = prefixes.indices.to_numpy()[word_codes]
        pairs = pa.array(prev_suffix_codes << 32 | prefix_codes).dictionary_encode()
        suffix_idx, prefix_idx = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        parts = suffixes.dictionary.take(suffix_idx), prefixes.dictionary.take(
            prefix_idx
        )

        self.n_tokens = np.diff(token_lists.offsets.to_numpy())
        self.n_words = len(words)
        self.fragments = pa.concat_arrays(
            [words, pc.binary_join_element_wise(*parts, b"")]
        )
        self.codes = np.column_stack(
            [word_codes, pairs.indices.to_numpy() + len(words)]
        ).ravel()

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-fragment ``values`` for each text."""
        return np.add.reduceat(
            values[self.codes], 2 * (np.cumsum(self.n_tokens) - self.n_tokens)
        )


def _count_fragments(texts: pa.Array):
    batch = _TokenizedTexts(texts)
    return (
        batch.fragments,
        np.arange(len(batch.fragments)) < batch.n_words,
        np.bincount(batch.codes),
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.columns[:-1]).agg(F.sum("count").alias("count"))


def _get_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return the lowest ``count`` threshold that at most ``limit`` rows meet or exceed."""
    histogram = counts.groupBy("count").agg(count("*").alias("rows"))
    top_bins = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    excluded_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["rows"].to_numpy()) > limit
    ]
    return int(excluded_counts.max(initial=0)) + 1
