"""Exact and near-duplicate line removal using a deletion-neighbourhood join in Spark SQL functions.

A *variant* of a line has ``max_edits`` marked positions, each of which deletes either one character
or nothing; deleting nothing pairs with an insertion in the other line. Two lines are within
``max_edits`` edits if and only if they share a variant (Bocek et al., 2007). Each line is therefore
paired only with the earliest line for each variant hash, and that pair's edit distance is verified.

For one edit, a line has about twice as many variants as characters, and almost none of them match
another line. Two prefilters prune these with no false negatives. Both rely on the fact that lines
one edit apart differ in only one block. The first splits every line into two blocks, and the second
splits the remaining candidates into finer blocks. Variants are then generated for every position
in the blocks that had a match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    isnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from caseledger.llm.batches import temp_column_name
from caseledger.operators.skew import join_dimension, with_group_aggregates
from caseledger.sources.scratch import materialize, short_lived_shuffles


def remove_repeated_lines(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_edits: int = 1,
    min_chars: int = 1,
) -> DataFrame:
    """Remove every line that is within ``max_edits`` character edits of an earlier line.

    Returns all rows with the deduplicated text, ``n_lines`` (the original line count) and
    ``removed_lines`` (zero-based line numbers). Lines are split on line feeds and ordered by
    ``key``, nulls last, then by line number. The earlier line may itself be removed. Blank lines
    and lines shorter than ``min_chars`` characters are ignored.

    A null text stays null and has zero lines; a text with all lines removed becomes empty.
    Different texts with the same key are ordered by their hash. Rows with the same key and text
    are treated as one document and get the same result.

    The prefilters only apply when ``max_edits`` is at most 1. Above that, a line of n characters
    generates about (2n)^max_edits / max_edits! variants, which is only practical for short lines.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    doc_key = struct(
        isnull(key).alias("unkeyed"),
        col(key).alias("key"),
        xxhash64(text).alias("version"),
    )
    texts = docs.select(_evaluate_once(doc_key).alias("doc"), col(text).alias("text"))
    doc_col = temp_column_name()
    removed_col = temp_column_name()
    with short_lived_shuffles(docs.sparkSession):
        candidates = materialize(_find_candidate_lines(texts, max_edits, min_chars))
        distinct_lines = candidates.groupBy("line").agg(F.min("place").alias("place"))
        distinct_lines = materialize(
            distinct_lines.withColumn("id", monotonically_increasing_id())
        )
        duplicates = candidates.select("place").join(
            distinct_lines, "place", "left_anti"
        )
        if max_edits:
            duplicates = duplicates.union(
                _find_near_duplicates(distinct_lines, max_edits)
            )
        removed_by_doc = duplicates.groupBy("place.doc").agg(
            sort_array(collect_set("place.number"))
        )
        removed_by_doc = materialize(removed_by_doc.toDF(doc_col, removed_col))

    removed = coalesce(removed_col, array().cast("array<int>"))
    n_lines = coalesce(array_size(split(text, "\n")), lit(0))
    retained = array_except(sequence(lit(0), n_lines - 1), removed)
    deduplicated_text = array_join(_select_lines(text, retained), "\n")
    output_cols = {
        text: when(isnull(removed_col), col(text)).otherwise(deduplicated_text),
        "n_lines": n_lines,
        "removed_lines": removed,
    }
    return (
        docs.join(removed_by_doc, doc_key == col(doc_col), "left")
        .withColumns(output_cols)
        .drop(doc_col, removed_col)
    )


def _select_lines(text: str, line_numbers: Column | str) -> Column:
    """Select lines by number, binding the split text to a lambda argument so it is split once."""
    split_once = array(split(text, "\n"))
    return transform(
        split_once, lambda lines: transform(line_numbers, lambda i: lines[i])
    )[0]


def _find_candidate_lines(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return ``(place, line)`` for a superset of the lines with an exact or near duplicate."""
    position = struct("doc", "number").alias("place")
    lines = texts.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
    lines = lines.withColumn("size", length("line"))
    lines = lines.filter((col("size") >= min_chars) & col("line").rlike(r"\S"))
    if max_edits > 1:
        return lines.select(position, "line")
    if max_edits:
        hashed = _hash_excluding_each_block(lines, _two_block_layout)
    else:
        hashed = lines.withColumn("hash", xxhash64("line"))
    candidates = _filter_shared_hashes(hashed.select(position, "hash"), "place")
    numbers_by_doc = candidates.groupBy("place.doc").agg(
        collect_set("place.number").alias("numbers")
    )
    exploded = explode(map_from_arrays("numbers", _select_lines("text", "numbers")))
    lines = texts.join(materialize(numbers_by_doc), "doc").select(
        "doc", exploded.alias("number", "line")
    )
    return lines.select(position, "line")


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of the distinct ``lines`` within ``max_edits`` of an earlier line."""
    with_size = lines.withColumn("size", length("line"))
    if max_edits == 1:
        blocks = _hash_excluding_each_block(with_size, _fine_block_layout).select(
            "id", "start", "stop", "hash"
        )
        blocks = with_size.join(materialize(_filter_shared_hashes(blocks, "id")), "id")
    else:
        blocks = with_size.withColumns(
            {"start": lit(0), "stop": col("size"), "hash": lit(0)}
        )

    variants = _filter_shared_hashes(_generate_variants(blocks, max_edits), "place")
    with_earliest = with_group_aggregates(
        materialize(variants), ["hash"], "place", earliest=(F.min, "place")
    )
    pairs = with_earliest.filter("earliest < place").groupBy("place", "earliest")
    pairs = materialize(pairs.agg(F.max("ends").alias("ends")).join(lines, "place"))
    earlier_lines = lines.select(
        col("place").alias("earliest"), col("line").alias("earlier_line")
    )
    line_pairs = join_dimension(pairs, earlier_lines, ["earliest"], "inner", "place")
    return line_pairs.filter(
        _within_edit_distance("line", "earlier_line", max_edits)
    ).select("place")


def _generate_variants(blocks: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(place, hash, ends)`` for each variant whose marked positions lie in one block.

    The variant hash is chained from the hash of the line excluding that block. ``ends`` holds the
    number of characters before the first marked position and after the last.
    """
    start = col("start")
    consumed = col("done")
    edit_pos = col("spot")
    width = col("stop") - start
    df = blocks.withColumn("block", _evaluate_once(substr("line", start + 1, width)))
    df = df.withColumns({"done": lit(0), "head": col("stop")})
    for _ in range(max_edits):
        df = df.withColumn("spot", explode(sequence(consumed, width)))
        running_hash = xxhash64(
            "hash", substr("block", consumed + 1, edit_pos - consumed)
        )
        df = df.withColumns(
            {"hash": running_hash, "head": least("head", start + edit_pos)}
        )
        df = df.withColumn("done", explode(array(edit_pos, edit_pos + 1))).filter(
            consumed <= width
        )
    return df.select(
        "place",
        xxhash64("hash", substr("block", consumed + 1)).alias("hash"),
        struct("head", (col("size") - start - consumed).alias("tail")).alias("ends"),
    )


def _evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once; codegen would otherwise recompute it for each row exploded later."""
    return explode(array(value))


def _within_edit_distance(line_col: str, other: str, max_edits: int) -> Column:
    """Check that two lines match at their ``ends`` and are within ``max_edits`` in between.

    Even with a threshold, Spark's ``levenshtein`` would take quadratic time on the full lines.
    """
    head = col("ends.head")
    tail = col("ends.tail")
    affixes = [
        concat(left(line, head), right(line, tail)) for line in (line_col, other)
    ]
    middles = [
        substr(line, head + 1, length(line) - head - tail) for line in (line_col, other)
    ]
    is_long_enough = length(other) >= head + tail
    return (
        is_long_enough
        & (affixes[0] == affixes[1])
        & (levenshtein(*middles, max_edits) >= 0)
    )


def _two_block_layout(size: Column) -> Column:
    """Return a two-block layout, rounding the width so adjacent lengths usually share a layout."""
    half = floor(size / 2)
    return _layout_struct(lit(2), when(half < 16, half).otherwise(half - half % 8))


def _fine_block_layout(size: Column) -> Column:
    """Balance block count against variants per block, so both stay small even for huge lines."""
    n_blocks = floor(sqrt(size) / 2) + 1
    return _layout_struct(n_blocks, floor(size / n_blocks))


def _layout_struct(n_blocks: Column, width: Column) -> Column:
    return struct(
        n_blocks.cast("int").alias("blocks"), width.cast("int").alias("width")
    )


def _hash_excluding_each_block(
    lines: DataFrame, layout: Callable[[Column], Column]
) -> DataFrame:
    """Emit one row per block with its ``start``, ``stop`` and the ``hash`` of the rest of the line.

    Preceding blocks are aligned to the start of the line and following blocks to its end, so an
    edit inside the block shifts neither. The shorter line of a pair determines the layout, so each
    line uses the layouts for both ``size`` and ``size - 1``.
    """
    size = col("size")
    block = col("block")
    width = col("width")
    df = lines.select(
        "*", inline(array_distinct(array(layout(size), layout(size - 1))))
    )
    df = df.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    start = block * width
    stop = size - (col("blocks") - 1 - block) * width
    outer_hash = xxhash64(
        "blocks", width, block, left("line", start), substr("line", stop + 1)
    )
    return df.withColumns({"start": start, "stop": stop, "hash": outer_hash})


def _filter_shared_hashes(hashed: DataFrame, salt_col: str) -> DataFrame:
    """Keep the rows whose ``hash`` occurs more than once."""
    hashed = materialize(hashed)
    shared_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    return join_dimension(
        hashed, materialize(shared_hashes), ["hash"], "left_semi", salt_col
    )
