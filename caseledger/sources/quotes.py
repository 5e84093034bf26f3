"""Parallel detection of record boundaries in CSV files.

Spark splits a CSV file across tasks only when ``multiLine`` is disabled. When it is enabled, Spark
reads each file in a single task and treats everything after an unclosed quote as one field,
silently dropping the remaining records. Scanning the quote state up front avoids both problems.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    explode,
    format_string,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    split,
    struct,
    when,
)

from caseledger.operators.skew import join_dimension
from caseledger.sources.scratch import materialize, new_scratch_path

# Parser state at the end of a line: between records, inside a quoted field, or malformed.
_OUTSIDE, _INSIDE, _BROKEN = range(3)

_CHUNK_KEY = ["file", "start", "stretch"]
_CHUNK_BITS = 18

# Splitting a file costs about as much as reading this many of its partitions in a single task.
_PARTITIONS_PER_FILE = 4


class UnclosedQuote(ValueError):
    """Raised when a quoted CSV field has no closing quote followed by a separator or line end."""


def prepare_csv_files(
    spark: SparkSession, path: str, separator: str, encoding: str
) -> tuple[str, bool]:
    """Return the path to read in place of ``path`` and whether any field contains a line break.

    If there are multiline fields and a large splittable file, the path points to copies of the
    files, split at record boundaries with their order preserved.
    """
    text = col("text")
    splittable = is_splittable_encoding(spark, encoding)
    has_open_quote = text.contains('"') & (
        _quote_state_after_line(text, separator) == _INSIDE
    )
    if _lines(spark, path, encoding, line_end=None).filter(has_open_quote).isEmpty():
        return path, False

    lines_df = _lines(spark, path, encoding, line_end="\n")
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    large_files_df = spark.read.text(path).filter(
        f"_metadata.file_size > {_PARTITIONS_PER_FILE * max_partition_bytes}"
    )
    if not splittable or large_files_df.isEmpty():
        list(_scan_quote_states(lines_df, separator))
        return path, True
    lines_df = materialize(lines_df)
    return (
        _split_at_record_boundaries(
            lines_df, _scan_quote_states(lines_df, separator), encoding
        ),
        True,
    )


def is_splittable_encoding(spark: SparkSession, encoding: str) -> bool:
    """Return whether a newline is the single byte that Spark splits on (false for UTF-16)."""
    charset = spark._jvm.java.nio.charset.Charset.forName(encoding)
    return charset.encode("\n").remaining() == 1


def _lines(
    spark: SparkSession, path: str, encoding: str, line_end: str | None
) -> DataFrame:
    """Read lines, ordered by ``_CHUNK_KEY`` and ``row``. With no ``line_end``, split on CR or LF."""
    splittable = is_splittable_encoding(spark, encoding)
    text = col("value")
    if encoding.upper() != "UTF-8":
        text = decode(text.cast("binary"), encoding)
    lines_df = spark.read.text(path, wholetext=not splittable, lineSep=line_end).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        (text if splittable else explode(split(text, line_end or "[\r\n]"))).alias(
            "text"
        ),
    )
    numbered_df = lines_df.withColumn("row", monotonically_increasing_id())
    return numbered_df.withColumn("stretch", shiftright("row", _CHUNK_BITS))


def _scan_quote_states(
    lines_df: DataFrame, separator: str
) -> Iterator[tuple[Row, int]]:
    """Yield each chunk of lines with its initial quote state; raise on an unclosed quote.

    A task cannot know the initial state, so it evaluates both possibilities. Only one row per
    chunk is collected to the driver.
    """
    text = col("text")
    has_quote = col("text").contains('"')
    state_from_inside = _quote_state_after_line(concat(lit('"'), text), separator)
    end_states = array(_quote_state_after_line(text, separator), state_from_inside)
    lines_df = lines_df.withColumn("after", when(has_quote, end_states))
    transitions = sort_array(collect_list(when(has_quote, struct("row", "after"))))
    is_record = text.rlike(r"\S") & (~has_quote | (col("after")[_OUTSIDE] == _OUTSIDE))
    chunks_df = lines_df.groupBy(_CHUNK_KEY).agg(
        F.min("row").alias("first_row"),
        count("*").alias("lines"),
        min_by(when((col("start") == 0) & is_record, text), "row").alias("header"),
        F.min(when(col("after")[_INSIDE] == _OUTSIDE, col("row"))).alias("closing_row"),
        array(
            _fold_quote_transitions(transitions, _OUTSIDE),
            _fold_quote_transitions(transitions, _INSIDE),
        ).alias("after"),
    )
    for file, file_chunks in groupby(sorted(chunks_df.collect()), itemgetter("file")):
        state = _OUTSIDE
        line_offset = 0
        record_start = None
        for chunk in file_chunks:
            yield chunk, state
            state, row_id = chunk.after[state]
            if row_id is not None:
                record_start = line_offset + row_id - chunk.first_row + 1
            if state == _BROKEN:
                break
            line_offset += chunk.lines
        if state != _OUTSIDE:
            raise UnclosedQuote(
                f"{file}: the record on line {record_start} has an unclosed quote."
            )


def _split_at_record_boundaries(
    lines_df: DataFrame, chunks: Iterator[tuple[Row, int]], encoding: str
) -> str:
    """Write the records that start in each chunk to a file with a header; return the files' glob.

    A file is not split unless its first line is a complete header.
    """
    split_plan, headers, file, part = [], [], None, 0
    for chunk, state in chunks:
        previous_part = part
        split_after = -1 if state == _OUTSIDE else chunk.closing_row
        if chunk.file != file:
            file = chunk.file
            header = chunk.header
            part = part + 1
        elif header and split_after is not None:
            part += 1
            headers.append((part, -1, -1, header))
        split_plan.append((*chunk[: len(_CHUNK_KEY)], split_after, previous_part, part))

    spark = lines_df.sparkSession
    folder = new_scratch_path(lines_df.sparkSession, "records")
    ddl = "file string, start bigint, stretch bigint, cut_after bigint, before int, part int"
    joined_df = join_dimension(
        lines_df,
        materialize(spark.createDataFrame(split_plan, ddl)),
        _CHUNK_KEY,
        "inner",
        "row",
    )
    (
        joined_df.selectExpr(
            "if(row > cut_after, part, before) AS part", "start", "row", "text"
        )
        .union(
            spark.createDataFrame(
                headers, "part int, start bigint, row bigint, text string"
            )
        )
        .withColumn("part", format_string("%09d", "part"))
        .repartition("part")
        .sortWithinPartitions("part", "start", "row")
        .select("part", encode(make_valid_utf8("text"), encoding).cast("string"))
        .write.partitionBy("part")
        .text(folder)
    )
    return f"{folder}/*/*.txt"


def _quote_state_after_line(line: Column, separator: str) -> Column:
    """Return the quote state at the end of ``line``, assuming that it starts a record."""
    delimiter = rf"(?:\Q{separator}\E|\r)"
    unclosed_field = '"[^"]*+(?:""[^"]*+)*+'
    field = f'(?:{unclosed_field}"|(?!")(?:(?!{delimiter}).)*+)'
    leading_fields = rf"(?s)\A(?:{field}{delimiter})*+"
    return (
        when(line.rlike(rf"{leading_fields}{field}\z"), _OUTSIDE)
        .when(line.rlike(rf"{leading_fields}{unclosed_field}\z"), _INSIDE)
        .otherwise(_BROKEN)
    )


def _fold_quote_transitions(transitions: Column, initial_state: int) -> Column:
    """Return the state after all lines with quotes and the id of the last that started a record."""

    def apply_transition(acc: Column, transition: Column) -> Column:
        record_start = when(acc["state"] == _OUTSIDE, transition["row"]).otherwise(
            acc["row"]
        )
        next_acc = struct(
            transition["after"][acc["state"]].alias("state"), record_start.alias("row")
        )
        return when(acc["state"] == _BROKEN, acc).otherwise(next_acc)

    initial_acc = struct(
        lit(initial_state).alias("state"), lit(None).cast("bigint").alias("row")
    )
    return aggregate(transitions, initial_acc, apply_transition)
