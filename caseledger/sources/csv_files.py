"""Standard CSV reading and writing: quotes escaped by doubling, no trimming, no type inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct
from pyspark.sql.types import StringType, StructField, StructType

from caseledger.operators.skew import join_dimension
from caseledger.sources.quotes import prepare_csv_files, is_splittable_encoding
from caseledger.sources.scratch import materialize
from caseledger.sources.versions import (
    UNIQUE_NAME_GLOB,
    VersionLog,
    generate_unique_name,
)

# Spark's nullValue option. With a sentinel that never occurs in the data, only unquoted empty
# fields are read as null and quoted empty fields stay empty strings.
_NULL_SENTINEL = "\0null\0"

# A file with quoted line breaks is read by a single task, so cap the size of each file.
_RECORDS_PER_FILE = 500_000

_EXPORT_FILE_GLOB = f"{UNIQUE_NAME_GLOB}-{'[0-9]' * 6}.csv"


class MissingColumns(ValueError):
    """Raised when a file's header is missing required columns."""


@dataclass(frozen=True)
class CsvFormat:
    """Format options for a set of CSV files.

    With ``multiline``, quoted fields may contain line breaks, so quoting is validated first.
    Disable it to skip that extra pass when every line is known to be a single record.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    multiline: bool = True

    @property
    def options(self) -> dict[str, object]:
        return {
            "sep": self.separator,
            "encoding": self.encoding,
            "header": True,
            "escape": '"',
        }


DEFAULT_CSV_FORMAT = CsvFormat()


def write_csv(
    df: DataFrame,
    folder: str,
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
    extension: str = "csv",
) -> None:
    """Write CSV files with headers to a new folder. File name order preserves row order."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    file_options = {"extension": extension, "maxRecordsPerFile": _RECORDS_PER_FILE}
    df.write.options(**csv.options, **whitespace_options, **file_options).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
    schema: StructType | None = None,
) -> DataFrame:
    """Read CSV files with headers, using ``schema`` or string columns named after the header.

    A mismatched header or an unclosed quote fails the read instead of misaligning fields. Large
    files are split across tasks, even if fields contain line breaks.
    """
    path, has_multiline_fields = str(path), False
    if csv.multiline:
        path, has_multiline_fields = prepare_csv_files(
            spark, path, csv.separator, csv.encoding
        )
    reader = _build_reader(
        spark,
        csv,
        has_multiline_fields or not is_splittable_encoding(spark, csv.encoding),
    )
    if schema is None:
        schema = build_string_schema(reader.csv(path).columns)
    return reader.schema(schema).csv(path)


def _build_reader(
    spark: SparkSession, csv: CsvFormat, whole_files: bool
) -> DataFrameReader:
    return spark.read.options(
        **csv.options,
        multiLine=whole_files,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
    )


def build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def rename_first_column(df: DataFrame, name: str) -> DataFrame:
    """Rename the first column to ``name``."""
    return df.toDF(name, *df.columns[1:])


def columns_by_name(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the named columns, ignoring header case and matching a header ``m.0`` to ``m_0``."""
    headers = {header.lower().replace(".", "_"): header for header in df.columns}
    if missing := [name for name in names if name not in headers]:
        raise MissingColumns(f"Missing columns {missing}; the header has {df.columns}.")
    return [_quoted_column(headers[name]).alias(name) for name in names]


def columns_by_position(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the leading columns aliased to ``names``, regardless of their header names."""
    if len(df.columns) < len(names):
        raise MissingColumns(
            f"Expected the fields {list(names)}; the header has {df.columns}."
        )
    return [
        _quoted_column(header).alias(name) for header, name in zip(df.columns, names)
    ]


def _quoted_column(header: str) -> Column:
    return col("`" + header.replace("`", "``") + "`")


def with_line_numbers(scan_df: DataFrame, fields: Sequence[Column]) -> DataFrame:
    """Select ``fields`` from a file scan with a 1-based ``line_no``, by file name and position.

    Each task reads its file split in order, so the row count per split is enough to convert
    task-local row ids to line numbers. The input is parsed only once, into a scratch table.
    """
    file_split = struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_piece"
    )
    df = materialize(
        scan_df.select(*fields, file_split, monotonically_increasing_id().alias("_row"))
    )
    cumulative_window = Window.orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        df.groupBy("_piece")
        .agg(count("*").alias("lines"), F.max("_row").alias("last_row"))
        .select(
            "_piece",
            (F.sum("lines").over(cumulative_window) - col("last_row")).alias("_shift"),
        )
    )
    line_no = (col("_row") + col("_shift")).alias("line_no")
    joined_df = join_dimension(df, materialize(offsets_df), ["_piece"], "inner", "_row")
    return joined_df.select(line_no, *df.columns[: len(fields)])


def export_csv(df: DataFrame, target: str, csv: CsvFormat = DEFAULT_CSV_FORMAT) -> str:
    """Publish ``df`` as CSV files directly under ``target`` and return the folder's full path.

    The previous export is replaced only after the new files are fully written, and is restored if
    the swap fails. Replaced files are deleted if this process wrote them. Those from earlier runs
    are kept in ``_replaced`` with an ``.old`` suffix. Unrelated files are left untouched.
    """
    log = VersionLog(df.sparkSession, target)
    folder, version = log.folder, log.latest() + 1
    name = generate_unique_name(version)
    staging_dir = f"_draft-{name}"
    completed_moves = []
    try:
        write_csv(df, folder.claim(staging_dir), csv, extension="tmp")
        backup_moves = {
            file: f"_replaced/{file}.old" for file in folder.names(_EXPORT_FILE_GLOB)
        }
        part_files = enumerate(sorted(folder.names(f"{staging_dir}/part-*"), key=len))
        publish_moves = {
            f"{staging_dir}/{part}": f"{name}-{index:06d}.csv"
            for index, part in part_files
        }
        for move in (backup_moves | publish_moves).items():
            if not folder.rename_unless_taken(*move):
                raise OSError(f"Cannot move {move[0]} in {folder.path}.")
            completed_moves.append(move)
        log.publish(
            version, {"name": name, "csv": asdict(csv), "schema": df.schema.jsonValue()}
        )
    except BaseException:
        for src, dst in reversed(completed_moves):
            folder.rename_unless_taken(dst, src)
        raise
    finally:
        folder.remove_own(staging_dir)
    for file in publish_moves.values():
        folder.claim(file)
    for file, backup in backup_moves.items():
        if folder.is_own(file):
            folder.claim(backup)
            folder.remove_own(backup)
    return folder.path


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """Read the current export at ``target`` using the schema it was written with."""
    log = VersionLog(spark, target)
    if not (version := log.latest()):
        raise FileNotFoundError(f"No export at {target}.")
    manifest = log.read(version)
    schema = StructType.fromJson(manifest["schema"])
    reader = _build_reader(
        spark, CsvFormat(**manifest["csv"]), whole_files=True
    ).schema(schema)
    return reader.csv(
        [f"{log.folder.path}/{file}" for file in log.folder.names(_EXPORT_FILE_GLOB)]
    )
