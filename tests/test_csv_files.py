"""Tests for CSV reading and writing. All files are synthetic, and some are deliberately malformed."""

import csv
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from caseledger.sources import files
from caseledger.sources.csv_files import (
    CsvFormat,
    export_csv,
    columns_by_name,
    with_line_numbers,
    read_csv,
    read_export,
    write_csv,
)
from caseledger.sources.deliveries import read_feed, read_hospital_lines
from caseledger.sources.quotes import UnclosedQuote
from caseledger.sources.versions import VersionLog
from tests.support import collect_sorted, write_csv_file


def test_special_characters_round_trip(spark, tmp_path):
    texts = ["".join(chars) for chars in product(["", *"\",\\\r\n #'é📋"], repeat=3)]
    rows = [
        (text, index, text) for index, text in enumerate([*texts, None, "x" * 100_000])
    ]
    df = spark.createDataFrame(rows, "first string, at bigint, last string")
    write_csv(df, str(tmp_path / "out"))

    round_trip_df = read_csv(spark, tmp_path / "out", schema=df.schema)
    assert round_trip_df.orderBy("at").collect() == rows

    stdlib_rows = []
    for part in sorted((tmp_path / "out").glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            stdlib_rows += list(csv.reader(file))[1:]
    assert stdlib_rows == [
        [text or "", str(index), text or ""] for text, index, _ in rows
    ]


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    for name, values in [
        ("b", range(11, 3001)),
        ("a", range(1, 11)),
        ("c", range(3001, 3500)),
    ]:
        write_csv_file(
            tmp_path / f"{name}.csv", [["Value"], *[[value] for value in values]]
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = read_csv(spark, tmp_path, CsvFormat(multiline=False))
        lines = collect_sorted(with_line_numbers(df, columns_by_name(df, ["value"])))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == [(value, str(value)) for value in range(1, 3500)]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    header = [
        "id",
        "IdLandkreis",
        "Geschlecht",
        "Altersgruppe",
        "Meldedatum",
        "AnzahlFall",
    ]
    with pytest.raises(ValueError, match="anzahltodesfall"):
        read_feed(spark, write_csv_file(tmp_path / "short.csv", [header]))

    lines = [[*header, "AnzahlGenesen", "AnzahlTodesfall", "Other"], list("123456789")]
    row = read_feed(spark, write_csv_file(tmp_path / "full.csv", lines)).first()
    assert (row.fid, row.anzahltodesfall, row.hinweis) == ("1", "8", None)


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    write_csv_file(tmp_path / "a.csv", [["cases", "deaths"], [5, 0]])
    write_csv_file(tmp_path / "b.csv", [["deaths", "cases"], [0, 5]])
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, tmp_path).collect()


def test_hospital_reader_preserves_file_name_and_respects_encoding(spark, tmp_path):
    file_name = "betten 2019+.csv"
    (tmp_path / file_name).write_bytes("1;Süd\r\n\n2;Nord".encode("latin-1"))
    lines = collect_sorted(
        read_hospital_lines(spark, tmp_path, CsvFormat(encoding="ISO-8859-1"))
    )
    assert lines == [
        (1, file_name, "1;Süd"),
        (2, file_name, ""),
        (3, file_name, "2;Nord"),
    ]


def test_export_is_overwritten_only_on_success(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone's own file")
    with pytest.raises(FileNotFoundError):
        read_export(spark, tmp_path)

    export_csv(spark.range(5), tmp_path)
    export_csv(spark.range(2), tmp_path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export_csv(spark.range(9).selectExpr("1 / (id - 8) AS id"), tmp_path)
    assert collect_sorted(read_export(spark, tmp_path)) == [(0,), (1,)]
    assert (tmp_path / "notes.txt").exists()


def read_all_csv_values(folder):
    """Return the data lines of all CSV files in the folder, searching recursively."""
    parts = sorted(folder.rglob("*.csv"))
    return [value for part in parts for value in part.read_text().splitlines()[1:]]


def test_external_reader_sees_only_latest_export(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("made-up failure")

    write_csv_file(tmp_path / "part-00000.csv", [["note"], ["mine"]])
    export_csv(spark.range(5, numPartitions=3), tmp_path)
    export_csv(spark.range(7, 9, numPartitions=1), tmp_path)
    monkeypatch.setattr(VersionLog, "publish", fail_publish)
    with pytest.raises(OSError, match="made-up"):
        export_csv(spark.range(3), tmp_path)
    assert read_all_csv_values(tmp_path) == ["mine", "7", "8"]
    assert len([*tmp_path.glob("*.csv")]) == 2
    assert not [*tmp_path.rglob("*.old"), *tmp_path.glob("_draft*")]


def test_export_from_previous_run_is_archived_not_deleted(spark, tmp_path, monkeypatch):
    export_csv(spark.range(1, numPartitions=1), tmp_path)
    monkeypatch.setattr(files, "_made_here", set())
    export_csv(spark.range(0), tmp_path)
    assert (
        read_all_csv_values(tmp_path)
        == collect_sorted(read_export(spark, tmp_path))
        == []
    )
    assert [archived.read_text() for archived in tmp_path.glob("_replaced/*.old")] == [
        "id\n0\n"
    ]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield spark
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_notes_csv(path, **notes):
    """Write a 1000-line CSV file. A keyword such as ``at_10`` sets the raw note text on that line."""
    lines = [
        f"{line_no},{notes.get(f'at_{line_no}', 'plain')}" for line_no in range(2, 1001)
    ]
    path.write_text("\n".join(["line,note", *lines]))
    return path


def test_file_without_multiline_fields_is_read_in_parallel(small_splits, tmp_path):
    df = read_csv(
        small_splits,
        write_notes_csv(tmp_path / "a.csv", at_5='"a,""b"', at_9='5" disk'),
    )
    assert df.rdd.getNumPartitions() > 3
    assert df.count() == 999
    assert collect_sorted(df.filter("note != 'plain'")) == [
        ("5", 'a,"b'),
        ("9", '5" disk'),
    ]


def test_quoted_field_can_span_multiple_splits(small_splits, tmp_path):
    note = "more\n" * 2000
    df = read_csv(
        small_splits,
        write_notes_csv(tmp_path / "a.csv", at_5=f'"{note}"', at_9='5" disk'),
    )
    assert df.count() == 999
    assert df.filter("line = 5").first().note == note


@pytest.mark.parametrize(
    ("encoding", "line_end"), [("UTF-8", "\r\n"), ("ISO-8859-1", "\n")]
)
def test_large_multiline_files_are_split_at_record_boundaries(
    small_splits, tmp_path, encoding, line_end
):
    notes = ["".join(chars) for chars in product('",\r\né', repeat=4)] + [
        "long\n" * 1500,
        "end",
    ]
    rows = [(str(line_no), note) for line_no, note in enumerate(notes * 2, start=1)]
    for name, file_rows in (("a.csv", rows[:700]), ("b.csv", rows[700:])):
        lines = [("at", "note"), *file_rows]
        write_csv_file(tmp_path / name, lines, encoding, lineterminator=line_end)
    df = read_csv(small_splits, tmp_path, CsvFormat(encoding=encoding))
    assert df.columns == ["at", "note"] and df.rdd.getNumPartitions() > 6
    actual = collect_sorted(with_line_numbers(df, columns_by_name(df, ["at", "note"])))
    # Split or not, Spark normalizes the file's line ending to LF, even inside quoted fields.
    assert actual == [
        (int(line_no), line_no, note.replace(line_end, "\n")) for line_no, note in rows
    ]


@pytest.mark.parametrize(
    ("notes", "line"),
    [
        ({"at_10": '"open'}, 10),
        ({"at_10": '"open', "at_900": '"open too'}, 10),
        ({"at_5": '"two\nlines"', "at_700": '"open ""'}, 701),
        ({"at_1000": '"'}, 1000),
    ],
)
def test_unclosed_quote_error_includes_file_and_line(
    small_splits, tmp_path, notes, line
):
    write_notes_csv(tmp_path / "a.csv", at_3='"sound\nfield"')
    write_notes_csv(tmp_path / "b.csv", **notes)
    with pytest.raises(UnclosedQuote, match=f"b.csv: the record on line {line} "):
        read_csv(small_splits, tmp_path)


def test_utf16_file_is_validated_and_read(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "a.csv", [["a", "b"], ["Süd", "x\ny"]], encoding="utf-16"
    )
    assert collect_sorted(read_csv(spark, path, CsvFormat(encoding="UTF-16"))) == [
        ("Süd", "x\ny")
    ]


def test_large_partition_is_written_as_multiple_ordered_files(spark, tmp_path):
    export_csv(spark.range(500_002, numPartitions=1), tmp_path)
    line_counts = [
        part.read_text().count("\n") for part in sorted(tmp_path.glob("*.csv"))
    ]
    assert line_counts == [1 + 500_000, 1 + 2]
    assert read_all_csv_values(tmp_path) == [*map(str, range(500_002))]
