import json

from caseledger import Database, open_tables
from caseledger.jobs import dumps, dumps_sql
from caseledger.operators.constraints import validate_rows
from caseledger.schema import TABLES
from tests.support import physical_plan, collect_sorted, write_tables


def test_matches_sql(compare):
    compare(dumps.import_database_dump, dumps_sql.RESTORE_SUMMARY)


def test_dump_round_trips_values_and_restore_is_idempotent(spark, tmp_path):
    names = [None, "", " ", 'a "b",\r\nc\\']
    districts = [(krs, None, name) for krs, name in enumerate(names)]
    source_tables = open_tables(spark, write_tables(tmp_path / "old", kreis=districts))
    dumps.dump_tables(source_tables, tmp_path / "dump")

    database = Database(spark, tmp_path / "new")
    for expected in (districts, []):
        with database.transaction() as txn:
            assert (
                collect_sorted(dumps.restore_tables(txn, tmp_path / "dump")["kreis"])
                == expected
            )
    assert collect_sorted(database.snapshot()["kreis"]) == districts


def validate_cases(spark, rows, stored=None):
    input_df = spark.createDataFrame(rows, "line_no bigint, ref string, anzahl string")
    return validate_rows(
        input_df, TABLES["fall"], {"meldung": spark.range(1, 6).toDF("ref")}, stored
    )


def test_validation_outputs_need_no_extra_shuffle_when_keys_are_unique(spread_out):
    accepted_df, rejected_df = validate_cases(
        spread_out, [(1, "1", "5"), (2, "9", "6"), (3, "2", "x")]
    )
    assert "Exchange" not in physical_plan(accepted_df) + physical_plan(rejected_df)
    assert collect_sorted(accepted_df) == [(1, 5)]
    assert collect_sorted(rejected_df) == [
        ("fall", 2, "unknown_ref", '{"ref":"9","anzahl":"6"}'),
        ("fall", 3, "non_integer_anzahl", '{"ref":"2","anzahl":"x"}'),
    ]


def test_rows_with_duplicate_or_existing_keys_are_logged_with_raw_values(spark):
    test_cases = [
        ("1", "x", "non_integer_anzahl"),
        ("1", "5", None),
        ("01", "6", "duplicate_key"),
        ("2", None, "duplicate_key"),
        ("3", "1", "duplicate_key"),
        ("3", "+2", "duplicate_key"),
        ("4", " 7", None),
        (None, "1", "missing_ref"),
        (None, "2", "missing_ref"),
        ("9", "1", "unknown_ref"),
        ("9", "1", "unknown_ref"),
    ]
    rows = [(line_no, ref, count) for line_no, (ref, count, _) in enumerate(test_cases)]
    accepted_df, rejected_df = validate_cases(
        spark, rows, stored=spark.range(2, 4).toDF("ref")
    )
    assert collect_sorted(accepted_df) == [(1, 5), (4, 7)]
    rejects = [
        (line_no, json.loads(raw_json), reason)
        for _, line_no, reason, raw_json in collect_sorted(rejected_df)
    ]
    actual = [
        (line_no, (record.get("ref"), record.get("anzahl"), reason))
        for line_no, record, reason in rejects
    ]
    assert actual == [
        (line_no, test_case)
        for line_no, test_case in enumerate(test_cases)
        if test_case[-1]
    ]
