from caseledger import Database
from caseledger.jobs import hospitals, hospitals_sql
from caseledger.plans.hospitals import hospital_delivery_verdicts, get_latest_bed_counts
from caseledger.plans.hospitals_sql import DELIVERY_VALIDATION_SUMMARY
from caseledger.plans.outcomes import open_cases_per_bed
from caseledger.plans.regions import get_postcode_links
from caseledger.schema import HOSPITAL_LINES
from tests.made_up import make_postcode_line
from tests.support import parametrize_queries, collect_sorted, write_tables


@parametrize_queries(
    {
        hospital_delivery_verdicts: DELIVERY_VALIDATION_SUMMARY,
        hospitals.load_hospitals: hospitals_sql.LOADED_HOSPITALS,
        hospitals.hospital_load_summary: hospitals_sql.LOAD_SUMMARY,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


def test_only_valid_delivery_overwrites_existing_delivery(spark, tmp_path):
    database = Database(
        spark, write_tables(tmp_path, kreis=[(1, "SH", "One"), (2, "SH", "Two")])
    )

    def load_lines(*lines):
        rows = [(line_no, *line) for line_no, line in enumerate(lines)]
        with database.transaction() as txn:
            hospitals.add_hospitals(
                txn, spark.createDataFrame(rows, HOSPITAL_LINES.ddl)
            )
        return collect_sorted(database.snapshot()["krankenhaeuser"])

    initial_rows = [("a", 1, 2, 30), ("b", 1, 3, 40)]
    assert (
        load_lines(
            ("a", "2018;1;One;2;30"), ("a", "2018;2;;-;-"), ("b", "2019;1;;3;40")
        )
        == initial_rows
    )
    assert load_lines(("a", "2018;1;One;9;90"), ("a", "2018;2;Two;1;-")) == initial_rows
    assert not database.snapshot()[hospitals.DELIVERY_STATUS_TABLE].first().accepted
    assert load_lines(("a", "2018;2;Two;1;10")) == [("a", 2, 1, 10), ("b", 1, 3, 40)]

    loaded_tables = {"krankenhaeuser": database.snapshot()["krankenhaeuser"]}
    assert collect_sorted(get_latest_bed_counts(loaded_tables)) == [(1, 40)]


def test_loaded_rows_take_precedence_over_older_raw_delivery(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        kreis=[(1, "SH", "One")],
        hospital_lines=[(1, "2018.csv", "2018;1;One;1;10")],
        postcode_file=[make_postcode_line(1, 100, 1)],
    )
    with Database(spark, folder).transaction() as txn:
        assert open_cases_per_bed(spark, folder).first().betten == 10
        assert collect_sorted(get_postcode_links(txn)) == [(1, 100)]
        new_delivery_df = spark.createDataFrame(
            [(1, "2019.csv", "2019;1;One;1;99")], HOSPITAL_LINES.ddl
        )
        hospitals.add_hospitals(txn, new_delivery_df)
        txn.append("kreis_2_gebiet", spark.sql("SELECT 1L AS krs, 200L AS plz"))
    assert open_cases_per_bed(spark, folder).first().betten == 99
    assert collect_sorted(get_postcode_links(txn)) == [(1, 200)]
