import csv
from pathlib import Path

import pytest

from caseledger import open_tables
from caseledger.cli import main
from caseledger.schema import POPULATION_COLUMNS, POSTCODE_FILE
from caseledger.sources.csv_files import read_export
from tests import made_up
from tests.support import collect_sorted, write_csv_file, write_rows

FEED_HEADER = (
    "\ufeffAnyName,Bundesland,Landkreis,Altersgruppe,Geschlecht,AnzahlFall,AnzahlTodesfall,"
    "Meldedatum,IdLandkreis,AnzahlGenesen,Hinweis"
).split(",")


def write_feed(path, lines):
    return write_csv_file(path, [FEED_HEADER, *[line[1:] for line in lines]])


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    folder = tmp_path_factory.mktemp("files")
    raw_tables = made_up.make_small_deliveries()
    count_columns = [name.replace("_", ".") for name in POPULATION_COLUMNS]
    postcodes = [
        line[1:] for line in [list(POSTCODE_FILE.columns), *raw_tables["postcode_file"]]
    ]
    population = [
        ["krs", *count_columns],
        *[line[1:] for line in raw_tables["population_wide"]],
    ]
    groups = [["code", "sex", "from", "to"], *raw_tables["bev_gruppe"]]
    hospitals = [line[2].split(";") for line in raw_tables["hospital_lines"]]
    return {
        "postcodes": write_csv_file(folder / "postcodes.csv", postcodes),
        "population": write_csv_file(
            folder / "people.csv", population, quoting=csv.QUOTE_ALL
        ),
        "groups": write_csv_file(folder / "groups.csv", groups),
        "feed": write_feed(folder / "feed.csv", raw_tables["case_feed"]),
        "hospitals": write_csv_file(folder / "beds.csv", hospitals, delimiter=";"),
    }


def options(files, *names):
    return [f"--{name}={files[name]}" for name in names or files]


@pytest.fixture(scope="module")
def installed(spark, files, tmp_path_factory):
    folder = tmp_path_factory.mktemp("installed")
    assert (
        main(["install", str(folder / "db"), str(folder / "export"), *options(files)])
        == 0
    )
    assert read_export(spark, folder / "export").count() == 18
    return str(folder / "db")


@pytest.fixture
def export(installed, tmp_path, capsys):
    """Run an export command and return the CSV lines from the output folder it prints."""

    def run_export(command, *args):
        assert main([command, installed, str(tmp_path / "export"), *args]) == 0
        folder = Path(capsys.readouterr().out.splitlines()[-1].removeprefix("file:"))
        return "".join(
            part.read_text() for part in sorted(folder.glob("*.csv"))
        ).splitlines()

    return run_export


def test_cohort_report_is_exported_as_sorted_standard_csv(export):
    cohort_args = ["--older-than", "14", "--younger-than", "80", "--sex", ""]
    assert export(
        "report", "--level=Land", "--from=2020-03-07", "--to=2020-03-08", *cohort_args
    ) == [
        "land,land_name,datum,faelle,todesfaelle,genesen,gesamtpopulation,zielpopulation",
        "BE,State BE,2020-03-07,1,0,1,1800,900",
        "BE,State BE,2020-03-08,1,0,1,1800,900",
        "SH,State SH,2020-03-07,5,1,1,600,300",
        "SH,State SH,2020-03-08,10,1,1,600,300",
    ]


def test_blank_options_apply_no_filters(export):
    blank_args = [
        f"--{name}= "
        for name in ("level", "from", "to", "older-than", "younger-than", "sex")
    ]
    assert export("report", *blank_args) == export("report")


@pytest.mark.parametrize(
    "invalid",
    [
        ["--level=Stadt"],
        ["--from=1.4.2020"],
        ["--older-than=14 OR 1=1"],
        ["--younger-than=-1"],
        ["--sex=x"],
        ["--from=2020-04-02", "--to=2020-04-01"],
    ],
)
def test_invalid_report_options_are_rejected(tmp_path, invalid):
    with pytest.raises(SystemExit) as exc_info:
        main(["report", str(tmp_path / "db"), str(tmp_path / "export"), *invalid])
    assert exc_info.value.code == 2 and not any(tmp_path.iterdir())


def test_shares_sql_and_analyse_commands_export_results(export):
    assert f"2020-03-08,m15_34,{6 / 11},{140 / 2400}" in export("shares", "--days=7")
    query = "SELECT ref FROM meldung JOIN fall USING (ref) WHERE anzahl >= :n AND datum < :day"
    assert export("sql", query, "--set", "n=4", "--set", "day=2020-03-05") == [
        "ref",
        "3",
    ]
    assert "1001,0,1001,300" in export("analyse", "nearest_hospital_district")
    gaps = export("analyse", "reporting_gaps", "--set", "min_days=9")
    assert gaps[1:] == ["1002,2020-03-01,2020-03-09,9,true"]
    assert len(export("analyse", "share_series_by_group")) == 13


def test_list_command_prints_analyses_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert "weekly_hotspots: Each week's districts" in capsys.readouterr().out


def test_sql_command_rejects_dml(installed, tmp_path):
    assert main(["sql", installed, str(tmp_path), "DELETE FROM meldung"]) == 1


def test_user_errors_print_concise_messages(installed, files, tmp_path, capsys):
    assert main(["report", str(tmp_path / "nothing"), str(tmp_path)]) == 1
    assert "No table meldung" in capsys.readouterr().err
    assert main(["refresh", installed, f"--feed={files['groups']}"]) == 1
    assert "Missing columns" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(
            [
                "analyse",
                installed,
                str(tmp_path),
                "weekly_hotspots",
                "--set",
                "plcaes=3",
            ]
        )
    assert "plcaes" in capsys.readouterr().err


def test_database_lifecycle(spark, files, tmp_path, capsys):
    database = str(tmp_path / "db")

    def read_cases():
        return dict(open_tables(spark, database)["fall"].collect())

    assert (
        main(["build", database, *options(files, "postcodes", "population", "groups")])
        == 0
    )
    assert main(["bucket", database, "2"]) == 0
    assert (
        main(["daily", database, str(tmp_path / "export"), *options(files, "feed")])
        == 0
    )
    initial_cases = {1: 2, 2: 3, 3: 4, 4: 1, 5: 5}
    assert read_cases() == initial_cases

    lines = [
        made_up.make_feed_line(1, "1"),
        made_up.make_feed_line(2, "20"),
        made_up.make_feed_line(3, "3", "?"),
    ]
    malformed_feed_arg = f"--feed={write_feed(tmp_path / 'damaged.csv', lines)}"
    assert main(["refresh", database, malformed_feed_arg]) == 1
    assert "line 3" in capsys.readouterr().err and read_cases() == initial_cases
    assert main(["append", database, malformed_feed_arg]) == 0 and read_cases() == {
        **initial_cases,
        20: 1,
    }
    assert main(
        ["refresh", database, malformed_feed_arg, "--lenient"]
    ) == 0 and read_cases() == {1: 1, 20: 1}
    assert (
        main(["merge", database, *options(files, "feed")]) == 0
        and read_cases() == initial_cases
    )

    invalid_hospitals = write_csv_file(
        tmp_path / "faulty.csv", [[2020, 7, "Nowhere", 1, 5]], delimiter=";"
    )
    assert main(["hospitals", database, f"--hospitals={invalid_hospitals}"]) == 1
    assert "faulty.csv" in capsys.readouterr().err

    berlin_lines = Path(files["postcodes"]).read_text().splitlines()[::3]
    berlin_postcodes = write_csv_file(
        tmp_path / "shorter.csv", csv.reader(berlin_lines)
    )
    assert main(
        ["prune", database, f"--postcodes={berlin_postcodes}"]
    ) == 0 and read_cases() == {3: 4, 4: 1}
    assert main(["recount", database, *options(files, "population")]) == 0
    assert main(["receive", database, *options(files, "feed")]) == 0
    assert main(["cube", database, "--month=2020-03-15"]) == 0
    expected_counts = {"bevoelkerung": 12, "case_feed": 10, "daily_cube": 2}
    assert {
        name: open_tables(spark, database)[name].count() for name in expected_counts
    } == expected_counts


def test_stream_processes_all_available_input(spark, installed, tmp_path):
    lines = made_up.make_small_deliveries()["case_feed"]
    write_rows(tmp_path / "in" / "case_feed" / "first.parquet", "case_feed", lines)
    sink_path = str(tmp_path / "live")
    assert (
        main(
            [
                "stream",
                installed,
                sink_path,
                "upsert_reports",
                f"--arrivals={tmp_path}/in",
            ]
        )
        == 0
    )
    streamed_df = open_tables(spark, sink_path)["current_reports"].select(
        "ref", "krs", "bev", "datum"
    )
    assert collect_sorted(streamed_df) == collect_sorted(
        open_tables(spark, installed)["meldung"]
    )


def test_feed_with_unclosed_quote_leaves_snapshot_unchanged(
    spark, installed, tmp_path, capsys
):
    lines = [
        made_up.make_feed_line(line_no, str(line_no), note=f"note {line_no}.")
        for line_no in range(1, 1000)
    ]
    feed_path = Path(write_feed(tmp_path / "feed.csv", lines))
    # Deliberately corrupt the file with an unclosed quote.
    feed_path.write_text(feed_path.read_text().replace("note 9.", '"note 9.'))
    version_before = open_tables(spark, installed).version
    assert main(["refresh", installed, f"--feed={feed_path}", "--lenient"]) == 1
    assert "feed.csv: the record on line 10 " in capsys.readouterr().err
    assert open_tables(spark, installed).version == version_before


def test_restored_database_accepts_custom_table_and_district_update(
    spark, installed, files, tmp_path
):
    dump_path = str(tmp_path / "dump")
    restored_db = str(tmp_path / "copy")
    schema_path = tmp_path / "labs.json"
    schema_path.write_text(
        """{"name": "labs", "columns": {"krs": "bigint", "tests": "int"}, "key": ["krs"],
            "foreign_keys": [{"column": "krs", "parent": "kreis", "cascade": true}]}"""
    )
    labs_csv = write_csv_file(
        tmp_path / "labs.csv", [["Tests", "Krs"], [40, "01001"], [50, 7]]
    )
    assert main(["dump", installed, dump_path]) == 0
    assert main(["restore", restored_db, dump_path]) == 0
    assert main(["add", restored_db, str(schema_path), f"--offers={labs_csv}"]) == 0
    assert main(["districts", restored_db, *options(files, "postcodes")]) == 0
    assert main(["replaced", restored_db]) == 0

    tables = open_tables(spark, restored_db)
    assert collect_sorted(tables["meldung"]) == collect_sorted(
        open_tables(spark, installed)["meldung"]
    )
    assert collect_sorted(tables["labs"]) == [(1001, 40)]
    assert tables["district_history"].count() == 3
