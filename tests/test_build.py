import pytest

from caseledger import Database, open_tables
from caseledger.jobs import build, build_sql
from caseledger.plans.dimensions import extract_geography_rows, unpivot_population
from tests import made_up
from tests.made_up import make_postcode_line
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    collect_sorted,
    write_tables,
)


@parametrize_queries(
    {
        build.build_database: build_sql.BUILT_ROW_COUNTS,
        build.describe_database: build_sql.DATABASE_DESCRIPTION,
        build.load_geography: build_sql.LOADED_GEOGRAPHY,
        build.load_population: build_sql.LOADED_POPULATION,
        build.load_demographics: build_sql.LOADED_DEMOGRAPHICS,
        build.rerun_build_on_stored: build_sql.ADDED_DIMENSION_ROWS,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


def test_matches_sql_when_parent_tables_are_too_large_to_broadcast(spread_out, awkward):
    added_df = build.rerun_build_on_stored(spread_out, awkward)
    assert_matches_sql(added_df, build_sql.ADDED_DIMENSION_ROWS, awkward)


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, tmp_path / "database")


def run_build(txn, raw, **options):
    build.build(
        txn, raw["postcode_file"], raw["population_wide"], raw["bev_gruppe"], **options
    )


def test_build_is_idempotent(spark, database, awkward):
    raw = open_tables(spark, awkward)
    run_build(database.begin(), raw)
    assert len(database.snapshot()) == 0

    for _ in range(2):
        with database.transaction() as txn:
            run_build(txn, raw)
    assert database.snapshot().version == 1
    assert len(database.snapshot()) == 10


def test_every_input_row_is_stored_or_logged_as_rejected(spark, database, awkward):
    raw = open_tables(spark, awkward)
    with database.transaction() as txn:
        run_build(txn, raw, log_rejects=True)

    tables = database.snapshot()
    rejected_counts = dict(
        tables[build.REJECTED_ROWS_TABLE].groupBy("table_name").count().collect()
    )
    postcode_row_count = raw["postcode_file"].count()
    input_counts = dict.fromkeys(
        ["land", "kreis", "gebiet", "kreis_2_gebiet"], postcode_row_count
    )
    input_counts["bevoelkerung"] = 12 * raw["population_wide"].count()
    assert {
        name: tables[name].count() + rejected_counts[name] for name in input_counts
    } == input_counts


def test_invalid_rows_are_rejected_before_deduplication(spark, database, tmp_path):
    lines = [
        make_postcode_line(1, 10, "1", name="x" * 256),
        make_postcode_line(2, 10, "1", state="ABC"),
        make_postcode_line(3, 10, "1.0"),
        make_postcode_line(4, 10, " +01 ", name="Winner"),
        make_postcode_line(5, 10, "1", name="Late"),
        (6, "10", "Place", "y" * 256, "NN", "Stateless", "2"),
        (7, "10", "Place", None, None, None, None),
    ]
    raw = open_tables(spark, write_tables(tmp_path / "raw", postcode_file=lines))
    with database.transaction() as txn:
        build.load_dimensions(txn, extract_geography_rows(raw["postcode_file"]))

    assert collect_sorted(txn["kreis"]) == [(1, "SH", "Winner")]
    rejected_df = txn[build.REJECTED_ROWS_TABLE].filter("table_name = 'kreis'")
    assert collect_sorted(rejected_df.select("line_no", "reason")) == [
        (1, "too_long_kreis_name"),
        (2, "too_long_land"),
        (3, "non_integer_krs"),
        (5, "duplicate_key"),
        (6, "unknown_land"),
        (7, "missing_krs"),
    ]
    assert '"krs":"1.0"' in rejected_df.filter("line_no = 3").first().offered


def test_female_population_is_read_from_female_columns(spark, database, tmp_path):
    raw = open_tables(
        spark, write_tables(tmp_path / "raw", **made_up.make_small_deliveries())
    )
    with database.transaction() as txn:
        run_build(txn, raw)
    oldest_band_df = txn["bevoelkerung"].filter("krs = 1001 AND bev LIKE '%80_pl'")
    assert collect_sorted(oldest_band_df) == [
        (1001, "m80_pl", 10),
        (1001, "w80_pl", 20),
    ]


def test_unpivot_population_accepts_custom_column_mapping(spark, tmp_path):
    raw = open_tables(spark, write_tables(tmp_path, **made_up.make_small_deliveries()))
    unpivoted_df = unpivot_population(raw["population_wide"], {"w_0": "d00_04"}).filter(
        "line_no = 1"
    )
    assert collect_sorted(unpivoted_df) == [(1, "1001", "d00_04", "20")]
