from datetime import date

from caseledger import Database
from caseledger.jobs import cube, cube_sql
from tests import made_up
from tests.support import (
    assert_matches_sql,
    physical_plan,
    collect_sorted,
    write_tables,
)


def test_matches_sql(spark, folder):
    assert_matches_sql(
        cube.publish_daily_cube(spark, folder), cube_sql.DAILY_CUBE, folder
    )


def test_overwriting_a_month_preserves_other_partitions(spark, tmp_path):
    days = [date(2020, 3, 31), date(2020, 4, 1), date(2020, 4, 30), date(2020, 5, 1)]
    fact_tables = made_up.make_fact_tables([(1, "m15_34", day, 2) for day in days])
    database = Database(spark, write_tables(tmp_path, **fact_tables))
    with database.transaction() as txn:
        cube.publish_cube(txn)
    march, april, may = database.snapshot().files[cube.CUBE_TABLE].folders

    with database.transaction() as txn:
        txn.replace("meldung", txn["meldung"].filter("ref = 3"))
        cube.publish_cube(txn, date(2020, 4, 17))
        cube.publish_cube(txn, date(2020, 5, 1))

    snapshot = database.snapshot()
    assert collect_sorted(snapshot[cube.CUBE_TABLE].select("datum", "faelle")) == [
        (days[0], 2),
        (days[2], 2),
    ]
    assert {march, april, may} & set(snapshot.files[cube.CUBE_TABLE].folders) == {march}

    april_df = snapshot[cube.CUBE_TABLE].filter("month_start = '2020-04-01'")
    assert "PartitionFilters: [isnotnull(month_start" in physical_plan(april_df)
