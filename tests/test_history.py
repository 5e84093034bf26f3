from caseledger import Database, open_tables
from caseledger.jobs import history, history_sql
from tests.made_up import make_postcode_line
from tests.support import collect_sorted, write_tables


def test_matches_sql(compare):
    compare(history.district_history, history_sql.DISTRICT_VERSIONS)


def test_tracks_district_versions_across_loads(spark, tmp_path):
    states = [("SH", ""), ("BE", "")]
    districts = [(krs, "SH", "Old") for krs in range(1, 5)]
    database = Database(
        spark, write_tables(tmp_path / "stored", land=states, kreis=districts)
    )

    def load_districts(dir_name, *districts):
        lines = [
            make_postcode_line(i, 100, *district)
            for i, district in enumerate(districts)
        ]
        raw_tables = open_tables(
            spark, write_tables(tmp_path / dir_name, postcode_file=lines)
        )
        with database.transaction() as txn:
            return collect_sorted(
                history.update_districts(txn, raw_tables["postcode_file"])
            )

    second_batch = (1, "BE", "New"), (2, "SH", "New"), (3, "??", "New")
    assert load_districts("second", *second_batch) == load_districts(
        "again", *second_batch
    )
    assert load_districts("third", *second_batch, (4, "SH", "Old")) == [
        (1, 1, 2, "SH", "Old", "moved"),
        (1, 2, None, "BE", "New", None),
        (2, 1, 2, "SH", "Old", "renamed"),
        (2, 2, None, "SH", "New", None),
        (3, 1, None, "SH", "Old", None),
        (4, 1, 2, "SH", "Old", "dissolved"),
        (4, 3, None, "SH", "Old", None),
    ]
    assert [row[2] for row in collect_sorted(database.snapshot()["kreis"])] == [
        "New",
        "New",
        "Old",
        "Old",
    ]
