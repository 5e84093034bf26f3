import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from caseledger import Database, open_tables
from caseledger.schema import POSTCODES, STATES
from caseledger.sources import database as database_module
from caseledger.sources import files
from caseledger.sources.database import create_shallow_clone
from caseledger.sources.scratch import clear_scratch, materialize, new_scratch_path
from caseledger.sources.versions import ConcurrentModificationError
from tests.support import collect_sorted, write_tables


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, tmp_path / "data base")


def test_readers_have_snapshot_isolation(spark, database):
    with database.transaction() as txn:
        txn.replace_all({"a": spark.range(1), "b": spark.range(1)})
    old_snapshot = database.snapshot()
    with database.transaction() as txn:
        txn.replace("a", spark.range(2))
        assert (txn["a"].count(), database.snapshot()["a"].count()) == (2, 1)
        txn.replace("b", spark.range(2))

    assert [df.count() for df in database.snapshot().values()] == [2, 2]
    assert [df.count() for df in old_snapshot.values()] == [1, 1]
    assert database.snapshot(version=1).files == old_snapshot.files


def test_conflicting_commit_raises_concurrent_modification_error(spark, database):
    stale_txn = database.begin()
    stale_txn.replace("a", spark.range(1))
    with database.transaction() as concurrent_txn:
        concurrent_txn.replace("a", spark.range(2))
    with pytest.raises(ConcurrentModificationError):
        stale_txn.commit()
    assert database.snapshot()["a"].count() == 2


def test_append_matches_columns_by_position_and_casts_to_table_schema(spark, database):
    with database.transaction() as txn:
        txn.create(POSTCODES, STATES)
        txn.append("gebiet", spark.sql("SELECT 7 AS anything"))
    assert database.snapshot()["gebiet"].dtypes == [("plz", "bigint")]
    assert collect_sorted(database.snapshot()["gebiet"]) == [(7,)]
    assert collect_sorted(database.snapshot()["land"]) == []


def test_upsert_replaces_all_rows_for_key_across_compactions(
    spark, database, monkeypatch
):
    monkeypatch.setattr(database_module, "MAX_UPSERT_FOLDERS", 2)
    for rows in (
        "(1, 'a'), (1, 'b'), (2, 'c')",
        "(3, 'd')",
        "(1, 'e')",
        "(3, 'f'), (3, 'g')",
    ):
        with database.transaction() as txn:
            txn.upsert("latest", spark.sql(f"VALUES {rows} AS t(key, value)"), ["key"])
    assert collect_sorted(database.snapshot()["latest"]) == [
        (1, "e"),
        (2, "c"),
        (3, "f"),
        (3, "g"),
    ]
    assert len(database.snapshot().files["latest"].folders) <= 2
    with pytest.raises(ValueError, match="not by appending"):
        database.begin().append("latest", spark.sql("SELECT 1, 'h'"))


def test_small_upserts_do_not_rewrite_large_folder(spark, database, monkeypatch):
    monkeypatch.setattr(database_module, "MAX_UPSERT_FOLDERS", 3)
    with database.transaction() as txn:
        txn.upsert("a", spark.range(50_000).withColumn("step", lit(-1)), ["id"])
        (large_folder,) = txn.files["a"].folders
        for step in range(8):
            txn.upsert(
                "a", spark.sql(f"SELECT {step % 2}L AS id, {step} AS step"), ["id"]
            )
    assert (
        txn.files["a"].folders[0] == large_folder and len(txn.files["a"].folders) <= 3
    )
    assert collect_sorted(txn["a"].filter("id < 3")) == [(0, 6), (1, 7), (2, -1)]


def test_free_replaced_deletes_only_stale_folders_from_current_run(
    spark, database, monkeypatch
):
    def overwrite_table(num_rows):
        with database.transaction() as txn:
            txn.replace("a", spark.range(num_rows))
        return txn.files["a"].folders[0]

    previous_run_folder = overwrite_table(1)
    monkeypatch.setattr(files, "_made_here", set())
    replaced_folder = overwrite_table(2)
    _ = overwrite_table(3)
    open_txn = database.begin()
    open_txn.replace("a", spark.range(4))
    table_dir = Path(previous_run_folder.removeprefix("file:")).parent
    (table_dir / "notes").mkdir()

    paths_before = set(table_dir.iterdir())
    assert database.free_replaced() == database.free_replaced() == [previous_run_folder]
    assert [
        f"file:{deleted}" for deleted in paths_before - set(table_dir.iterdir())
    ] == [replaced_folder]
    assert (database.snapshot()["a"].count(), open_txn["a"].count()) == (3, 4)


def test_copied_database_reads_from_new_location(spark, database, tmp_path):
    with database.transaction() as txn:
        txn.replace("a", spark.range(3))
    shutil.copytree(tmp_path / "data base", tmp_path / "backup")
    df = open_tables(spark, tmp_path / "backup")["a"]
    assert df.count() == 3 and all("/backup/" in file for file in df.inputFiles())


def test_writing_to_shallow_clone_does_not_modify_source(spark, tmp_path):
    source = open_tables(spark, write_tables(tmp_path, land=[("SH", "North")]))
    paths_before = sorted(tmp_path.rglob("*"))
    with create_shallow_clone(source).transaction() as txn:
        txn.append("land", spark.sql("SELECT 'BE', 'Capital'"))
    assert collect_sorted(txn["land"]) == [("BE", "Capital"), ("SH", "North")]
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_unknown_table_error_includes_table_name(database):
    with pytest.raises(KeyError, match="No table meldung"):
        database.snapshot()["meldung"]


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )

    yarn_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=yarn_context), "rows")


def test_clear_scratch_preserves_unrelated_directories(spark):
    scratch_dir = Path(
        materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
    ).parent
    unrelated_dir = scratch_dir.with_name("someone-elses")
    unrelated_dir.mkdir()
    clear_scratch(spark)
    assert unrelated_dir.exists() and not scratch_dir.exists()
