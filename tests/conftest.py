from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from caseledger.session import run_concurrently, start_session
from tests import made_up
from tests.support import assert_matches_sql, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def undated(tmp_path_factory) -> str:
    """Dataset with dimensions and counts, but only null report dates and no source feeds."""
    tables = made_up.make_edge_case_tables()
    tables["meldung"] = [
        (ref, krs, bev, None) for ref, krs, bev, _ in tables["meldung"]
    ]
    for feed_name in (
        "case_feed",
        "postcode_file",
        "population_wide",
        "hospital_lines",
    ):
        del tables[feed_name]
    return write_tables(tmp_path_factory.mktemp("undated"), **tables)


@pytest.fixture(params=["sample", "awkward", "undated"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def compare(spark, sample, awkward, undated):
    """Compare a query with its reference SQL on all three datasets, concurrently to save time."""

    def compare_on_folder(query, sql, ordered, folder):
        assert_matches_sql(query(spark, folder), sql, folder, ordered)

    def compare_on_all_folders(query, sql, ordered=False):
        folders = sample, awkward, undated
        run_concurrently(
            spark,
            [partial(compare_on_folder, query, sql, ordered, path) for path in folders],
        )

    return compare_on_all_folders


@pytest.fixture
def spread_out(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)
