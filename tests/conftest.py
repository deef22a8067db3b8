from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.compare import assert_matches_sql
from tidemark import scratch
from tidemark.queries.catalog import QUERIES
from tidemark.session import build_session, with_settings
from tidemark.sources.lake import Lake


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Shared session that deliberately uses a non-UTC time zone to catch results that depend on it."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    scratch.get_checkpoint_dir(session)
    return session


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """Session that simulates large inputs: no partition coalescing, no auto-broadcast joins and small Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    return with_settings(spark, settings)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return made_up.write_inputs(
        tmp_path_factory.mktemp("messy"), **made_up.generate_dirty_market_data()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return made_up.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def own_scratch(scattered, tmp_path) -> SparkSession:
    """Session that uses the test's ``tmp_path`` as its checkpoint directory."""
    session = with_settings(
        scattered, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session", autouse=True)
def sql_comparisons(
    request, spark, messy_folder, empty_folder
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures that compare each selected query with its reference SQL.

    A query on small inputs leaves most cores idle, so these run in the background from the start of the session.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.get_closest_marker("sql_comparison")
    ]
    input_dirs = {"messy": messy_folder, "empty": empty_folder}
    if cases:
        input_dirs["sample"] = request.getfixturevalue("sample_folder")

    def run_comparison(name: str, inputs: str) -> None:
        input_dir = input_dirs[inputs]
        assert_matches_sql(
            QUERIES[name](spark, input_dir),
            name,
            input_dir,
            may_be_empty=inputs == "empty",
        )

    pool = ThreadPoolExecutor(3)
    yield {
        (case["name"], case["inputs"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items) -> None:
    """Run SQL comparison tests last so that waiting on their futures does not block other tests."""
    items.sort(key=lambda item: item.get_closest_marker("sql_comparison") is not None)
