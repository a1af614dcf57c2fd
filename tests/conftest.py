"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from claimwright.session import build_session
from claimwright.sources.lake import Lake
from tests.support.awkward import make_edge_case_tables
from tests.support.rows import write_dataset


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with a half-hour UTC offset and DST to expose time zone bugs."""
    settings = {
        "spark.master": "local[8]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("claimwright tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configured(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


class _LazyDatasetPaths(dict):
    """Resolves external dataset paths on access, skipping the test if TEST_DATA_DIR is unset."""

    def __missing__(self, size):
        name = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}[size]
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(f"Set TEST_DATA_DIR to the folder that holds {name}")
        return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return dataset directories by name: three scale factors, edge cases and empty tables."""
    return _LazyDatasetPaths(
        awkward=write_dataset(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        empty=write_dataset(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session")
def workers():
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def in_parallel(request, spark, workers):
    """Return a function that evaluates `func(session, **parameters)` for the current test case.

    Small jobs are dominated by single-threaded query planning, so the first case of a parametrized
    test submits all of its selected cases to the thread pool, each with its own SparkSession.
    """
    pool, futures = workers

    def get_result(func):
        if request.node not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case] = pool.submit(
                        func, spark.newSession(), **case.callspec.params
                    )
        return futures.pop(request.node).result()

    return get_result


@pytest.fixture
def result(in_parallel, folders):
    """Return a function that collects a query's result on the dataset named by `tables`."""
    return lambda query: in_parallel(
        lambda spark, tables: query(spark, folders[tables]).toArrow()
    )
