"""The Spark session, the data sets, and the results of jobs on them."""

import inspect
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest

from codelattice.sources.filesystem import Folder
from tests.support.awkward_tables import awkward_tables
from tests.support.executions import Executions
from tests.support.tables import (
    collect,
    get_sample_data_dir,
    start_test_session,
    write_tables,
)

DATASET_BUILDERS = {"awkward": awkward_tables, "empty": dict}
CONCURRENT_JOBS = 5


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01,awkward,empty",
        help="the data sets to run every job on: built ones, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_set", metafunc.config.getoption("--data-sets").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_test_session(Executions.settings(tmp_path_factory.mktemp("events")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def executions(spark):
    return Executions(spark)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def locate(tmp_path_factory) -> Callable[[str], str]:
    built = {
        name: write_tables(tmp_path_factory.mktemp(name), **build())
        for name, build in DATASET_BUILDERS.items()
    }
    return lambda name: built.get(name) or get_sample_data_dir(name)


@dataclass(frozen=True)
class Result:
    """What a job returned, under which tag it ran, what it read and where it wrote."""

    rows: list[dict]
    tag: str
    data_dir: str
    output: Path


@pytest.fixture(scope="session")
def results(request, spark, executions, locate, tmp_path_factory):
    """Runs each job once per data set, several at a time, since small jobs mostly wait."""

    def run(job, data_dir, output):
        writes = "output_dir" in inspect.signature(job).parameters
        with executions.tagged() as tag:
            rows = job(
                spark, data_dir, **({"output_dir": str(output)} if writes else {})
            )
            return Result(collect(rows), tag, data_dir, output)

    wanted = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["data_set"])
        for item in request.session.items
        if "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {
        (job, name): pool.submit(
            run, job, locate(name), tmp_path_factory.mktemp(job.__name__)
        )
        for job, name in wanted
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, job, data_set) -> Result:
    return results[job, data_set].result()
