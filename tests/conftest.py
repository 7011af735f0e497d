from contextlib import contextmanager
from pathlib import Path

import pytest

from crmweave.session import build_session
from crmweave.sources.storage import Folder
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import sample_folder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward-1",
        help="what to check results on: folders under TEST_DATA_DIR, or awkward-<seed> for generated odd rows",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "crmweave tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark):
    """Return a separate session with 16 shuffle partitions, no AQE coalescing and no automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data(request, tmp_path_factory) -> Path:
    """Return the directory of each test dataset selected with --tables."""
    dataset_type, _, seed = request.param.partition("-")
    if dataset_type == "awkward":
        return write_edge_case_tables(tmp_path_factory.mktemp(request.param), int(seed))
    return sample_folder(request.param)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Generate a small dataset of edge-case rows and return its directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=0)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def stop_before(monkeypatch):
    """Return a context manager that injects and expects a crash between writing and publishing a matching path."""
    original_publish = Folder.publish

    @contextmanager
    def crash_before_publish(path_suffix: str):
        def patched_publish(folder, name, write):
            def write_and_crash(path):
                write(path)
                raise SimulatedCrash(f"stopped before {path_suffix}")

            return original_publish(
                folder,
                name,
                write_and_crash if (folder / name).endswith(path_suffix) else write,
            )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before"
        ):
            patch.setattr(Folder, "publish", patched_publish)
            yield

    return crash_before_publish
