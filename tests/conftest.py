import os
from pathlib import Path

import pytest

from cytocohort.runtime.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs many short jobs, which are faster without the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def trial_dir() -> str:
    """Return a realistic data folder with about 3,000 stored samples."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a small edge-case data folder: ties, orphan rows, invalid values and unusual text."""
    return datasets.write_folder(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data folder whose tables are all empty."""
    return datasets.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["trial", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the three data folders."""
    return request.getfixturevalue(f"{request.param}_dir")
