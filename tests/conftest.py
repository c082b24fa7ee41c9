import contextlib

import pytest

from riskloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Start in another directory so that workers can't import this package, as on a bare cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def data_dir(tmp_path):
    """An empty folder for the input tables that a test builds."""
    folder = tmp_path / "data"
    folder.mkdir()
    return str(folder)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Set the broadcast row limit to zero to force the large-table code paths."""
    monkeypatch.setattr("riskloom.sources.workspace.SMALL_ROWS", 0)
