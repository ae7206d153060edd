import tempfile

import pytest

from estateprep.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "estateprep-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="estateprep-tests-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="estateprep-test-")
