import os
import tempfile

import pytest

from marketbars.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("marketbars-tests", master="local[4]", shuffle_partitions=4)
    # tests run locally, so an unset checkpoint folder gets a fresh temporary one
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketbars-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture
def scratch(spark):
    from marketbars.session import scratch_path
    return scratch_path(spark, "test")
