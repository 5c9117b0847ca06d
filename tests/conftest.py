import os
import tempfile

import pytest

from tillsight.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, app_name="tillsight-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillsight-test-")
