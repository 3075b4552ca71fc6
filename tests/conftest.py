import os
import tempfile

import pytest

from facturo.session import build_session


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "facturo-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="facturo-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid():
    return data_root("sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="facturo-test-")
