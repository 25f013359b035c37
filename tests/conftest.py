import os
import tempfile

import pytest

from freshet.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale of the collector tables, from TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="freshet-test-")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": state,
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "odd")
