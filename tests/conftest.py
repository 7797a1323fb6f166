import os
import tempfile

import pytest

from breachlens.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="breachlens-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")
