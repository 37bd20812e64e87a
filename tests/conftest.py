import os
import tempfile

import pytest

from agora.session import local_session


@pytest.fixture(scope="session")
def spark():
    # A fresh local folder stands in for the cluster's shared checkpoint folder.
    folder = tempfile.mkdtemp(prefix="agora-tests-")
    session = local_session(cores=8, shuffle_partitions=8, extra={"spark.checkpoint.dir": folder})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")
