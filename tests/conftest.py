import os
import tempfile

import pytest

from distriflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="distriflow-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": checkpoints, "spark.sql.shuffle.partitions": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
