import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from portfolake import session


@pytest.fixture(scope="session")
def spark():
    s = session.builder("local[4]", shuffle_partitions=8).getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="portfolake-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"
