import os
import tempfile

import pytest

from arbory.session import builder


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="arbory-test-ckpt-")
    s = (builder("local[8]", "arbory-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="arbory-test-")
