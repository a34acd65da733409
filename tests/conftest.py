import os
import tempfile

import pytest

from chanscope.session import builder


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chanscope-tests-")
    session = (
        builder(master="local[4]", app_name="chanscope-tests", shuffle_partitions=4)
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
