import os
import tempfile

import pytest
from pyspark import cloudpickle

import civicpanel
from civicpanel.config import local_session

# executors receive the library's functions by value, whatever their working directory
cloudpickle.register_pickle_by_value(civicpanel)

RAW_TABLES = ["service_requests", "arrests", "api_records", "landing_files", "borough_codes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app_name="civicpanel-tests", extra={"spark.sql.shuffle.partitions": "8"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="civicpanel-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="civicpanel-case-")
