import os
import sys
import tempfile

import pytest

_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, _ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
# Spark's Python workers import the library too, wherever the tests were started.
os.environ["PYTHONPATH"] = os.pathsep.join(x for x in (_ROOT, os.environ.get("PYTHONPATH")) if x)


def _session():
    from leadspark.session import OUTPUT_DIR_CONF, build_session

    session = build_session("local[4]", shuffle_partitions=8, app="leadspark-tests")
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadspark-test-checkpoint-"))
    session.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="leadspark-test-out-"))
    return session


@pytest.fixture(scope="session")
def spark():
    yield _session()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
