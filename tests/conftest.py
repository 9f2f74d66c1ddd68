import os

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "ledgerline-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    """The sf0.01 tables and the small tables with nulls, repeats and
    repeated keys."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def duck_sf(data_dir):
    from tests.oracle import duck
    return duck(data_dir)
