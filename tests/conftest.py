import os
import tempfile

import pytest

from spendcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="spendcast-tests-")
    session = build_session(
        master="local[*]", app_name="spendcast-tests", shuffle_partitions=8, checkpoint_dir=scratch
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
