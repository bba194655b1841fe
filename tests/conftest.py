import os
import tempfile

import pytest

from chainlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="chainlens-tests-")
    s = build_session("local[4]", shuffle_partitions=8, app="chainlens-tests",
                      extra={"spark.checkpoint.dir": root, "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
