import os
import tempfile

import pytest

from shoplake.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplake-tests-")
    session = build_session("local[4]", "shoplake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    # Jobs write below spark.checkpoint.dir; tests use their own scratch
    # folder only when the session does not name one.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")
