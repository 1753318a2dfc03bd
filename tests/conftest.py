import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tidepool.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidepool-tests-")
    session = build_session(
        "local[4]",
        "tidepool-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def rows_of(folder, name="archive_lines"):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
