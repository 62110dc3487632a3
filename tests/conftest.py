import datetime as dt
import os
import tempfile

import pytest

from keyspan.session import build_local_session
from keyspan.sources.logs import LOG_SCHEMA


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_local_session("keyspan-tests", cores="*", shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyspan-tests-"))
    yield s
    s.stop()


T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def make_log(spark, rows):
    """A log DataFrame from ``(seq, key, value)`` or ``(seq, key, value, log_time)`` tuples."""
    full = [r if len(r) == 4 else (r[0], r[1], r[2], T0 + dt.timedelta(seconds=r[0])) for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


@pytest.fixture
def log(spark):
    return lambda rows: make_log(spark, rows)
