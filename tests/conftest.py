import glob
import os
import tempfile

import duckdb
import pytest

from churnlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    # A folder of their own: tests train small models, which jobs must not take for the current one.
    return local_session(8, app="churnlens-tests", shuffle_partitions=8,
                         extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="churnlens-tests-")})


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


def duck_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(got, want):
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=repr)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                assert abs(p - q) <= 1e-6 * max(1.0, abs(p), abs(q)), (x, y)
            else:
                assert p == q, (x, y)
