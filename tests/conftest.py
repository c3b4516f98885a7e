import os
import tempfile

import pytest

from vitrina.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("vitrina-tests", master="local[4]",
                      conf={"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"})
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="vitrina-test-checkpoints-")
        s.conf.set("spark.checkpoint.dir", folder)
        s.sparkContext.setCheckpointDir(folder)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck_over(folder: str):
    """A DuckDB connection with every table of ``folder`` registered as a view under its own name."""
    import duckdb
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_over(data_dir())


@pytest.fixture(scope="session")
def duck_odd():
    return duck_over(data_dir("odd"))
