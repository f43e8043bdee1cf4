import os
import time
import tempfile

import pytest
from pyspark.sql import SparkSession

# Python-side datetimes are naive local times; make local mean UTC, as in the data.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["click_topic", "txn_topic", "pay_topic", "account_txns", "spend_history", "pay_index_docs"]


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("tidewater-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


def duck_views(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_views(sf001)


def odd_dir():
    """The small copy of the tables with nulls, repeated rows and keys, when present."""
    path = data_dir("odd")
    return path if os.path.isdir(path) else None
