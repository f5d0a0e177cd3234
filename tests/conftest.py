import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("tienda", "articulo", "venta", "detalle_venta", "ext_venta", "corr_venta")


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("retail_lake_tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data set")
    return path


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(raw_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(cell(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows):
    assert norm(df.collect()) == norm(expected_rows)
