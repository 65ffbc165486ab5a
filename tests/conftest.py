import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ.get("TEST_DATA_DIR")
TABLES = ("title_basics", "title_compact", "title_actors", "title_crew")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="marquee-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    """A folder of the shared test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def tiny():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return data_folder("odd")
