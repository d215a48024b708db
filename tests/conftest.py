import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("deedline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    shared = session.conf.get("spark.checkpoint.dir", None)
    if not shared:
        shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", shared)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(shared)
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
