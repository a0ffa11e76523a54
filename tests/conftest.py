import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="scorebook-test-ckpt-")
    s = (SparkSession.builder.master("local[4]")
         .appName("scorebook-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(params=["sf0.01", "odd"])
def sf_dir(request) -> str:
    return str(data_root() / request.param)
