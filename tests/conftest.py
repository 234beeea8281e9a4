import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    work = tempfile.mkdtemp(prefix="termlens-test-")
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", work)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


def export_files(spark, rows):
    """An export_files table from (file_id, person_id, kind, content) tuples."""
    import datetime as dt

    from termlens.schemas import INPUTS

    full = [(f, p, k, f"person_id={p}/{k}/{f}", dt.datetime(2024, 10, 1), c)
            for f, p, k, c in rows]
    return spark.createDataFrame(full, INPUTS["export_files"])


def table(spark, name, rows):
    from termlens.schemas import INPUTS

    return spark.createDataFrame(rows, INPUTS[name])
