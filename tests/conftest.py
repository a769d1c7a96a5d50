import tempfile

import pytest
from pyspark.sql import SparkSession

from barsmith.session import apply_job_settings


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="barsmith-test-")
    session = (SparkSession.builder.master("local[8]").appName("barsmith-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    apply_job_settings(session)
    yield session
