import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from gaugeline.queries.rehearsal import embedded_database
from gaugeline.session import get_session
from gaugeline.storage.scratch import Scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_snapshot(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as folder:
        yield folder


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write during a test, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, *args, **kwargs):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
