import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tests.odd_tables import generate_edge_case_tables
from tests.support import make_arrow_table, write_export
from toxledger.session import get_session
from toxledger.streaming.job import read_parquet_stream


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample exports.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_export(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes an input file per non-empty table and restarts the job."""
    file_counter = count()

    def write_and_run(job, **tables: list[dict]) -> None:
        streams = []
        for name, records in tables.items():
            table = make_arrow_table(name, records)
            input_dir = tmp_path / name
            input_dir.mkdir(exist_ok=True)
            if records:
                pq.write_table(table, input_dir / f"{next(file_counter)}.parquet")
            streams.append(
                read_parquet_stream(
                    spark, str(input_dir), from_arrow_schema(table.schema)
                )
            )
        job.catch_up(*streams)

    return write_and_run
