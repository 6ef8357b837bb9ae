"""Shared fixtures: one local Spark session and the folder of landed test tables.

The landed tables are found under the folder named by the TEST_DATA_DIR environment
variable (holding sf0.001, sf0.01 and sf0.1).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="emberline-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_rows(tables: str, sql: str):
    """Run reference SQL in DuckDB over the landed tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("incident_snapshot", "incident_changes", "run_results"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
