from __future__ import annotations

import os
from pathlib import Path

import pytest

from holdfast.session import build_session
from holdfast.sources.tables import read_contract
from holdfast.sources.warehouse import Warehouse
from tests.awkward_data import make_edge_case_rows
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def contract(spark, samples):
    return read_contract(spark, str(samples / "sf0.001"))


@pytest.fixture(scope="session")
def awkward(spark, samples, tmp_path_factory) -> str:
    """Create an input directory of edge-case rows, with each table split across three files."""
    tables = InputTables(
        tmp_path_factory.mktemp("awkward") / "data", samples / "sf0.001"
    )
    for name, rows in make_edge_case_rows().items():
        for part in range(3):
            tables.add(name, rows[part::3])
    return tables.path


@pytest.fixture
def tables(spark, samples, tmp_path) -> InputTables:
    """Create an input directory with the contract, model and search space, for the test to populate."""
    return InputTables(tmp_path / "data", samples / "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
