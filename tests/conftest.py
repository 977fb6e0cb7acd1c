"""Shared fixtures: the Spark session, sample exports and small synthetic exports."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse import ErpDataset, SemanticModel, TableStore, create_session
from tests.exports import ExportBuilder, make_edge_case_export, make_valid_export

# The tests run thousands of tiny stages, which are faster with the JVM's C1 compiler and transparent huge pages.
JVM_OPTIONS = [
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseTransparentHugePages",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path of the sample export with about ten thousand invoice lines."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path of a sample export large enough to evaluate estimates and models."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return make_edge_case_export(seed=2).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return ExportBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def flawless(tmp_path_factory) -> str:
    return make_valid_export().write(tmp_path_factory.mktemp("flawless"))


@pytest.fixture
def export() -> ExportBuilder:
    return ExportBuilder.with_masters()


@pytest.fixture
def erp_of(spark, tmp_path_factory) -> Callable[[ExportBuilder], ErpDataset]:
    return lambda export: ErpDataset.from_parquet(
        spark, export.write(tmp_path_factory.mktemp("export"))
    )


@pytest.fixture
def model_of(erp_of) -> Callable[[ExportBuilder], SemanticModel]:
    return lambda export: SemanticModel.live(erp_of(export))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
