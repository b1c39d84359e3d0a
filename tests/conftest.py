import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from safetylake.model.registry import ModelRegistry
from safetylake.operators.frames import create_local_df
from safetylake.plans.training import train_model_version
from safetylake.session import build_session, create_scratch_folder
from safetylake.sources.tables import read_table
from safetylake.storage import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with DST, to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/London",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "a folder"))


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory that takes a DDL schema and row tuples, or scalars for a single column."""

    def build_df(schema: str, values: list) -> DataFrame:
        column_names = StructType.fromDDL(schema).names
        rows = (value if isinstance(value, tuple) else (value,) for value in values)
        return create_local_df(
            spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
        )

    return build_df


@pytest.fixture(scope="session")
def labelled(spark: SparkSession, medium_data: str) -> DataFrame:
    return read_table(spark, medium_data, "collision_features")


@pytest.fixture(scope="session")
def trained_registry(spark: SparkSession, labelled: DataFrame) -> Folder:
    """Return a registry folder with one champion model. Tests that modify it must use a copy."""
    folder = create_scratch_folder(spark, "registry")
    train_model_version(labelled, ModelRegistry(folder))
    return folder
