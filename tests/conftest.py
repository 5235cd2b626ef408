from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tableferry import Connection, local_session, open_store
from tableferry.connections import embedded_database
from tableferry.frames import from_tuples
from tableferry.stores import Catalog, Database, JdbcDatabase, Store
from tests.odd_tables import write_edge_case_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone. This one has a DST transition in the test data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    work_dir = str(tmp_path_factory.mktemp("spark"))
    # Start outside the repository so tasks cannot import the library, as on a cluster without it.
    with chdir(work_dir):
        session = local_session(work_dir, task_attempts=2, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory, sample_tables: str) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd_tables"))
    write_edge_case_tables(data_dir, like=sample_tables)
    return data_dir


@pytest.fixture(params=["sample_tables", "odd_tables"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a schema and tuples."""
    return lambda schema, *rows: from_tuples(spark, rows, schema)


@pytest.fixture
def catalog(spark: SparkSession) -> Catalog:
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return Catalog(spark, Connection.of({"type": "hive", "database": name}))


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return JdbcDatabase(spark, embedded_database(f"memory:test_{uuid.uuid4().hex}"))


@pytest.fixture
def sqlite(spark: SparkSession, tmp_path: Path) -> Database:
    settings = {
        "type": "sqlite",
        "database": str(tmp_path / "test.db"),
        "max_connections": 2,
    }
    return open_store(spark, settings)


@pytest.fixture(params=["database", "sqlite"])
def either_database(request: pytest.FixtureRequest) -> Database:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["catalog", "database", "sqlite"])
def store(request: pytest.FixtureRequest) -> Store:
    return request.getfixturevalue(request.param)
