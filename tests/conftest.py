import os
from pathlib import Path

import pytest

from cuadre.session import build_session, configure_session
from cuadre.sources.export import Export
from cuadre.sources.warehouse import Warehouse
from tests.exports import write_edge_case_export, write_export

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Thousands of small query plans overflow the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.debug.maxToStringFields": "200",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def unhelpful_spark(spark):
    """Return a session with a non-UTC time zone, and with automatic broadcast joins and ANSI mode disabled."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Santo_Domingo")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"), seed=1, size=120)


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Provide a factory that writes an export and returns its responses and a new warehouse seeded from it."""

    def create_warehouse(responses=(), **tables):
        export = Export(spark, write_export(tmp_path / "export", responses, **tables))
        return export.responses, Warehouse.open(
            spark, str(tmp_path / "warehouse"), export
        )

    return create_warehouse
