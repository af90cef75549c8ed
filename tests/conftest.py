import os
from pathlib import Path

import pytest

from cartwheel.session import CHECKPOINT_DIR_CONF, build_session, settings
from tests import odd_shop
from tests.support import CLUSTER_LIKE_CONF, write_tables

# Disable the optimizing JIT compiler to speed up short jobs, and suppress Derby's log.
_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -Dderby.stream.error.method=java.io.Writer.nullWriter"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_JAVA_OPTIONS} -XX:ReservedCodeCacheSize=512m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_shop.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
