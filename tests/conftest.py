from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from loanlens.runtime import get_session
from tests.odd_tables import write_edge_case_tables
from tests.support import NO_COALESCE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session with a large UTC offset, since results must be time zone independent."""
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("loanlens-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    with configured(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Provide a data directory containing the edge-case tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
