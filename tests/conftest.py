import os
from pathlib import Path

import pytest

from moderato.operators.routing import Routing
from moderato.session import build_session
from tests.support import table


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "moderato-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Share one class loader so that sessions and streams reuse each other's generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # An unusual UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def routing(spark) -> Routing:
    routes = [
        {"source_name": "s3-csv", "topic": "s3-source", "partition_no": 0},
        {"source_name": "second-csv", "topic": "s3-source", "partition_no": 0},
        {"source_name": "forum", "topic": "internet-sources", "partition_no": 1},
        {"source_name": "archive", "topic": "retired", "partition_no": 3},
        {"source_name": "desk", "topic": "manual-review"},
        {"source_name": "form"},
    ]
    topics = [
        {"topic": name} for name in ("s3-source", "internet-sources", "manual-review")
    ]
    return Routing(
        table(spark, "source_routes", routes), table(spark, "broker_topics", topics)
    )
