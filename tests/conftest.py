import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shopstrata.session import get_or_create_session
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse
from tests import worked_example
from tests.awkward_shop import generate_edge_case_tables
from tests.sql_comparison import EXPORT_CONFIGS, compare
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.driver.memory": "4g",
        # On tiny tables, per-session code compilation and JIT optimisation cost more time than they save.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = get_or_create_session("local[*]", spark_config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_export(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in generate_edge_case_tables(seed=1)},
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory) -> Export:
    return Export(
        spark, write_export(tmp_path_factory.mktemp("example"), worked_example.TABLES)
    )


@pytest.fixture(scope="session", autouse=True)
def comparisons(request):
    """Run the selected SQL comparisons in background threads, since a single one leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "sql_query" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for case in cases:
        query, export = case["sql_query"], case["export"]
        session = request.getfixturevalue("spark")
        export_dir = request.getfixturevalue(export)
        futures[query, export] = pool.submit(
            compare, session, query, export_dir, EXPORT_CONFIGS[export]
        )
    yield futures
    pool.shutdown(cancel_futures=True)
