"""Shared fixtures for Spark sessions, data directories and warehouses."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from edumart.session import build_session
from edumart.sources.parquet import ParquetFolder
from edumart.storage.warehouse import Layer, Warehouse
from tests.samples import SMALL_TABLES, generate_edge_case_tables, write_tables
from tests.support import get_sample_data_dir

CONCURRENT_CASES = 7


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    # Disable the optimizing JIT compiler: short queries finish before it pays off.
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    spark_conf = {
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.driver.extraJavaOptions": f"{jit_options} -Duser.timezone=UTC -Dderby.system.home={spark_dir}",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("edumart tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def adverse_spark(spark):
    """Return a session with auto-broadcast off (as with large dimensions), ANSI mode off and a DST time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample_data():
    return get_sample_data_dir()


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), SMALL_TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small(spark, small_dir):
    return ParquetFolder(spark, small_dir)


@pytest.fixture
def awkward(spark, awkward_dir):
    return ParquetFolder(spark, awkward_dir)


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def case_outcomes():
    return {}


@pytest.fixture
def side_by_side(request, case_outcomes):
    """Run a check concurrently for all selected cases of a parametrized test, since small jobs leave cores idle.

    The check receives each case's parameters as keyword arguments. Each case still passes or fails independently.
    """

    def run_concurrently(check):
        if request.node not in case_outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(CONCURRENT_CASES) as pool:
                case_outcomes.update(
                    {case: pool.submit(check, **case.callspec.params) for case in cases}
                )
        case_outcomes.pop(request.node).result()

    return run_concurrently
