import os
import tempfile
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from quotelake.session import get_session
from quotelake.sources.exports import read_table
from quotelake.sources.store import Store
from tests import builders, markets
from tests.awkward_export import write_export

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}

_OUTCOME = pytest.StashKey[Future]()


def pytest_addoption(parser):
    parser.addoption(
        "--export",
        default="sf0.01",
        help="The folder in TEST_DATA_DIR that the whole-table tests read.",
    )
    parser.addoption(
        "--seed", type=int, default=0, help="The seed of the made-up awkward tables."
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a module's `new_store` tests concurrently, since each mostly waits on small Spark jobs.

    These tests must not share state or request any other fixture.
    """
    if "new_store" not in pyfuncitem.fixturenames:
        return None
    if _OUTCOME not in pyfuncitem.stash:
        with ThreadPoolExecutor(5) as pool:
            for item in pyfuncitem.session.items:
                if item.path == pyfuncitem.path and "new_store" in item.fixturenames:
                    parameters = (
                        item.callspec.params if hasattr(item, "callspec") else {}
                    )
                    new_store = pyfuncitem.funcargs["new_store"]
                    item.stash[_OUTCOME] = pool.submit(
                        item.obj, new_store, **parameters
                    )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def export(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--export", "sf0.01")
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def new_store(spark, tmp_path_factory):
    """Return a factory that creates an isolated store seeded with the given rows for each table."""
    root = tmp_path_factory.mktemp("stores")

    def create_store(**tables: list[dict]) -> Store:
        temp_dir = Path(tempfile.mkdtemp(dir=root))
        return Store.from_export(
            spark, write_export(temp_dir, tables), str(temp_dir / "store")
        )

    return create_store


@pytest.fixture(scope="session", params=["given", "made_up"])
def market(request, spark, export):
    """Return daily prices, either from the export or synthetic with edge-case histories."""
    if request.param == "given":
        return read_table(spark, export, "fact_daily_prices")
    return builders.prices(
        *markets.random_market(24, 380), *markets.EDGE_CASE_HISTORIES
    )
