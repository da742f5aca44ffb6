import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from seatledger.session import build_session
from seatledger.sources.outputs import Outputs
from tests import building, odd_tables, stopping
from tests.comparing import data_folder

OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, which are fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits():
    with stopping.patch_commits_for_failure_injection():
        yield


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, tmp_path / "outputs")


@pytest.fixture
def schools():
    return building.make_school_dim()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_values = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.fixture(scope="session")
def folders(odd_folder, empty_folder):
    return {"sample": data_folder("sf0.01"), "odd": odd_folder, "empty": empty_folder}


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all cases of a test marked `side_by_side` concurrently, using the first case's fixtures.

    A tiny query is dominated by single-threaded planning, so independent cases finish much sooner
    in parallel.
    """
    if pyfuncitem.get_closest_marker("side_by_side") is None:
        return None
    test_func = pyfuncitem.function
    if OUTCOME not in pyfuncitem.stash:
        shared_args = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(6) as pool:
            for case in pyfuncitem.session.items:
                if case.function is test_func:
                    case.stash[OUTCOME] = pool.submit(
                        test_func, **shared_args | case.callspec.params
                    )
    pyfuncitem.stash[OUTCOME].result()
    return True
