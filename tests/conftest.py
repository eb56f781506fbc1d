import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from eventlens.operators.ordered import MIN_SLICE_ROWS_KEY
from eventlens.session import build_session
from tests import awkward
from tests.support import write_tables

_OUTCOME = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all selected cases of a ``concurrent`` test in parallel, since tiny Spark jobs are mostly idle.

    The cases share the first one's fixtures, except that each gets its own Spark session.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        shared_args = {
            name: pyfuncitem.funcargs[name]
            for name in signature(pyfuncitem.function).parameters
        }
        with ThreadPoolExecutor(6) as pool:
            for item in pyfuncitem.session.items:
                if item.function is pyfuncitem.function:
                    kwargs = (
                        shared_args
                        | item.callspec.params
                        | {"spark": shared_args["spark"].newSession()}
                    )
                    item.stash[_OUTCOME] = pool.submit(item.function, **kwargs)
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Results must not depend on the session time zone, so the tests run in an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def sliced(spark):
    """Force hot-key splitting for any key with more than one task's share of the rows, even on tiny inputs."""
    spark.conf.set(MIN_SLICE_ROWS_KEY, "1")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_KEY)


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return awkward.make_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, awkward_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
