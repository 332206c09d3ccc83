import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from milewatt.session import build_session
from milewatt.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Tests run many short queries, which finish too quickly to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """The location of the mid-sized sample tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """The location of the edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """The location of the empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path) -> str:
    """An output folder that does not exist yet."""
    return str(tmp_path / "target")


@pytest.fixture
def stopped(monkeypatch):
    """A context manager that injects a failure at the first ``Store.publish``, just before or after the commit."""

    @contextmanager
    def inject_failure(after_publishing: bool = False):
        original_publish = Store.publish

        def failing_publish(store: Store) -> None:
            if after_publishing:
                original_publish(store)
            raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Store, "publish", failing_publish)
            yield

    return inject_failure
