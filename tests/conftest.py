import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from reelmart.session import build_session
from reelmart.sources.paths import StoragePath
from tests import exports

_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a large UTC offset to expose time zone bugs."""
    # The tests run many tiny jobs, too short to benefit from the JVM's optimizing compiler.
    os.environ.setdefault("JAVA_TOOL_OPTIONS", _FAST_JVM_OPTIONS)
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def spread_out(configure):
    """Disable partition coalescing and auto-broadcast joins so small inputs run like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def counting(spark):
    """Instrument a DataFrame with an accumulator that counts every row read, including rereads."""

    def with_read_counter(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return with_read_counter


def _generated_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest generated export."""
    return _generated_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample():
    """Return the path to an export with enough movies to evaluate estimates."""
    return _generated_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return exports.write(
        tmp_path_factory.mktemp("awkward"), **exports.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return exports.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stopping_after(monkeypatch):
    """Return a context manager that interrupts the writer after a given number of renames."""

    @contextmanager
    def interrupt_after(max_renames):
        remaining_renames = iter(range(max_renames))
        original_move = StoragePath.move_to

        def move_or_raise(source, target):
            if next(remaining_renames, None) is None:
                raise InterruptedError
            original_move(source, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoragePath, "move_to", move_or_raise)
            yield

    return interrupt_after
