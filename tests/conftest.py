import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from moodmill.session import build_session
from moodmill.sources.tables import Tables
from moodmill.stores.workspace import Workspace
from tests import odd_tables
from tests.brute_force.data import ReferenceTables

SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}
# The tests run thousands of tiny jobs, so per-job overhead dominates the runtime.
LOW_OVERHEAD_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=1g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("tests", SPARK_CONF | LOW_OVERHEAD_CONF | checkpoint_conf)
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd tables")
    odd_tables.write(folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd(odd_folder):
    return ReferenceTables(odd_folder)


@pytest.fixture(scope="session")
def tables(spark, odd_folder):
    return Tables(spark, odd_folder)


@pytest.fixture(scope="session")
def scorer(tables):
    return tables.scorer()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="module")
def in_background(request):
    """Yield a function that submits ``compute(name)`` for each selected test in the module.

    The calls run in a thread pool because they spend most of their time waiting.
    """
    with ThreadPoolExecutor(4) as pool:

        def submit_all(compute):
            items = (
                item for item in request.session.items if item.module is request.module
            )
            names = (
                item.callspec.params.get("name")
                for item in items
                if hasattr(item, "callspec")
            )
            return {
                name: pool.submit(compute, name)
                for name in dict.fromkeys(names)
                if name
            }

        yield submit_all
        pool.shutdown(cancel_futures=True)
