import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sunledger.runtime import materialize
from sunledger.session import build_session
from sunledger.sources.store import Store
from tests import odd_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tiny tables, optimising the generated code takes longer than running it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Without its native library, Hadoop spawns subprocesses for each local file it creates or renames.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the directory of the sample dataset (about 200 systems)."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize tests over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_jobs(request, spark):
    """Run the jobs for this module's selected tests concurrently, since a single job leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {}
        for params in (
            item.callspec.params
            for item in selected_tests
            if "result" in item.fixturenames
        ):
            key = params["job"], request.getfixturevalue(params["data_dir"])
            futures[key] = pool.submit(
                lambda job, input_dir: materialize(job(spark, input_dir), "result"),
                *key
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_jobs, job, data_dir):
    """Wait for the test's `job` to finish on `data_dir` and return its output."""
    return running_jobs[job, data_dir].result()
