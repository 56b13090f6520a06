from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import DataFrame, SparkSession

from linetally import build_session
from linetally.sources import schemas
from tests.awkward_data import make_edge_case_tables
from tests.support import get_dataset_path, write_tables

# Force small tables through the same execution paths as large ones: many tasks and no automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "8k",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        local_cores=8,
        settings={
            # Allow one retry per task, since a cluster also retries failed tasks.
            "spark.master": "local[8,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny plans, for which the C2 JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            # Without checksum files, Hadoop starts half as many processes to set permissions.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one far from UTC that observes DST.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> Iterator[SparkSession]:
    session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        session.conf.set(key, value)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("linetally.operators.skew.PROBE_FRACTION", 0.5)
        yield session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def lone_client(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        schemas.CLIENTS: [(5, None, None, None, None, None)],
        schemas.OFFERS: [(1, None, None), (2, None, None)],
        schemas.CURRENT_INVOICES: [(5, 1, None, None)],
        schemas.USAGE: [(5, 7, 0, -1, None, "2024-08-01")],
    }
    return write_tables(tmp_path_factory.mktemp("lone"), tables)


@pytest.fixture(scope="session")
def all_tables(awkward: str, lone_client: str, empty: str) -> dict[str, str]:
    """Return the input directories that every query must handle, keyed by dataset name."""
    return {
        "given": get_dataset_path("sf0.01"),
        "awkward": awkward,
        "lone_client": lone_client,
        "empty": empty,
    }


@pytest.fixture(params=["given", "awkward", "lone_client", "empty"])
def any_tables(request: pytest.FixtureRequest, all_tables: dict[str, str]) -> str:
    return all_tables[request.param]


@pytest.fixture(scope="session")
def result_of(
    spark: SparkSession, all_tables: dict[str, str]
) -> Iterator[Callable[[Callable, str], DataFrame]]:
    """Yield a lookup for a runner's result on one of ``all_tables``. All datasets run concurrently to save time."""

    @cache
    def submit_all(runner: Callable) -> dict[str, Future]:
        return {
            data_dir: pool.submit(runner, spark, data_dir)
            for data_dir in all_tables.values()
        }

    with ThreadPoolExecutor(len(all_tables)) as pool:
        yield lambda runner, data_dir: submit_all(runner)[data_dir].result()
