"""SparkSession setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings; any session with adaptive query execution enabled works.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    If ``local_cores`` is set, the session runs in local mode and is tuned for it. Otherwise the master
    and tuning are left to ``spark-submit``. ``settings`` take precedence in both cases.
    """
    config = dict(DEFAULTS)
    if local_cores:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
        config["spark.sql.files.openCostInBytes"] = "1m"
        config["spark.buffer.pageSize"] = "2m"
    config.update(settings or {})
    return SparkSession.builder.appName("linetally").config(map=config).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
