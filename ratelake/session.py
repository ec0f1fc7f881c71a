"""Spark session helpers. The library works with any session but is tuned for the settings defined here."""

import os
import sys
import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load compiles more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a process for every local file and directory that it creates.
VFORK_JAVA_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)

# Data is small in local mode, so these settings aim to use all cores and minimize per-job overhead.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:+IgnoreUnrecognizedVMOptions "
        f"-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m {VFORK_JAVA_OPTION}"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit is used.

    A local session without `spark.checkpoint.dir` gets a temporary checkpoint directory.
    """
    builder = SparkSession.builder.appName("ratelake").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local_master(master) else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if is_local(spark) and not get_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratelake-"))
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with config overrides that don't affect the application's other jobs."""
    new_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if value != new_session.conf.get(name, None):
            new_session.conf.set(name, value)
    return new_session


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, if one is configured."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return _is_local_master(spark.sparkContext.master)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if it is unset in a local session."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if there are fewer input files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Count in the JVM, since `DataFrame.inputFiles` would transfer every file name to Python.
    return df.repartition(num_cores) if len(df._jdf.inputFiles()) < num_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module doesn't have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_local_master(master: str) -> bool:
    return master == "local" or master.startswith("local[")
