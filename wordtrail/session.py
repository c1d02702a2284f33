"""Session defaults, scratch space in the shared checkpoint directory, and parallelism helpers."""

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MIN_PARTITION_BYTES = 200_000
MAX_PARTITION_BYTES = 32 * 2**20
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state never expires here, so store it on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "wordtrail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session tuned for these jobs. The cluster's own SQL settings take precedence.

    The jobs produce the same results in any other session.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where the setting is absent, a single-machine session gets a temporary folder. A cluster does
    not, because its executors could not read each other's files.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not re.fullmatch(
            r"local(\[.*\])?", context.master
        ):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="wordtrail-")
        )
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    return f"{_create_scratch_dir(spark.sparkContext, get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    The copy has no lineage, survives executor loss and has a measured size, which Spark uses
    to decide whether to broadcast it in a join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small scan or micro-batch across the cores before expensive per-row work.

    Skips the shuffle if the input is large enough for Spark to split by itself, or too small to
    benefit. Uses only the optimizer's size estimate, so no Spark job is triggered.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_partitions = min(parallelism, size_bytes // MIN_PARTITION_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * MAX_PARTITION_BYTES
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], at_once: int = 3
) -> list[T]:
    """Run independent Spark actions concurrently, and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@cache
def _create_scratch_dir(context: SparkContext, parent: str) -> str:
    """Create a scratch directory for this application that is deleted on JVM exit."""
    scratch_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    fs = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir
