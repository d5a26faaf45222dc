"""Spark session configuration, the shared working directory, and concurrent execution of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

# Shuffled rows take several times their Parquet size. Above the maximum, the overhead of tracking more
# partitions outweighs the cost of spilling sorts to disk.
INPUT_BYTES_PER_PARTITION = 64 * 2**20
MAX_SHUFFLE_PARTITIONS = 100_000

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Records the last automatically set partition count, to distinguish it from a user-configured value.
AUTO_PARTITIONS_SETTING = "spark.tillhouse.initialPartitionNum"

# An order line takes about 10 bytes in Parquet and 20 in a shuffle, but several hundred in a task's sorts and
# hash tables. Spark's default 64 MB partition would hold millions of lines; these sizes give about 400,000.
SALES_BYTES_PER_PARTITION = 4 * 2**20
SALES_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

JOB_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep a few thousand sketches or sets in a hash table before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let iterative jobs reuse generated code across iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_job_settings(builder.getOrCreate())


def apply_job_settings(spark: SparkSession, input_bytes: int = 0) -> SparkSession:
    """Apply ``JOB_SETTINGS`` to a running session without overriding user-configured values.

    If ``input_bytes`` of Parquet needs more shuffle partitions than the session has, raise the initial
    partition count to match. Adaptive query execution coalesces the partitions of smaller shuffles.
    """
    _apply_default_settings(
        spark, JOB_SETTINGS, input_bytes // INPUT_BYTES_PER_PARTITION
    )
    return spark


def apply_sales_settings(spark: SparkSession, input_bytes: int) -> None:
    """Like ``apply_job_settings``, but tuned for order lines or sales so task count, not size, grows with input."""
    _apply_default_settings(
        spark, JOB_SETTINGS | SALES_SETTINGS, input_bytes // SALES_BYTES_PER_PARTITION
    )


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str], num_partitions: int
) -> None:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    current_partitions = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
    is_user_set = current_partitions not in (
        None,
        spark.conf.get(AUTO_PARTITIONS_SETTING, None),
    )
    num_partitions = min(MAX_SHUFFLE_PARTITIONS, num_partitions)
    if not is_user_set and num_partitions > int(
        current_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        for name in (INITIAL_PARTITIONS_SETTING, AUTO_PARTITIONS_SETTING):
            spark.conf.set(name, str(num_partitions))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster must name one, because
    files on one machine's disk are lost with that machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that small tables do not leave the cluster idle.

    Results preserve the order of ``items``. If a call fails, running calls finish, pending calls are
    cancelled, and the exception is re-raised.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
