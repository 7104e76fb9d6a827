"""Session configuration, the shared work folder, and concurrent execution of Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 4

DEFAULT_SETTINGS = {
    # Keep the last value of a duplicate JSON key; without this the document fails to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hot keys compress well, so a skewed partition can stay under the default of 5x the median.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Keep small shuffles parallel: file opens and vector scoring dominate the cost, not data size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Uploads are many small files. By default Spark would assign only 32 of them to each task.
    "spark.sql.files.openCostInBytes": "512k",
    # Small Arrow batches let the JVM and Python work concurrently and limit off-heap memory use.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Concurrent writers avoid a sort and spill when a task writes to a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a session without overriding existing settings."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured path of the folder shared by all executors.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not on_one_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docshelf-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/docshelf/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputation after executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    # Wrap each action separately so each thread gets its own copy of the caller's local properties.
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(action) for action in wrapped_actions]
    return [future.result() for future in futures]
