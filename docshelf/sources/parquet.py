"""Helpers for reading and writing plain Parquet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docshelf.schemas import TABLES
from docshelf.session import configure_session, work_folder

log = logging.getLogger(__name__)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema to avoid schema inference."""
    return (
        configure_session(spark)
        .read.schema(TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def save(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a folder that must not exist yet, and read them back."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize an intermediate result in the shared folder.

    Like a checkpoint it survives executor loss, and it also allows column pruning downstream.
    """
    return save(rows, work_folder(rows.sparkSession, "stage"), compression)


def save_and_count(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Like :func:`save`, but also return the row count observed during the write."""
    observation = Observation()
    saved_rows = save(rows.observe(observation, F.expr("count(*) AS rows")), path)
    return saved_rows, observation.get["rows"]


def report(rows: DataFrame, path: str, description: str) -> int:
    """Save rows for manual review, and log their count and location."""
    _, count = save_and_count(rows, path)
    log.info("%d %s, listed in %s", count, description, path)
    return count
