"""Helpers for processing micro-batches and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docshelf.functions.scalars import epoch_seconds
from docshelf.session import cached
from docshelf.sources.folder import Folder
from docshelf.sources.json_files import BATCH_BYTES
from docshelf.sources.table import Table

# Spark sets this on the micro-batch thread. The ID is stable across restarts from one checkpoint.
QUERY_ID_PROPERTY = "sql.streaming.queryId"

Job = Callable[[DataFrame], DataStreamWriter]


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Call ``handler`` with each cached micro-batch and a tag that is stable across replays."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
        with cached(batch):
            handler(batch, f"{query_id}/{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def filter_new_keys(table: Table, df: DataFrame, seq_col: str) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in the table.

    The key must start with ``seq_col``, an increasing sequence number. Only files that overlap
    the range of ``seq_col`` in ``df`` are read.
    """
    lower, upper = df.agg(F.min(seq_col), F.max(seq_col)).first()
    return df.join(
        table.read().where(F.col(seq_col).between(lower, upper)), table.key, "left_anti"
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(
    df: DataFrame, arrival_col: str, job: Job, path: str, periods: int = 3
) -> None:
    """Backfill a streaming job from a stored log, simulating one run per period.

    The log is split into ``periods`` intervals by its ``arrival_col`` timestamp. Each is moved in
    turn to an input directory under ``path``, which must be new, and the job restarts from its
    checkpoint to process it.
    """
    spark = df.sparkSession
    arrival = epoch_seconds(arrival_col).cast("double")
    bounds = df.agg(
        F.struct(F.min(arrival).alias("start"), F.max(arrival).alias("end"))
    ).scalar()
    period = F.width_bucket(arrival, bounds["start"], bounds["end"] + 1, periods)
    df.withColumn("period", period).write.partitionBy("period").parquet(
        f"{path}/waiting"
    )
    folder = Folder(spark, path)
    folder.make("inbox")
    for period_no in range(1, periods + 1):
        if folder.exists(f"waiting/period={period_no}"):
            folder.move(f"waiting/period={period_no}", f"inbox/{period_no}")
            reader = spark.readStream.schema(df.schema)
            reader = reader.options(
                recursiveFileLookup=True, maxBytesPerTrigger=BATCH_BYTES
            )
            run_available_now(
                job(reader.parquet(f"{path}/inbox")), f"{path}/checkpoint"
            )
