"""Shared helpers for keying documents, staging results and joining them back to the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshelf.functions.scalars import quoted
from docshelf.session import configure_session
from docshelf.sources import parquet

# Broadcast document keys only if their actual row count is within this limit (64 MB).
MAX_BROADCAST_DOCUMENTS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build the ``document`` join key. Keys sort by id, with null ids last.

    The text hash distinguishes documents whose ids are null or duplicated.
    """
    fields = (
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("hash"),
    )
    return F.struct(*fields).alias("document")


def text_digest() -> Column:
    """Return the binary SHA-256 hash of the text, aliased as ``digest``."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder and let Spark clean up the shuffle files."""
    with _shuffle_cleanup_enabled(configure_session(rows.sparkSession)):
        return parquet.stage(rows)


def stage_with_node_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row and stage the result so the ids stay stable."""
    return stage(rows.withColumn("node", F.monotonically_increasing_id()))


def fetch_texts(docs: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Join ``text`` onto ``target_docs``, a staged table with one row per ``document``.

    If the table is small, its keys are broadcast to filter the scan and avoid shuffling other texts.
    """
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    if target_docs.count() <= MAX_BROADCAST_DOCUMENTS:
        texts = texts.join(
            F.broadcast(target_docs.select("document")), "document", "left_semi"
        )
    return texts.dropDuplicates(["document"]).join(target_docs, "document")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which must have at most one row per ``document``, onto ``docs``."""
    finding_cols = [name for name in findings.columns if name != "document"]
    key_col = unique_column_name(docs, "document")
    # Wrapping the key in a struct forces a shuffle on both sides, so Spark can split skewed keys.
    keyed_docs = docs.withColumn(key_col, F.struct(document_key())).drop(*finding_cols)
    keyed_findings = findings.select(F.struct("document").alias(key_col), *finding_cols)
    return keyed_docs.join(keyed_findings, key_col, "left").drop(key_col)


def select_documents(docs: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``document`` key in ``target_docs``.

    Among rows with the same id and text, keep the first by their other columns cast to a string.
    """
    key_col = unique_column_name(docs, "document")
    row_num_col = unique_column_name(docs, "place")
    sort_cols = [quoted(name) for name in docs.drop("text").columns]
    window_spec = Window.partitionBy(key_col).orderBy(
        F.struct(*sort_cols).cast("string")
    )
    ranked = docs.withColumn(key_col, document_key()).withColumn(
        row_num_col, F.row_number().over(window_spec)
    )
    target_keys = target_docs.select(F.col("document").alias(key_col))
    return (
        ranked.where(F.col(row_num_col) == 1)
        .join(target_keys, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )
