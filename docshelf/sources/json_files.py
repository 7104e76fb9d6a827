"""Read and write JSON files: one array of documents per file, or one document per line."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docshelf.functions import json_text
from docshelf.functions import json_values as J
from docshelf.functions.scalars import quoted
from docshelf.operators.joins import broadcast_if_count_small
from docshelf.sources.folder import Folder

# Maximum input size per micro-batch.
BATCH_BYTES = 16 * 2**30

_BINARY_FILE = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_FILE_ID_PATTERN = "(?<=/)-?[0-9]+(?=[.]jsonl?$)|(?<=/file_id=)-?[0-9]+(?=/[^/]+$)"


def read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-empty files recursively, one row each: ``file_id``, ``file_name`` and ``payload``.

    A file named ``<number>.json`` uses that number as its id, which determines precedence when
    deduplicating documents across files. Any other file uses a hash of its path. The payload is
    null if the file isn't valid UTF-8.
    """
    return _as_uploads(spark.read.load(folder, "binaryFile", recursiveFileLookup=True))


def stream_json_files(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream files as they arrive in the folder, with the schema of :func:`read_json_files`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE)
    reader = reader.options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
    return _as_uploads(reader.load(folder))


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_json_files`, but return one row per non-blank line, with its ``line_no``.

    A JSON array must be parsed by a single task, whereas JSON Lines files are splittable.
    Lines are counted per split first, so that line numbers don't depend on split boundaries.
    """
    lines = spark.read.text(folder).selectExpr(
        "value AS payload",
        "_metadata.file_path AS file_name",
        "struct(xxhash64(_metadata.file_path) AS file, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS scanned",
    )
    splits = lines.groupBy("split").agg(
        F.min("scanned").alias("first"), F.count("*").alias("n")
    )
    preceding_count = (
        "sum(n) OVER (PARTITION BY split.file ORDER BY split.file_block_start) - n"
    )
    offsets = splits.selectExpr("split", f"{preceding_count} - first AS shift")
    lines_with_offsets = lines.join(
        broadcast_if_count_small(offsets, splits.count()), "split"
    )
    return lines_with_offsets.where(F.col("payload").rlike(r"\S")).selectExpr(
        _file_id_expr("file_name"),
        "file_name",
        "int(scanned + shift) AS line_no",
        "try_validate_utf8(payload) AS payload",
    )


def _file_id_expr(path_column: str) -> str:
    parsed_id = (
        f"try_cast(regexp_substr({path_column}, '{_FILE_ID_PATTERN}') AS BIGINT)"
    )
    return f"coalesce({parsed_id}, xxhash64({path_column})) AS file_id"


def _as_uploads(files: DataFrame) -> DataFrame:
    payload = "try_validate_utf8(CAST(content AS STRING)) AS payload"
    return files.selectExpr(_file_id_expr("path"), "path AS file_name", payload)


def write_json_files(uploads: DataFrame, folder: str) -> None:
    """Write each upload to a new folder as ``<file_id>.json``.

    A newline is appended so that empty payloads can be read back, as Spark skips zero-byte files.
    On storage that only Spark can write to, output is partitioned into ``file_id=<file_id>``
    subfolders instead, which is several times slower.
    """
    destination = Folder(uploads.sparkSession, folder)
    if destination.exists("."):
        raise FileExistsError(folder)
    task_folder = destination.for_tasks()
    if task_folder is None:
        payloads = uploads.selectExpr("file_id", "coalesce(payload, '') AS payload")
        payloads.write.partitionBy("file_id").text(folder)
        return
    destination.make(".")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, payload in zip(
                batch["file_id"], batch["payload"], strict=True
            ):
                task_folder.put(f"{file_id}.json", (payload.as_py() or b"") + b"\n")
            yield batch.select(["file_id"])

    files = uploads.selectExpr("file_id", "CAST(payload AS BINARY) AS payload")
    files.mapInArrow(write_files, "file_id BIGINT").write.format("noop").mode(
        "append"
    ).save()


def explode_json_arrays(files: DataFrame) -> DataFrame:
    """Explode each ``payload`` array into rows with ``element_no`` and the variant ``element``.

    ``verbatim`` holds the same element for serializing back to text. An empty array yields one row
    with a null element and ``element_count`` 0. A payload that isn't one complete array yields one
    such row with a null count and its text in ``unreadable_text``; ``over_limit`` flags valid JSON
    that exceeds the parser's limits. A payload with a ``line_no`` is one element, not an array.
    """
    passthrough = [quoted(name) for name in files.columns if name != "payload"]
    if "line_no" in files.columns:
        items = F.expr("CASE WHEN _line IS NOT NULL THEN array(_line) END")
        parsed = J.with_column_evaluated_once(
            files, "_line", json_text.parse_json_strict("payload")
        )
        parsed = parsed.withColumn("_items", items)
        position_column = "line_no"
        verbatim_items = f"array({json_text.verbatim('payload')})"
        parse_failed = "_items IS NULL"
    else:
        parsed = J.with_parsed_json_array(files, "payload", "_items")
        position_column = "pos"
        verbatim_items = (
            f"coalesce({json_text.verbatim('payload', 'ARRAY<VARIANT>')}, array())"
        )
        parse_failed = r"_items IS NULL AND payload RLIKE r'^\s*\['"
    diagnostics = {
        "element_count": "CAST(array_size(_items) AS BIGINT)",
        "unreadable_text": "CASE WHEN _items IS NULL THEN payload END",
        "over_limit": f"{parse_failed} AND {json_text.over_limit('payload')}",
    }
    annotated = parsed.selectExpr(
        *passthrough,
        *(f"{expr} AS {name}" for name, expr in diagnostics.items()),
        f"zip_with(_items, {verbatim_items}, (element, exact) -> struct(element, exact)) AS _pairs",
    )
    return annotated.selectExpr(
        *passthrough, *diagnostics, "posexplode_outer(_pairs)"
    ).selectExpr(
        *passthrough,
        *diagnostics,
        f"{position_column} AS element_no",
        "col.element",
        "coalesce(col.exact, col.element) AS verbatim",
    )


def parse_documents(files: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse the objects in the files' arrays into ``schema`` columns, or JSON text in ``body``."""
    objects = explode_json_arrays(files).where(J.is_object("element"))
    if schema is None:
        return objects.selectExpr(f"{json_text.to_json_text('verbatim')} AS body")
    return objects.selectExpr(
        *(f"{J.as_field('element', f)} AS {quoted(f.name)}" for f in schema)
    )


def write_json_lines(documents: DataFrame, folder: str) -> DataFrame:
    """Write each ``body`` as a line to a folder that must not exist yet, and read the output back.

    All other columns are used as partition columns.
    """
    partition_columns = [name for name in documents.columns if name != "body"]
    observation = Observation()
    documents.observe(observation, F.expr("count(*) AS lines")).write.partitionBy(
        *partition_columns
    ).text(folder)
    if not observation.get["lines"]:
        # An empty write leaves no subfolders for Spark to discover the partition columns from.
        return documents.limit(0)
    return documents.sparkSession.read.schema(documents.schema).text(folder)
