"""Streaming jobs that index embeddings and match them against saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType

from docshelf.functions.scalars import all_not_null
from docshelf.operators.vector.quantize import Codebook, encode
from docshelf.operators.vector.scoring import equal_if_given
from docshelf.operators.vector.search import Search
from docshelf.operators.versions import VERSION, select_winning_changes
from docshelf.policies import DIMENSIONS
from docshelf.schemas import DOCUMENT_KEY, SYSTEM_FIELDS, struct_of
from docshelf.session import cached
from docshelf.sources.table import Table
from docshelf.streaming.batches import for_each_batch, filter_new_keys

_CHANGE_KEY_FIELDS = struct_of(
    change_id=LongType(), category_name=StringType(), id=StringType()
)


def open_code_table(spark: SparkSession, path: str) -> Table:
    """Open or create the :func:`keep_encoding` table: each document's latest version and code."""
    return Table.create(
        spark,
        path,
        struct_of(_CHANGE_KEY_FIELDS, SYSTEM_FIELDS, code=BinaryType()),
        DOCUMENT_KEY,
    )


def keep_encoding(
    changes: DataFrame, codes: Table, codebook: Codebook
) -> DataStreamWriter:
    """Maintain one quantized code per document, encoding only the latest version.

    A latest version without a valid vector is stored with a null code, so that a late-arriving
    older write can't restore a stale code.
    """

    def process_batch(batch: DataFrame, _tag: str) -> None:
        latest = select_winning_changes(
            codes.read_matching(batch.select(*DOCUMENT_KEY)), batch
        )
        codes.upsert(encode(latest.drop("merge_action"), codebook))

    return for_each_batch(
        changes.select(*_CHANGE_KEY_FIELDS.names, *VERSION, "vectors"), process_batch
    )


def open_match_table(spark: SparkSession, path: str) -> Table:
    """Open or create the :func:`keep_matching` table: one row per search and matching write."""
    schema = struct_of(
        struct_of(query_id=LongType()), _CHANGE_KEY_FIELDS, similarity=DoubleType()
    )
    return Table.create(spark, path, schema, ["change_id", "query_id"])


def keep_matching(
    changes: DataFrame,
    searches: DataFrame,
    matches: Table,
    min_similarity: float,
    dimensions: int = DIMENSIONS,
) -> DataStreamWriter:
    """Append one match for each (saved search, write) pair that meets ``min_similarity``.

    A search with a ``category_name`` is restricted to that category. Matches for redelivered
    writes are deduplicated against the table, so the stream needs no per-write state.
    """
    searches = searches.selectExpr(
        "query_id", "category_name AS wanted_category", "vectors"
    )
    in_category = equal_if_given("wanted_category", "category_name")
    search = Search(None, min_similarity, [in_category], dimensions=dimensions)

    def process_batch(batch: DataFrame, _tag: str) -> None:
        with cached(
            search.run(searches, batch).select(*matches.schema.names)
        ) as batch_matches:
            matches.append(
                filter_new_keys(matches, batch_matches, "change_id").distinct()
            )

    valid_changes = changes.where(all_not_null(DOCUMENT_KEY))
    return for_each_batch(
        valid_changes.select(*_CHANGE_KEY_FIELDS.names, "vectors"), process_batch
    )
