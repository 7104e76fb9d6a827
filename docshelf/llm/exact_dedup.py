"""Exact deduplication using the deterministic naming of Karp, Miller and Rosenberg (STOC 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id
(``name``). Adjacent ids are then paired and encoded, level by level, until each text has one id.
Hashes only control partitioning, so collisions cannot give different texts the same identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshelf.functions.scalars import hash_bucket
from docshelf.llm.corpus import (
    join_findings,
    document_key,
    select_documents,
    stage,
    text_or_empty,
)
from docshelf.operators.joins import join_lookup, union_all

BLOCK_BYTES = 2048
# Number of hash buckets for sorting. A value's id combines its bucket and its rank in that bucket.
BUCKETS = 1 << 24
# Values that occur more often than this get their ids from a broadcast lookup to avoid skew.
FREQUENT_VALUE_LIMIT = 256
# Maximum lookup size. Any omitted value accounts for less than 1 / MAX_FREQUENT_VALUES of the rows.
MAX_FREQUENT_VALUES = 4096
_MAX_LEVELS = 32


def compute_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each ``document``, its row count (``rows``) and an ``identity`` equal texts share."""
    if block_bytes < 1:
        raise ValueError("a block has at least one byte")
    blocks = _blocks(docs, block_bytes)
    frequent_lookup = _frequent_values(blocks)
    levels = [stage(_encode_values(blocks, frequent_lookup))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        pending = levels[-1].where("width > 1")
        if frequent_lookup is not None:
            # A pair can only be frequent if its left id is frequent.
            frequent_lookup = _frequent_values(
                _pair_adjacent_ids(pending).where("value.left < 0")
            )
        levels.append(
            stage(_encode_values(_pair_adjacent_ids(pending), frequent_lookup))
        )
    identities = union_all(
        encoded.where("width = 1").withColumn(
            "identity", F.col("name") * _MAX_LEVELS + level
        )
        for level, encoded in enumerate(levels)
    )
    return identities.groupBy("document", "identity").agg(F.sum("rows").alias("rows"))


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``identity``, ``group_size``, ``keep_id`` and ``kept`` to every row.

    Rows are grouped by identical text, treating null as empty. ``group_size`` is the group's row
    count, and ``keep_id`` is its largest id, or null if all ids are null. ``kept`` flags every row
    with that id, including ties; :func:`drop_exact_duplicates` keeps only one of them.
    """
    return join_findings(docs, _group_duplicates(docs, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id unchanged."""
    return select_documents(docs, _group_duplicates(docs, block_bytes).where("kept"))


def _group_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    identities = stage(compute_text_identities(docs, block_bytes))
    groups = identities.groupBy("identity").agg(
        F.sum("rows").alias("group_size"), F.max("document.doc_id").alias("keep_id")
    )
    members = join_lookup(identities.drop("rows"), groups, ["identity"])
    return members.withColumn("kept", F.expr("document.doc_id <=> keep_id"))


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """Split each text into ``width`` blocks by ``position``. Empty text yields one empty block."""
    doc_bytes = docs.select(
        document_key(), text_or_empty().cast("binary").alias("bytes")
    )
    num_blocks = F.expr(f"int(greatest(ceil(length(bytes) / {size}), 1))")
    with_width = doc_bytes.withColumn("width", num_blocks)
    exploded = with_width.withColumn(
        "position", F.explode(F.expr("sequence(0, width - 1)"))
    )
    block_sql = f"substring(bytes, position * {size} + 1, {size}) AS value"
    return exploded.selectExpr("document", "width", "position", "1L AS rows", block_sql)


def _pair_adjacent_ids(encoded: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's values, padding an unpaired last id with null."""
    by_pair = encoded.groupBy(
        "document",
        F.expr("int((width + 1) DIV 2) AS width"),
        F.expr("int(position DIV 2) AS position"),
    )
    left_filter, right_filter = (
        f"FILTER (WHERE position % 2 = {parity})" for parity in (0, 1)
    )
    return by_pair.agg(
        F.expr(f"sum(rows) {left_filter} AS rows"),
        F.expr(
            f"struct(max(name) {left_filter} AS left, max(name) {right_filter} AS right) AS value"
        ),
    )


def _frequent_values(values: DataFrame) -> DataFrame | None:
    """Map the most frequent values to ids -1, -2, ... in sorted order. Return None if none qualify."""
    counts = values.groupBy(F.xxhash64("value").alias("hash")).count()
    ranked = counts.where(F.col("count") > FREQUENT_VALUE_LIMIT).orderBy(
        F.desc("count"), "hash"
    )
    hashes = [row.hash for row in ranked.take(MAX_FREQUENT_VALUES)]
    if not hashes:
        return None
    frequent = values.where(F.xxhash64("value").isin(hashes)).select("value").distinct()
    limited = frequent.orderBy("value").limit(MAX_FREQUENT_VALUES)
    sorted_values = limited.agg(F.sort_array(F.collect_list("value")).alias("values"))
    indexed = sorted_values.select(F.posexplode("values").alias("rank", "value"))
    return stage(indexed.selectExpr("value", "-1L - rank AS listed_name"))


def _encode_values(values: DataFrame, frequent_lookup: DataFrame | None) -> DataFrame:
    """Replace each ``value`` with its integer id (``name``) in a single shuffle."""
    if frequent_lookup is None:
        with_lookup = values.withColumn("listed_name", F.lit(None).cast("long"))
    else:
        with_lookup = values.join(F.broadcast(frequent_lookup), "value", "left")
    is_infrequent = F.isnull("listed_name")
    salt_bucket = hash_bucket(BUCKETS, "document", "position")
    bucketed = with_lookup.withColumns(
        {
            "bucket": F.when(is_infrequent, hash_bucket(BUCKETS, "value")).otherwise(
                salt_bucket
            ),
            "value": F.when(is_infrequent, F.col("value")),
        }
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    )
    value_id = F.coalesce("listed_name", rank * BUCKETS + F.col("bucket"))
    return bucketed.select(
        "document", "width", "position", "rows", value_id.alias("name")
    )
