"""Judging a partition key, and moving a collection to another one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions.scalars import all_not_null
from docshelf.operators.joins import join_lookup
from docshelf.operators.ranking import first_per_group
from docshelf.operators.versions import VERSION
from docshelf.schemas import DOCUMENT_KEY, PRODUCT_JOIN_KEY
from docshelf.session import checkpoint, run_concurrently
from docshelf.sources.collection import Collection

NOT_MIGRATED = "not_migrated"


def partition_sizes(documents: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Return each category's document count, share of documents, text size and largest product."""
    text_bytes = " + ".join(
        f"coalesce(octet_length({name}), 0L)" for name in text_columns
    )
    product_stats = documents.groupBy(*PRODUCT_JOIN_KEY).agg(
        F.count("*").alias("documents"), F.expr(f"sum({text_bytes}) AS text_bytes")
    )
    sort_key = "struct(-documents AS negated, product_id)"
    category_stats = product_stats.groupBy("category_name").agg(
        F.sum("documents").alias("documents"),
        F.sum("text_bytes").alias("text_bytes"),
        F.count("product_id").alias("product_ids"),
        F.expr(f"min({sort_key}) FILTER (WHERE product_id IS NOT NULL) AS largest"),
    )
    return category_stats.select(
        "category_name",
        "documents",
        (F.col("documents") / documents.agg(F.count("*")).scalar()).alias("share"),
        "text_bytes",
        "product_ids",
        F.expr("largest.product_id AS largest_product_id"),
        F.expr("-largest.negated AS largest_product_docs"),
    )


def migrate(
    documents: DataFrame, target: Collection, old_key: Sequence[str] = DOCUMENT_KEY
) -> None:
    """Copy ``documents`` into a collection with another partition key.

    Where identities collide under the new key, the last writer stays. The others are quarantined
    as 'collision', and documents without the new key as 'missing_key'. Collisions are settled on
    the key columns alone, so whole documents are shuffled only to be written.
    """
    old_key, has_target_key = list(old_key), all_not_null(target.key)
    keys = documents.where(has_target_key).select(
        *dict.fromkeys([*old_key, *target.key, *VERSION])
    )
    duplicate_keys = keys.groupBy(*target.key).count().where("count > 1")
    collisions = checkpoint(join_lookup(keys, duplicate_keys, target.key, "left_semi"))
    latest = first_per_group(collisions, target.key, [*map(F.desc, VERSION), *old_key])
    superseded = collisions.join(latest, old_key, "left_anti")
    quarantine_reasons = superseded.select(*old_key, F.lit("collision").alias("reason"))
    classified = documents.join(quarantine_reasons, old_key, "left").withColumn(
        "reason", F.when(has_target_key, F.col("reason")).otherwise("missing_key")
    )
    run_concurrently(
        target.spark,
        lambda: target.insert_new(classified.where("reason IS NULL").drop("reason")),
        lambda: target.quarantine(
            NOT_MIGRATED, classified.where("reason IS NOT NULL"), old_key
        ),
    )


def with_source_counts(collection: Collection) -> DataFrame:
    """Read a migrated collection, adding the number of source documents that mapped to each key."""
    collisions = collection.quarantined(NOT_MIGRATED).where("reason = 'collision'")
    collision_counts = collisions.groupBy(*collection.key).agg(
        F.count("*").alias("source_count")
    )
    documents = collection.read().join(collision_counts, collection.key, "left")
    return documents.withColumn("source_count", F.zeroifnull("source_count") + 1)
