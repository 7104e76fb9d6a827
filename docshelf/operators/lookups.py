"""Batch equality lookups against a path table.

A probe is one condition (``property_path``, ``value_type``, ``value_text``) of the lookup
``lookup_id``. Joining probes directly to documents would produce a many-to-many explosion on broad
conditions, such as a large category. Both match functions avoid this by grouping first: documents
that match the same conditions share a ``profile`` fingerprint, and lookups with the same
conditions share a ``question`` fingerprint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.operators.joins import (
    collect_if_small,
    join_lookup,
    union_all,
    semi_join_batch_keys,
)
from docshelf.operators.paths import is_indexed
from docshelf.operators.ranking import first_per_group
from docshelf.policies import PathPolicy
from docshelf.schemas import DOCUMENT_KEY
from docshelf.session import checkpoint

# A term is broad if both its lookup count and its document count exceed this threshold.
BROAD_TERM_THRESHOLD = 64
# Maximum distinct paths to push down as a scan filter. A longer list would prune little data.
MAX_PUSHDOWN_PATHS = 1000

_DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def find_unindexed_probes(probes: DataFrame, policy: PathPolicy) -> DataFrame:
    """Return the probes on paths that the policy doesn't index. These never match."""
    path = F.col("property_path")
    return probes.where(path.isNotNull() & ~is_indexed(path, policy)).distinct()


def match_any(
    paths: DataFrame, probes: DataFrame, broad_threshold: int = BROAD_TERM_THRESHOLD
) -> DataFrame:
    """Count, for each matching document, the ``lookups`` with at least one matching probe.

    Matches on broad terms are counted once per group of documents with the same broad terms.
    Only narrow terms are joined directly to lookups, excluding the pairs that a broad term has
    already matched.
    """
    conditions = _conditions(probes).where("term IS NOT NULL")
    postings = _postings(paths, probes)
    hot_lookup_terms, hot_doc_terms = (
        _frequent_terms(df, broad_threshold) for df in (conditions, postings)
    )
    broad_terms = checkpoint(hot_lookup_terms.join(hot_doc_terms, "term"))
    narrow_postings = join_lookup(postings, broad_terms, ["term"], "left_anti")
    pairs = (
        narrow_postings.join(conditions, "term")
        .select(*DOCUMENT_KEY, "lookup_id")
        .distinct()
    )
    if broad_terms.isEmpty():
        return pairs.groupBy(*DOCUMENT_KEY).agg(F.count("*").alias("lookups"))

    broad_postings = join_lookup(postings, broad_terms, ["term"], "left_semi")
    broad_conditions = checkpoint(
        join_lookup(conditions, broad_terms, ["term"], "left_semi")
    )
    overlap = join_lookup(
        pairs.join(broad_postings, list(DOCUMENT_KEY)),
        broad_conditions,
        broad_conditions.columns,
        "left_semi",
    )
    narrow_counts = pairs.join(overlap, pairs.columns, "left_anti").withColumn(
        "lookups", F.lit(1)
    )
    counts = union_all(
        [_count_by_profile(broad_postings, broad_conditions), narrow_counts]
    )
    return counts.groupBy(*DOCUMENT_KEY).agg(F.sum("lookups").alias("lookups"))


def match_all(paths: DataFrame, probes: DataFrame) -> DataFrame:
    """Return, per lookup, the count and minimum id of the ``documents`` matching all its probes.

    Each distinct set of conditions is checked only against profiles containing its rarest term.
    """
    profiles = checkpoint(
        _with_fingerprint(_postings(paths, probes), DOCUMENT_KEY, "profile")
        .groupBy("profile", "term")
        .agg(F.count("*").alias("documents"), F.min("id").alias("first_id"))
    )
    conditions = checkpoint(
        _with_fingerprint(_conditions(probes), ["lookup_id"], "question")
    )
    query_terms = conditions.select("question", "term").distinct()
    term_counts = join_lookup(
        query_terms, profiles.groupBy("term").count(), ["term"], "left"
    )
    rarest_terms = first_per_group(
        term_counts, ["question"], [F.asc_nulls_first("count"), "term"]
    )
    candidates = rarest_terms.join(profiles, "term").where(
        "question.terms <= profile.terms"
    )
    required_terms = join_lookup(
        candidates.select("question", "profile"), query_terms, ["question"]
    )
    matches = (
        join_lookup(required_terms, profiles, ["profile", "term"])
        .groupBy("question", "profile", "documents", "first_id")
        .agg(F.count("*").alias("terms_met"))
        .where("terms_met = question.terms")
        .groupBy("question")
        .agg(F.sum("documents").alias("documents"), F.min("first_id").alias("first_id"))
    )
    lookups = conditions.select("lookup_id", "question").distinct()
    results = join_lookup(lookups, matches, ["question"], "left")
    return results.selectExpr(
        "lookup_id", "coalesce(documents, 0) AS documents", "first_id"
    )


def _term(string_expr: str, number_expr: str, boolean_expr: str) -> str:
    """Build SQL that encodes (path, type, value) as a join key, or null if a part is missing."""
    # Adding zero normalizes -0.0 to 0.0. The length prefix separates the path from the value.
    return f"""concat(length(property_path), ':', property_path, CASE value_type
        WHEN 'string' THEN 's' || {string_expr}
        WHEN 'number' THEN 'n' || CAST({number_expr} + 0D AS STRING)
        WHEN 'boolean' THEN 'b' || {boolean_expr}
        WHEN 'null' THEN '-' END) AS term"""


def _probe_terms(probes: DataFrame) -> DataFrame:
    number_expr = f"try_cast(regexp_substr(value_text, r'{_DECIMAL_NUMBER}') AS DOUBLE)"
    return probes.selectExpr(
        "lookup_id", _term("value_text", number_expr, "value_text")
    )


def _conditions(probes: DataFrame) -> DataFrame:
    """Return each lookup's distinct terms. An incomplete or unparseable probe has a null term."""
    return _probe_terms(probes).distinct()


def _postings(paths: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the distinct (document, term) pairs that match a probe, scanning ``paths`` once.

    If the stored table is sorted by path, predicate pushdown skips paths that no probe references.
    """
    probe_paths = collect_if_small(
        probes.select("property_path").dropna().distinct(), MAX_PUSHDOWN_PATHS
    )
    if probe_paths is not None:
        paths = paths.where(
            F.col("property_path").isin(probe_paths["property_path"].to_pylist())
        )
    term = _term("string_value", "number_value", "CAST(boolean_value AS STRING)")
    postings = semi_join_batch_keys(
        paths.selectExpr(*DOCUMENT_KEY, term), _probe_terms(probes), ["term"]
    )
    return checkpoint(postings.distinct())


def _frequent_terms(df: DataFrame, threshold: int) -> DataFrame:
    return df.groupBy("term").count().where(f"count > {threshold:d}").select("term")


def _with_fingerprint(
    terms: DataFrame, group_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a fingerprint column that is equal for groups with the same distinct terms.

    It combines the term count with a 128-bit hash, both aggregated without collecting the terms.
    """
    fingerprint = """struct(
        count(*) AS terms, bit_xor(xxhash64(1, term)) AS high, bit_xor(xxhash64(2, term)) AS low)"""
    return join_lookup(
        terms,
        terms.groupBy(*group_cols).agg(F.expr(fingerprint).alias(name)),
        group_cols,
    )


def _count_by_profile(postings: DataFrame, conditions: DataFrame) -> DataFrame:
    """Count the ``lookups`` that share a term with each document, computed once per profile."""
    document_terms = _with_fingerprint(postings, DOCUMENT_KEY, "profile")
    lookup_terms = _with_fingerprint(conditions, ["lookup_id"], "question")
    profile_counts = (
        document_terms.select("profile", "term")
        .distinct()
        .join(lookup_terms.groupBy("question", "term").count(), "term")
        .select("profile", "question", "count")
        .distinct()
        .groupBy("profile")
        .agg(F.sum("count").alias("lookups"))
    )
    documents = document_terms.select(*DOCUMENT_KEY, "profile").distinct()
    return join_lookup(documents, profile_counts, ["profile"]).drop("profile")
