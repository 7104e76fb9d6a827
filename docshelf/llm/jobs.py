"""Predefined jobs over a directory containing the documents, labels, benchmark and pages tables.

Each applies one operator to a whole table and returns a compact report with one row per input row.
Long outputs are replaced with digests so that runs are cheap to compare.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.bpe import BytePairTokenizer
from docshelf.llm.corpus import text_or_empty
from docshelf.llm.decontamination import find_contamination
from docshelf.llm.exact_dedup import find_exact_duplicates
from docshelf.llm.jaccard import find_near_duplicates
from docshelf.llm.pii import find_pii, train_pii_model
from docshelf.llm.pii_examples import generate_synthetic_annotations
from docshelf.llm.secret_scan import find_secrets
from docshelf.llm.sharding import assign_shards
from docshelf.llm.substring_dedup import remove_duplicate_substrings
from docshelf.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from docshelf.llm.url_filter import Rule, classify_urls, label_by_terms, train_url_model
from docshelf.session import configure_session
from docshelf.sources.folder import Folder

SHARDS = 256
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Typical row group size. Parquet reads can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few row groups to use the cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, data_dir).size("documents.parquet")
    estimated_splits = max(len(docs.inputFiles()), size_bytes // _ROW_GROUP_BYTES)
    return (
        docs.repartition(parallelism) if 2 * estimated_splits <= parallelism else docs
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: matched word count and matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, including multi-part credentials."""
    findings = find_secrets(read_documents(spark, data_dir))
    return _span_report(findings, "secrets", ("assign", "access", "hex"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether it is in the holdout set."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def shard_placement(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document with its assigned slot and shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    components = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, similarity=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document to keep."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model trained on the crawl's URLs."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(pages, train_url_model(label_by_terms(pages)), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``packed_ids``, token count, and digests of the ids and decoded text.

    The vocabulary is read from ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable).
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    round_trip = BytePairTokenizer(docs.sparkSession, path).encode_and_decode("text")
    return docs.select("doc_id", round_trip.alias("coded")).selectExpr(
        "doc_id",
        "length(coded.packed_ids) DIV 4 AS n_tokens",
        "sha2(coded.packed_ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
        "coded.packed_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_documents(spark, data_dir), tokenizer_dir).drop(
        "packed_ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate 35-grams, and hash the remainder."""
    deduplicated = remove_duplicate_substrings(read_documents(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: email and IP addresses, card, phone and account numbers."""
    model = train_pii_model(generate_synthetic_annotations(spark))
    findings = find_pii(read_documents(spark, data_dir), model)
    return _span_report(findings, "pii", ("email", "ip", "card", "phone"))


def _is_held_out() -> Column:
    return F.expr("coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)")


def _span_report(
    findings: DataFrame, spans_col: str, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the base spans, plus all spans serialized as a string."""
    serialize_sql = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return findings.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({spans_col}, s -> s.base AND s.kind = '{k}'))) AS n_{k}"
            for k in kinds
        ),
        f"sha2({serialize_sql.format(f'filter({spans_col}, s -> s.base)')}, 256) AS base_sha256",
        f"{serialize_sql.format(spans_col)} AS spans",
    )
