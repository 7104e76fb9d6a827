"""Find and remove passages of benchmark items, with built-in expressions only.

The hashes of the items' word windows are broadcast as a set. Every window of every document probes
it during the scan, and only the hits are shuffled, to be compared word for word.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.llm.corpus import (
    MAX_BROADCAST_DOCUMENTS,
    join_findings,
    document_key,
    unique_column_name,
    stage,
    text_or_empty,
)
from docshelf.llm.spans import covered_length, remove_word_spans
from docshelf.operators.joins import join_lookup, union_all

WINDOW_WORDS = 10
# About 100 MB as a hash set. A larger benchmark is probed in several scans, a share at a time.
MAX_BROADCAST_HASHES = 4_000_000
# ASCII letters and digits, and everything beyond ASCII.
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Add to each document which of its words repeat a window of ``benchmark`` (item_id, text).

    Words are compared with A-Z lower-cased. An item with fewer than ``window`` words is one
    window, and one without words or text has none. The columns are ``n_words``, ``hits`` (spans of
    word numbers, which may overlap), ``n_hit`` (words in any of them) and ``items`` (the sorted
    distinct ids of the items that occur; an item without an id hits, but is not listed).
    A null or empty document has no words, and repeated rows get the same answer.
    """
    # Counted before the join, so that a caller who drops the text doesn't shuffle it.
    counted = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    )
    found = join_findings(counted, _hits(docs, benchmark, window, max_broadcast_hashes))
    filled = found.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hits", "items")}
    )
    return filled.withColumn("n_hit", covered_length(F.col("hits"), F.col("n_words")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The rows in which :func:`find_contamination` finds nothing, null and empty texts included."""
    key = unique_column_name(docs, "document")
    spoiled = stage(_hits(docs, benchmark, window).select(F.col("document").alias(key)))
    if spoiled.count() <= MAX_BROADCAST_DOCUMENTS:
        spoiled = F.broadcast(spoiled)
    return (
        docs.withColumn(key, document_key()).join(spoiled, key, "left_anti").drop(key)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """All rows, with the words that :func:`find_contamination` finds cut out of ``text``."""
    hits = unique_column_name(docs, "hits")
    found = _hits(docs, benchmark, window).select("document", F.col("hits").alias(hits))
    cut = remove_word_spans(F.col("text"), F.col(hits), WORD)
    return join_findings(docs, found).withColumn("text", cut).drop(hits)


def _words() -> Column:
    text = text_or_empty()
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # On ASCII text, lower() gives the same result several times faster.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        folded
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), 0).alias("words")


def _hash_windows(rows: DataFrame, owner: str) -> DataFrame:
    """Every run of ``length`` of a row's ``words``, with its ``start`` and ``hash``."""
    starts = (
        "if(length BETWEEN 1 AND size(words), sequence(0, size(words) - length), NULL)"
    )
    placed = rows.withColumn("start", F.explode(F.expr(starts)))
    runs = placed.selectExpr(
        owner, "start", "length", "slice(words, start + 1, length) AS run"
    )
    return runs.withColumn("hash", F.xxhash64("run"))


def _hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """The ``hits`` and ``items`` of each ``document`` that has any."""
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", _words())
    sized = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    by_window = _hash_windows(sized, "item_id").groupBy("hash", "length", "run")
    tested = stage(by_window.agg(F.collect_set("item_id").alias("items")))
    count, lengths = tested.agg(F.count("*"), F.collect_set("length")).first()

    each_length = F.explode(F.lit(sorted(lengths) or [window]))
    tokenized = docs.select(document_key(), _words()).withColumn("length", each_length)
    offered = _hash_windows(tokenized, "document")
    shares = max(math.ceil(count / max_hashes), 1)
    hash_sets = (
        tested.where(F.pmod("hash", F.lit(shares)) == n) for n in range(shares)
    )
    candidates = union_all(
        stage(offered.join(F.broadcast(hashes.select("hash")), "hash", "left_semi"))
        for hashes in hash_sets
    )
    verified = join_lookup(candidates, tested.select("run", "items"), ["run"])
    return verified.groupBy("document").agg(
        F.expr("sort_array(collect_set(struct(start, start + length AS end))) AS hits"),
        F.expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
    )
