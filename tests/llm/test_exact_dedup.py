from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docshelf.llm import exact_dedup
from docshelf.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.texts import (
    to_multiset,
    collect_row_multiset,
    documents,
    prose,
    make_rows_with_edge_cases,
)

# Edge cases for 4-byte blocks: prefixes, swapped or repeated blocks, and a split UTF-8 character.
SIMILAR_TEXTS = [
    *(
        "abcd",
        "abcdabcd",
        "abcdabcdabcd",
        "abcdefgh",
        "efghabcd",
        "abcdefgh ",
        "abcdefgh\x00",
    ),
    *("abcé", "abcè", "ABCD", "a" * 16, "a" * 17, "a" * 20, "a" * 32),
]


def expected(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max(set(doc_ids) - {None}, default=None)
        for text, doc_ids in ids_by_text.items()
    }
    return to_multiset(
        (
            doc_id,
            keep_ids[text or ""],
            len(ids_by_text[text or ""]),
            doc_id == keep_ids[text or ""],
        )
        for doc_id, text in rows
    )


def collect_duplicate_groups(spark, rows, **options):
    docs = documents(spark, rows).withColumn("kept", F.lit("old"))
    return collect_row_multiset(
        find_exact_duplicates(docs, **options),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )


def test_edge_cases_match_brute_force(spark):
    long_text = prose("copied", 3000)
    rows = make_rows_with_edge_cases(
        [prose(1, 50), long_text, long_text, long_text + "!", "!" + long_text[1:]]
    )
    assert collect_duplicate_groups(spark, rows) == expected(rows)


@pytest.mark.parametrize("buckets", [exact_dedup.BUCKETS, 1])
def test_distinguishes_similar_texts_despite_hash_collisions(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(exact_dedup, "BUCKETS", buckets)
    rows = list(enumerate(SIMILAR_TEXTS + SIMILAR_TEXTS[::2]))
    assert collect_duplicate_groups(spark, rows, block_bytes=4) == expected(rows)


@pytest.mark.parametrize("listed", [100, 1])
def test_handles_skewed_blocks_below_and_above_frequent_value_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(exact_dedup, "MAX_FREQUENT_VALUES", listed)
    rows = list(enumerate(["abcdefghij"] * 600 + [""] * 300 + SIMILAR_TEXTS[:7]))
    assert collect_duplicate_groups(spark, rows, block_bytes=4) == expected(rows)


def test_keeps_one_row_per_distinct_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (3, ""),
        (4, None),
    ]
    docs = documents(spark, rows).withColumn("kept", F.create_map(F.lit("k"), F.lit(1)))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert collect_row_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(2, "a"), (None, "b"), (4, None)]
    )


def test_handles_empty_input(spark):
    assert not collect_duplicate_groups(spark, [])
