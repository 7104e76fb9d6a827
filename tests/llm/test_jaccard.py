import random

import pytest
from pyspark.sql import functions as F

from docshelf.llm import jaccard
from docshelf.llm.jaccard import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.texts import (
    to_multiset,
    collect_row_multiset,
    documents,
    apply_random_edits,
    prose,
    make_rows_with_edge_cases,
)


def make_varied_texts():
    """Build texts covering a large cluster, a transitive chain, a shared passage and tiny vocabularies."""
    base = prose("base", 120)
    passage = prose("passage", 60)
    chain_words = prose("road", 300).split()
    rng = random.Random(5)
    return [
        base,
        *(apply_random_edits(base, n, 1 + n % 3) for n in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)),
        *(f"{prose(n, n % 12)} {passage}" for n in range(40)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(60)),
        *(prose(n, 80) for n in range(30)),
        *("One Two", "one\ttwo", "two one", "É", "é"),
    ]


def collect_components(spark, rows, *options):
    docs = documents(spark, rows).withColumn("component_id", F.lit("old"))
    components_df = find_near_duplicates(docs, *options)
    return collect_row_multiset(
        components_df, "doc_id", "n_shingles", "n_links", "component_id"
    )


@pytest.mark.parametrize(
    ("words", "percent", "group"), [(4, 85, 512), (5, 80, 4), (2, 50, 16)]
)
def test_links_and_components_match_brute_force(spark, words, percent, group):
    rows = make_rows_with_edge_cases(make_varied_texts())
    expected = to_multiset(brute_force.near_duplicates(rows, words, percent))
    assert collect_components(spark, rows, words, percent / 100, group) == expected


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 3))

    rows = [(1, make_text("a", 100)), (2, make_text("a", 85))]
    rows += [(3, make_text("b", 100)), (4, make_text("b", 84))]
    assert collect_components(spark, rows, 4, 0.85) == to_multiset(
        [(1, 100, 1, 1), (2, 85, 1, 1), (3, 100, 0, 3), (4, 84, 0, 4)]
    )


def test_keeps_one_row_per_component_and_all_empty_documents(spark):
    text = prose(1, 9000)
    rows = [
        (5, text),
        (5, text),
        (6, apply_random_edits(text, 1, 20)),
        (None, text),
        (7, ""),
        (8, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert collect_row_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(5, text), (7, ""), (8, None)]
    )


def collect_retained_ids(spark, texts, *options):
    deduplicated_df = drop_near_duplicates(
        documents(spark, list(enumerate(texts))), *options
    )
    return sorted(row.doc_id for row in deduplicated_df.collect())


@pytest.mark.parametrize(("words", "percent", "group"), [(4, 85, 4), (2, 50, 8)])
def test_retained_ids_match_brute_force_when_clusters_span_groups(
    spark, words, percent, group
):
    texts = make_varied_texts()
    component_ids = {
        row[-1]
        for row in brute_force.near_duplicates([*enumerate(texts)], words, percent)
    }
    assert collect_retained_ids(spark, texts, words, percent / 100, group) == sorted(
        component_ids
    )


def test_single_link_merges_two_large_components(spark):
    # Cross-cluster pairs share 80 of 102 words; the pair with the same last word shares 81 of 101.
    first, second = (
        " ".join(f"w{n}" for n in range(start, start + 90)) for start in (0, 10)
    )
    texts = [
        *(f"{first} a{n}" for n in range(80)),
        *(f"{second} b{n}" for n in range(80)),
    ]
    assert collect_retained_ids(spark, texts, 1, 0.8, 8) == [0, 80]
    assert collect_retained_ids(spark, [*texts, f"{second} a41"], 1, 0.8, 8) == [0]


def test_deduplication_avoids_all_pairs_comparison_within_cluster(spark, monkeypatch):
    original_fn, query_counts = jaccard._opened, []

    def record_query_count(candidates_df, rule):
        query_counts.append(candidates_df.select(F.explode("queries")).count())
        return original_fn(candidates_df, rule)

    monkeypatch.setattr(jaccard, "_opened", record_query_count)
    base = prose("base", 120)
    texts = [apply_random_edits(base, n, 1) for n in range(1000)]
    assert collect_retained_ids(spark, texts, 5, 0.8, 10) == [0]
    # Comparing every pair of the 100 groups would take about 50 queries per text.
    assert sum(query_counts) < 5 * len(texts)


def test_handles_empty_input_and_input_without_duplicates(spark):
    assert not collect_components(spark, [])
    assert collect_components(spark, [(1, None), (2, "word")]) == to_multiset(
        [(1, 0, 0, 1), (2, 1, 0, 2)]
    )
