import pytest
from pyspark.sql import functions as F

from docshelf.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import make_df
from tests.llm import brute_force
from tests.llm.texts import (
    to_multiset,
    collect_row_multiset,
    documents,
    prose,
    make_rows_with_edge_cases,
)

QUESTION = prose("question", 25)
OTHER = prose("other", 14)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, f"{' '.join(QUESTION.split()[:12])} {OTHER}"),
    (11, "Name ÉVERY planet!"),
    (11, "Name ÉVERY planet!"),
    (12, None),
    (13, "?!"),
    (None, "orphaned item"),
]
ROWS = make_rows_with_edge_cases(
    [
        f"{prose(1, 30)} {QUESTION} {prose(2, 5)}",
        ",\n".join(QUESTION.split()[3:13]),
        " ".join(QUESTION.split()[3:12]),
        "first; NAME Évery planet... then name Évery planet",
        "name évery planet",
        "an orphaned_item",
        f"{OTHER} {prose(3, 20)} {OTHER}",
    ]
)
EXPECTED = brute_force.contamination([text for _, text in ROWS], BENCHMARK_ITEMS)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id BIGINT, text STRING", items)


@pytest.mark.parametrize("max_hashes", [1000, 12])
def test_contamination_matches_brute_force_with_single_or_multiple_scans(
    spark, max_hashes
):
    docs = documents(spark, ROWS).withColumns(
        {"hits": F.lit("old"), "N_WORDS": F.lit("old")}
    )
    result_df = find_contamination(
        docs, benchmark(spark), max_broadcast_hashes=max_hashes
    )
    assert [len(hit_positions) for _, hit_positions, _ in EXPECTED[:7]] == [
        25,
        10,
        0,
        6,
        0,
        2,
        28,
    ]
    assert collect_row_multiset(
        result_df, "doc_id", "n_words", "n_hit", "items"
    ) == to_multiset(
        (doc_id, len(words), len(hit_positions), sorted(item_ids))
        for (doc_id, _), (words, hit_positions, item_ids) in zip(ROWS, EXPECTED)
    )


def test_only_contaminated_rows_are_dropped(spark):
    clean_df = drop_contaminated(documents(spark, ROWS), benchmark(spark))
    expected_rows = (
        row for row, (_, hit_positions, _) in zip(ROWS, EXPECTED) if not hit_positions
    )
    assert collect_row_multiset(clean_df, "doc_id", "text") == to_multiset(
        expected_rows
    )


def test_removes_contaminated_spans_and_preserves_formatting(spark):
    actual = collect_row_multiset(
        remove_contaminated_spans(documents(spark, ROWS), benchmark(spark)),
        "doc_id",
        "text",
    )
    assert (
        actual[3, "first; then "]
        == actual[-1, None]
        == actual[4, "name évery planet"]
        == 1
    )
    assert to_multiset(
        (doc_id, brute_force.plain_words(text)) for doc_id, text in actual.elements()
    ) == to_multiset(
        (doc_id, [word for i, word in enumerate(words) if i not in hit_positions])
        for (doc_id, _), (words, hit_positions, _) in zip(ROWS, EXPECTED)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert not collect_row_multiset(
        find_contamination(documents(spark, []), benchmark(spark)), "n_hit"
    )
    result_df = find_contamination(documents(spark, ROWS), benchmark(spark, []))
    assert collect_row_multiset(result_df, "n_hit") == {(0,): len(ROWS)}
