import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docshelf.llm.substring_dedup import remove_duplicate_substrings
from docshelf.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.texts import (
    to_multiset,
    collect_row_multiset,
    documents,
    apply_random_edits,
    prose,
    make_rows_with_edge_cases,
)

STRATEGY_OPTIONS = {
    "broadcast": {},
    "shuffled": {"broadcast_words": 0},
    "counted": {"broadcast_words": 0, "seed_passages": 0},
    "all three": {"broadcast_words": 300, "seed_passages": 3},
}
LETTERS = st.text("abc", min_size=1, max_size=12)


def make_varied_texts():
    base = prose("base", 200)
    passage = prose("passage", 50).split()
    rng = random.Random(3)
    return [
        base,
        *(apply_random_edits(base, n, 4) for n in range(6)),
        *(f"{prose(n, 40)} {' '.join(passage[n:])} {prose(-n, n)}" for n in range(20)),
        f"{prose('twice', 35)} between {prose('twice', 35)}",
        *(
            " ".join([word] * count)
            for word, count in (("x", 35), ("y", 36), ("z z2", 400))
        ),
        *(" ".join(rng.choices("ab", (9, 1), k=80)) for _ in range(20)),
        *[prose("short", 34)] * 2,
        prose("case", 40),
        prose("case", 40).upper(),
    ]


def assert_matches_brute_force(spark, rows, window, **options):
    docs = documents(spark, rows).withColumn("removed", F.lit("old"))
    result_df = remove_duplicate_substrings(docs, window, **options)
    actual = collect_row_multiset(
        result_df, "doc_id", "n_words", "n_removed", "text"
    ).elements()
    expected = brute_force.remove_repeated_ngrams([text for _, text in rows], window)
    assert to_multiset(
        (*row[:3], brute_force.split_on_whitespace(row[3])) for row in actual
    ) == to_multiset(
        (doc_id, n_words, n_words - len(retained_words), retained_words)
        for (doc_id, _), (n_words, retained_words) in zip(rows, expected)
    )


@given(st.dictionaries(LETTERS, st.integers(1, 2), min_size=1, max_size=4), LETTERS)
def test_matching_statistics_count_only_repeated_substrings(passages, query):
    def count_occurrences(substring):
        return sum(
            n * text.startswith(substring, i)
            for text, n in passages.items()
            for i in range(12)
        )

    automaton = SuffixAutomaton.of({" ".join(text): n for text, n in passages.items()})
    assert list(automaton.matching_statistics(list(query))) == [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(query[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]


@pytest.mark.parametrize("route", STRATEGY_OPTIONS)
def test_each_strategy_matches_brute_force(spark, route):
    assert_matches_brute_force(
        spark,
        make_rows_with_edge_cases(make_varied_texts()),
        35,
        **STRATEGY_OPTIONS[route],
    )


@pytest.mark.parametrize("window", [1, 4])
def test_short_windows(spark, window):
    assert_matches_brute_force(
        spark, list(enumerate(make_varied_texts())), window, broadcast_words=200
    )


def test_removes_maximal_spans_and_preserves_formatting(spark):
    shared_passage = prose("shared", 90)
    rows = [
        (1, f" one\n{shared_passage}\ttwo  three\n"),
        (2, f"{shared_passage} four"),
        (3, None),
    ]
    assert collect_row_multiset(
        remove_duplicate_substrings(documents(spark, rows)), "text", "removed"
    ) == to_multiset(
        [(" one\ntwo  three\n", [(1, 91)]), ("four", [(0, 90)]), (None, [])]
    )


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert_matches_brute_force(spark, [], 35)
    assert_matches_brute_force(
        spark, [(1, None), (2, "two words"), (3, prose(3, 20))], 35
    )
