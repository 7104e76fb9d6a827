"""Tests for toxicity scoring and filtering. All abusive texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from docshelf.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.helpers import make_df
from tests.llm.texts import (
    to_multiset,
    collect_row_multiset,
    documents,
    apply_random_edits,
    prose,
    make_rows_with_edge_cases,
)

INSULTS = ["blockhead", "nincompoop", "dunderhead", "Dummkopf", "crétin"]


def abusive(seed, length):
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for _ in range(2 + length // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def corpus(doc_ids):
    return [(n, (prose if n % 4 else abusive)(n, 20 + n % 17 * 20)) for n in doc_ids]


def labels(spark, rows):
    return make_df(spark, "doc_id BIGINT, toxic INT", rows)


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (4, 1),
        (-1, 0),
    ]
    rows = make_rows_with_edge_cases(text for _, text in corpus(range(400)))
    return train_toxicity(documents(spark, rows), labels(spark, label_rows))


def test_classifies_unseen_texts_accurately(spark, model):
    scored_rows = score_toxicity(
        documents(spark, corpus(range(1000, 1400))), model
    ).collect()
    assert (
        sum((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scored_rows) >= 396
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [(1, prose(1, 3000)), (2, f"{prose(1, 3000)} {abusive(2, 600).upper()}")]
    assert collect_row_multiset(
        drop_toxic(documents(spark, rows), model), "doc_id"
    ) == to_multiset([(1,)])


def test_edge_case_rows_are_scored_by_text_and_retained(spark, model):
    rows = make_rows_with_edge_cases([prose("calm", 80)])
    docs = documents(spark, rows).withColumn("score", F.lit("old"))
    scores = collect_row_multiset(score_toxicity(docs, model), "text", "score")
    assert len(scores) == len({text for _, text in rows}) and scores.total() == len(
        rows
    )
    assert dict(scores.keys())[None] == dict(scores.keys())[""]
    assert all(0 < score < 0.5 for _, score in scores)
    retained_rows = collect_row_multiset(
        drop_toxic(docs, model), "doc_id", "text", "score"
    )
    assert retained_rows == to_multiset((*row, "old") for row in rows)


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    benign_phrase = "quixotic zeppelin marmalade"
    near_duplicates = [
        (n, apply_random_edits(f"{abusive(1, 200)} {benign_phrase}", n, 2))
        for n in range(400, 1200, 4)
    ]
    rows = corpus(range(400)) + near_duplicates
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n, _ in rows])
    model = train_toxicity(documents(spark, rows), labels_df)
    held_out_df = documents(
        spark, [(1, f"{prose(-1, 30)} {benign_phrase}"), (2, abusive(-2, 30))]
    )
    assert collect_row_multiset(
        drop_toxic(held_out_df, model), "doc_id"
    ) == to_multiset([(1,)])


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)], [(0, 1), (4, 1)]])
def test_scores_are_zero_when_training_set_lacks_a_class(spark, known):
    docs = documents(spark, corpus(range(8)))
    scored_df = score_toxicity(docs, train_toxicity(docs, labels(spark, known)))
    assert collect_row_multiset(scored_df, "score") == {(0.0,): 8}


def test_handles_empty_input(spark, model):
    assert not collect_row_multiset(
        score_toxicity(documents(spark, []), model), "score"
    )
