"""Tests for PII detection and redaction. All personal data is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from docshelf.llm.pii import find_pii, redact_pii, train_pii_model
from docshelf.llm.pii_examples import (
    DEFAULT_EXAMPLE_COUNT,
    generate_synthetic_annotations,
)
from tests.llm import brute_force
from tests.llm.texts import (
    to_multiset,
    collect_row_multiset,
    documents,
    make_rows_with_edge_cases,
)

TEXT_FRAGMENTS = [
    *("a", "b.c", "@", "@", ".", ".", "-", " ", " ", "+", "(", ")", "_", "😀", "\n"),
    *(
        "0",
        "007",
        "255",
        "256",
        "1.2",
        "10.0.",
        "4111 1111",
        "4111111111111111",
        "+49 30",
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_annotations(spark))


def collect_pii_matches(spark, model, texts):
    rows = find_pii(documents(spark, list(enumerate(texts))), model).collect()
    rows.sort(key=lambda row: row.doc_id)
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.pii]
        for row in rows
    ]


def test_base_spans_match_brute_force(spark, model):
    rng = random.Random(1)
    random_texts = ("".join(rng.choices(TEXT_FRAGMENTS, k=120)) for _ in range(300))
    adjacent_pii = "😀 a@b.c_d@e.f 1.2.3.4.5.6.7.8 0000000000000000000001.0.00.9"
    rows = make_rows_with_edge_cases([adjacent_pii, *random_texts])
    docs = documents(spark, rows).withColumn("pii", F.lit("old"))
    detections = collect_row_multiset(find_pii(docs, model), "doc_id", "pii").elements()
    base_spans = to_multiset(
        (doc_id, [span[:3] for span in spans if span[3]])
        for doc_id, spans in detections
    )
    assert base_spans == to_multiset(
        (doc_id, brute_force.base_personal_data(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in base_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_model_detects_pii_missed_by_base_patterns(spark, model):
    cases = {
        "You can call me on {} after six.": ("phone", "(202) 555-0147"),
        "Please write to {} for a copy.": ("email", "robin [at] example [dot] org"),
        "Their SSN is {}, apparently.": ("ssn", "000-12-3456"),
        "I typed {} by mistake": ("card", "4111 1111 1111 1112"),
        "Seen at {} today": ("ip", "2001:db8::8a2e:370"),
        "Send it to {} soon": ("iban", "DE00 1234 5678 9012 3456 78"),
        "It is {} and nothing inside it": ("phone", "+1 (202) 555-0147"),
    }
    texts = [template.format(value) for template, (_, value) in cases.items()]
    assert collect_pii_matches(spark, model, texts) == [
        [span] for span in cases.values()
    ]


def test_card_span_excludes_preceding_number(spark, model):
    matches = collect_pii_matches(
        spark, model, ["from 10.0.0.18 4111111111111112 again"]
    )
    assert matches == [[("ip", "10.0.0.18"), ("card", "4111111111111112")]]


def test_context_and_format_prevent_false_positives(spark, model):
    texts = [
        "My mobile: 2025550147",
        "Your order 2025550147 has left",
        "Published 2021-03-14 at 12:30:45.",
        "The war of 1939-1945 cost 1 250 000 euros, pi is 3.141592653",
    ]
    assert collect_pii_matches(spark, model, texts) == [
        [("phone", "2025550147")],
        [],
        [],
        [],
    ]


def test_precision_and_recall_on_unseen_examples(spark, model):
    train_df = generate_synthetic_annotations(spark).select("text")
    held_out_df = generate_synthetic_annotations(
        spark, DEFAULT_EXAMPLE_COUNT + 1500
    ).join(train_df, "text", "left_anti")
    rows = find_pii(held_out_df, model).collect()
    expected = {(row.text, *span) for row in rows for span in row.spans}
    predicted = {(row.text, *span[:3]) for row in rows for span in row.pii}
    assert len(expected) > 500 and len(expected & predicted) >= 0.96 * max(
        len(expected), len(predicted)
    )


def test_long_repetitive_texts_do_not_hang_or_overflow(spark, model):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "y." * 100_000 + "z",
        "1.2.3.4, " * 5000,
    ]
    assert [len(spans) for spans in collect_pii_matches(spark, model, texts)] == [
        0,
        0,
        1,
        5000,
    ]


def test_redaction(spark, model):
    rows = [(1, "😀 a@example.test, call (202) 555-0147."), (2, None), (3, "")]
    assert collect_row_multiset(
        redact_pii(documents(spark, rows), model, "#"), "text"
    ) == to_multiset([("😀 #, call #.",), (None,), ("",)])


def test_redacts_every_email_in_long_document(spark, model):
    gaps = [" 😀\n" + "é" * (n * 7 % 600) + " " for n in range(3000)]
    rows = [(1, "a@example.test".join(gaps)), (2, "a@example.test" + " " * 498)]
    assert collect_row_multiset(
        redact_pii(documents(spark, rows), model, "#"), "text"
    ) == to_multiset([("#".join(gaps),), ("#" + " " * 498,)])


def test_handles_empty_training_set_or_input(spark, model):
    untrained_model = train_pii_model(generate_synthetic_annotations(spark, 0))
    assert collect_pii_matches(
        spark, untrained_model, ["10.0.0.1, (202) 555-0147"]
    ) == [[("ip", "10.0.0.1")]]
    assert not collect_row_multiset(find_pii(documents(spark, []), model), "pii")
