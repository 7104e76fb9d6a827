"""Tests for secret detection and redaction. All credentials are fake."""

import random

from pyspark.sql import functions as F

from docshelf.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.texts import (
    to_multiset,
    collect_row_multiset,
    documents,
    make_rows_with_edge_cases,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "Zx9/" * 10
TEXT_FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "to\u212aen",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
    ),
    *(
        "abc",
        "0123456789ab",
        "AKIA",
        "MADEUP00",
        "😀",
        "é",
        "user=",
        "https://",
        "\n\n",
    ),
]


def collect_secret_matches(spark, texts):
    rows = (
        find_secrets(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.kind, row.text[s.start : s.end], s.linked) for s in row.secrets]
        for row in rows
    ]


def test_base_spans_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = ("".join(rng.choices(TEXT_FRAGMENTS, k=150)) for _ in range(200))
    rows = make_rows_with_edge_cases(
        [
            f"😀 token = '{'ab12' * 10}' {FAKE_ACCESS_KEY_ID} token=token = abcdefg",
            *random_texts,
        ]
    )
    docs = documents(spark, rows).withColumn("secrets", F.lit("old"))
    detections = collect_row_multiset(
        find_secrets(docs), "doc_id", "secrets"
    ).elements()
    base_spans = to_multiset(
        (doc_id, [span[:3] for span in spans if span[3]])
        for doc_id, spans in detections
    )
    assert base_spans == to_multiset(
        (doc_id, brute_force.base_secrets(text)) for doc_id, text in rows
    )


def test_reports_weak_matches_with_nearby_complementary_match(spark):
    texts = [
        f"{FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY}",
        "db_user=sam\npwd=x1y",
        "postgres://db.example.test:5432 password: hunter22",
        "user=sam" + " " * 200 + "pwd=x1y",
    ]
    assert collect_secret_matches(spark, texts) == [
        [("access", FAKE_ACCESS_KEY_ID, True), ("random", FAKE_SECRET_KEY, True)],
        [("login", "user=sam", True), ("key", "pwd=x1y", True)],
        [
            ("endpoint", "postgres://db.example.test:5432", True),
            ("assign", "password: hunter22", True),
        ],
        [("login", "user=sam", True), ("key", "pwd=x1y", True)],
    ]


def test_ignores_weak_matches_without_nearby_complementary_match(spark):
    texts = [
        FAKE_SECRET_KEY,
        f"pwd=x1y {FAKE_SECRET_KEY}",
        "user=sam https://example.test",
        "user=sam\n\npwd=x1y",
        "[one]\nuser=sam\n[two]\npwd=x1y",
        "user=sam" + " " * 201 + "pwd=x1y",
    ]
    assert collect_secret_matches(spark, texts) == [[]] * len(texts)
    assert collect_secret_matches(
        spark, [f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}"]
    ) == [[("access", FAKE_ACCESS_KEY_ID, False)]]


def test_handles_long_text_with_many_matches(spark):
    texts = ["user=sam pwd=x1y " * 10_000, "a" * 1_000_000]
    assert [len(matches) for matches in collect_secret_matches(spark, texts)] == [
        20_000,
        1,
    ]


def test_redaction_merges_overlapping_spans(spark):
    rows = [
        (1, f"token={'ab12' * 10} 😀 {FAKE_ACCESS_KEY_ID}"),
        (2, None),
        (3, "nothing"),
        (4, FAKE_ACCESS_KEY_ID),
    ]
    assert collect_row_multiset(
        redact_secrets(documents(spark, rows), "#"), "doc_id", "text"
    ) == to_multiset([(1, "# 😀 #"), (2, None), (3, "nothing"), (4, "#")])


def test_handles_empty_input(spark):
    assert not collect_row_multiset(find_secrets(documents(spark, [])), "secrets")
