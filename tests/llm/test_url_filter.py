"""Tests for URL filtering. All hosts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from docshelf.llm.jobs import URL_RULES
from docshelf.llm.url_filter import classify_urls, label_by_terms, train_url_model
from tests.helpers import make_df, collect_sorted
from tests.llm.texts import to_multiset, collect_row_multiset, documents, prose

LABELLED_URL_SCHEMA = "url STRING, blocked BOOLEAN"


def made_up(number):
    """Generate a labelled URL. Every third is blocked, using one of three patterns that no single feature covers."""
    rng = random.Random(number)
    name, page = prose(number, 2).split()
    host = f"{name}.{rng.choice(['test', 'example'])}"
    query = ""
    match number % 9:
        case 0:
            host = f"{rng.getrandbits(48):x}.test"
        case 3:
            host = f"{name}.invalid"
        case 6:
            query = "?" + "&".join(f"{key}=1" for key in "abcde")
        case 1:
            query = f"?search={page}"
    return f"https://{host}/{page}/{rng.randrange(9999)}{query}", number % 3 == 0


def pages(spark, urls):
    return documents(spark, list(enumerate(urls))).withColumnRenamed("text", "url")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(made_up, range(1500)),
        made_up(1),
        (None, True),
        ("https://a.test", None),
    ]
    return train_url_model(make_df(spark, LABELLED_URL_SCHEMA, rows))


def test_classifies_unseen_urls_accurately(spark, model):
    labels_by_url = dict(map(made_up, range(2000, 2600)))
    predictions = classify_urls(pages(spark, labels_by_url), model).collect()
    assert sum(
        (row.verdict == "block") == labels_by_url[row.url] for row in predictions
    ) >= 0.97 * len(labels_by_url)


def test_longest_matching_rule_takes_precedence_over_model(spark, model):
    cases = [
        (
            "HTTP://A.Example.NET/en/x?/de/#",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("a/b?c://org/fr/\n://net/", "org", "/fr/\n://net/", "org/fr/", "allow"),
    ]
    classified_df = classify_urls(
        pages(spark, [case[0] for case in cases]), model, URL_RULES
    )
    assert collect_row_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == to_multiset(cases)


def test_edge_case_urls_match_no_rule_and_fall_back_to_model(spark, model):
    long_path = "/" + prose(1, 30_000)
    cases = [
        *[(None, "", "")] * 2,
        ("", "", ""),
        ("example.net/en/", "", ""),
        ("https://example.net?x=/", "example.net", ""),
        ("https://example.net:80/", "example.net:80", "/"),
        ("https://Écran.planet/", "Écran.planet", "/"),
        (f"https://a.test{long_path}", "a.test", long_path),
    ]
    pages_df = pages(spark, [case[0] for case in cases]).withColumn(
        "host", F.lit("old")
    )
    classified_df = classify_urls(pages_df, model, URL_RULES)
    assert collect_row_multiset(
        classified_df, "url", "host", "path", "rule"
    ) == to_multiset((*c, None) for c in cases)
    for verdict, score in collect_row_multiset(classified_df, "verdict", "score"):
        assert verdict == ("block" if score >= model.threshold else "allow")


def test_label_by_terms_matches_whole_words_in_host(spark):
    urls = ["http://Big-CASINO7.test/", "http://roads.test/casino", None]
    labels = dict(collect_sorted(label_by_terms(pages(spark, urls))))
    assert [labels[url] for url in urls] == [True, False, False]


def test_handles_empty_training_set_or_input(spark, model):
    untrained_model = train_url_model(make_df(spark, LABELLED_URL_SCHEMA, []))
    classified_df = classify_urls(pages(spark, ["https://a.test/"]), untrained_model)
    assert collect_row_multiset(classified_df, "verdict") == to_multiset([("allow",)])
    assert not collect_row_multiset(
        classify_urls(pages(spark, []), model, URL_RULES), "verdict"
    )
