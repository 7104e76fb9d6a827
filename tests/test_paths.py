"""Tests for flattening documents under an indexing policy and for lookups on the resulting paths."""

import json

import pytest
from pyspark.sql import functions as F

from docshelf.operators import lookups
from docshelf.operators.paths import flatten_bodies, flatten_columns, is_indexed
from docshelf.plans.schemaless import INDEXING_POLICY
from docshelf.plans.schemaless_sql import DOCUMENTS_MATCHING_ANY_PROBE
from docshelf.policies import PathPolicy
from docshelf.schemas import OPEN_DOCUMENT, TABLES
from docshelf.sources.parquet import read_input
from tests.helpers import assert_same_rows, make_df, collect_sorted, run_sql

BODY = {"a": 1, "ab": 1, "b": {"c": 1, "d": {"e": 1}}, "l": [{"x": 1, "y": 1}]}
ALL_PATHS = {"/a", "/ab", "/b/c", "/b/d/e", "/l/[]/x", "/l/[]/y"}


def documents(spark, *bodies):
    return make_df(
        spark, OPEN_DOCUMENT, [("c", str(i), body) for i, body in enumerate(bodies)]
    )


@pytest.mark.parametrize(
    ("included", "excluded", "paths"),
    [
        (["/*"], ["/a/*"], ALL_PATHS - {"/a"}),
        (["/*"], ['/"a"/?', "/b/?"], ALL_PATHS - {"/a"}),
        (["/*", "/b/d/e/?"], ["/b/*"], ALL_PATHS - {"/b/c"}),
        (["/l/[]/x/?", "/b/d/*"], ["/*"], {"/l/[]/x", "/b/d/e"}),
        (["/a/?", "/b/*"], ["/a/*", "/b/*"], {"/a"}),
        ([], [], set()),
    ],
)
def test_most_specific_pattern_takes_precedence(spark, included, excluded, paths):
    policy = PathPolicy(tuple(included), tuple(excluded))
    schemaless_df = documents(spark, json.dumps(BODY))
    typed_df = schemaless_df.select(
        F.from_json("body", F.schema_of_json(json.dumps(BODY))).alias("all")
    )
    all_paths_df = flatten_bodies(schemaless_df, PathPolicy())
    for flattened_df in (
        flatten_bodies(schemaless_df, policy),
        flatten_columns(typed_df.select("all.*"), policy, key=["a"]),
        all_paths_df.where(is_indexed(F.col("property_path"), policy)),
    ):
        assert sorted(row.property_path for row in flattened_df.collect()) == sorted(
            paths
        )


def test_pattern_without_wildcard_suffix_raises(spark):
    with pytest.raises(ValueError, match="ends in"):
        flatten_bodies(documents(spark), PathPolicy(excluded=("/a",)))


def test_flatten_bodies_handles_edge_cases(spark):
    # Synthetic inputs: very deep nesting, a duplicate key, an unpaired surrogate, and non-objects.
    deeply_nested = '{"a":' + "[" * 300 + '"x"' + "]" * 300 + "}"
    texts = [
        deeply_nested,
        '{"a":"x","a":"y"}',
        '{"a":"\\ud800"}',
        '{"a":NaN}',
        "[1]",
        None,
    ]
    bodies_df = documents(spark, *texts)
    actual = collect_sorted(
        flatten_bodies(bodies_df, PathPolicy()), "id", "property_path", "string_value"
    )
    assert actual == [
        ("0", "/a" + "/[]" * 300, "x"),
        ("1", "/a", "y"),
        ("2", "/a", "?"),
    ]


@pytest.mark.parametrize("broad_above", [0, 4])
def test_broad_conditions_are_counted_exactly(spark, odd_dir, broad_above):
    paths_df = flatten_bodies(read_input(spark, odd_dir, "open_docs"), INDEXING_POLICY)
    matched_df = lookups.match_any(
        paths_df, read_input(spark, odd_dir, "path_probes"), broad_above
    )
    assert_same_rows(
        matched_df.toArrow(), run_sql(odd_dir, DOCUMENTS_MATCHING_ANY_PROBE)
    )


def test_shared_condition_does_not_cause_join_explosion(spark):
    count = 50_000
    body_expr = "to_json(struct(true AS shared, id AS own)) AS body"
    documents_df = spark.range(count).selectExpr(
        "'c' AS category_name", "string(id) AS id", body_expr
    )
    conditions_expr = (
        "stack(2, '/shared', 'boolean', 'true', '/own', 'number', string(id))"
    )
    probes_df = (
        spark.range(count)
        .selectExpr("id", conditions_expr)
        .toDF(*TABLES["path_probes"].names)
    )
    paths_df = flatten_bodies(documents_df, PathPolicy())
    assert collect_sorted(
        lookups.match_any(paths_df, probes_df).groupBy("lookups").count()
    ) == [(count, count)]
    matched_df = lookups.match_all(paths_df, probes_df).where(
        "documents = 1 AND first_id = lookup_id"
    )
    assert matched_df.count() == count


def test_probes_on_unindexed_paths_are_rejected(spark):
    paths = [
        "/_etag",
        "/vectors",
        "/vectors/[]",
        "/_etag/a",
        "/vectors2",
        "/a/vectors",
        None,
    ]
    probes_df = make_df(spark, TABLES["path_probes"], [(1, path) for path in paths])
    rejected_df = lookups.find_unindexed_probes(probes_df, INDEXING_POLICY)
    assert sorted(row.property_path for row in rejected_df.collect()) == paths[:3]
