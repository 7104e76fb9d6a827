"""Tests for strict JSON parsing and typing, property paths, and tokens. Malformed inputs are synthetic."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import DataType, DoubleType, StringType

from docshelf.functions import json_values as J
from docshelf.naming import (
    canonical_path,
    column_name,
    path_names,
    path_step,
    property_name,
)
from docshelf.operators.schemaless import (
    extract_properties,
    find_by_paths,
    without_system_properties,
)
from docshelf.operators.tokens import with_token_expiry
from tests.helpers import make_df, collect_sorted
from tests.odd_tables import token


def make_bodies_df(spark, texts):
    return make_df(spark, "body STRING", [(text,) for text in texts])


def test_parsing_requires_exactly_one_valid_json_value(spark):
    valid = ["{}", " [1]\n", "5", "null", '"x"']
    malformed = [
        None,
        "",
        " ",
        "[1",
        "[1]]",
        "[1] x",
        "[1][2]",
        "1,2",
        "[1],[2]",
        "[1,]",
        "[NaN]",
    ]
    malformed += [
        "{'a':1}",
        "{a:1}",
        "[01]",
        '["a\nb"]',
        "\ufeff[]",
        "[1] // note",
        '"open',
    ]
    parsed_df = J.with_parsed_json(
        make_bodies_df(spark, valid + malformed), "body", "value"
    )
    assert sorted(
        row.body for row in parsed_df.where("value IS NOT NULL").collect()
    ) == sorted(valid)


def test_array_parsing_requires_a_valid_json_array(spark):
    sizes = {
        "[]": 0,
        "[null, [1], {}]": 3,
        "{}": None,
        '"[1]"': None,
        "null": None,
        "[1][2]": None,
    }
    parsed_df = J.with_parsed_json_array(make_bodies_df(spark, sizes), "body", "items")
    assert dict(parsed_df.selectExpr("body", "array_size(items)").collect()) == sizes


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        ("STRING", {'""': "", '"\\u00e9"': "é"}, ["5", "true", "[]"]),
        ("BOOLEAN", {"false": False}, ["1", '"true"']),
        ("DOUBLE", {"5": 5.0, "0.1": 0.1, "-1e-3": -0.001}, ['"5"', "true", "[5]"]),
        (
            "BIGINT",
            {"5.0": 5, "100.00": 100, "1e2": 100}
            | {str(n): n for n in (2**63 - 1, -(2**63))},
            [
                "2.5",
                "25e-1",
                str(2**63),
                "9.223372036854775808e18",
                "1e400",
                '"5"',
                "true",
            ],
        ),
        (
            "DATE",
            {'"2024-02-29"': date(2024, 2, 29)},
            [
                '"2023-02-29"',
                '"2024-2-9"',
                '"2024-02-09T00:00"',
                '"2024-02-09\\n"',
                "20240209",
            ],
        ),
        (
            "ARRAY<FLOAT>",
            {"[1, 0.5, null]": [1.0, 0.5, None]},
            ['[1, "2"]', '[1, "NaN"]', "[true]", "[[1]]", "1"],
        ),
        (
            "ARRAY<STRUCT<unit_price: DOUBLE>>",
            {
                '[{"unitPrice": 2}, null, 7, {"unitPrice": "2"}]': [
                    (2.0,),
                    None,
                    None,
                    (None,),
                ]
            },
            ['{"unitPrice": 2}'],
        ),
    ],
)
def test_extracts_typed_value_or_null_on_type_mismatch(
    spark, data_type, fitting, misfits
):
    values = fitting | dict.fromkeys([*misfits, "null"])
    expected = {f'{{"v": {text}}}': value for text, value in values.items()}
    typed_df = extract_properties(
        make_bodies_df(spark, expected), {"v": ("/v", DataType.fromDDL(data_type))}
    )
    assert dict(typed_df.collect()) == expected


def test_distinguishes_missing_null_and_wrong_type_values(spark):
    expected = {
        '{"a": {"b": 1}}': "ok",
        '{"a": {"b": "x", "b": 1}}': "ok",
        '{"a": {"b": 1, "b": null}}': "null",
        '{"a": {"b": "1"}}': "wrong_type",
        '{"a": {"B": 1}}': "missing",
        '{"a": [{"b": 1}]}': "missing",
        '{"a.b": 1}': "missing",
        "[1]": "missing",
    }
    properties = {"b": ("/a/b", DoubleType())}
    typed_df = extract_properties(
        make_bodies_df(spark, expected), properties, {"state": "b"}
    )
    assert dict(typed_df.select("body", "state").collect()) == expected


def test_supports_empty_and_special_character_property_names(spark):
    body = """{"": {"in/out": {"it's ${x} \\\\": "found"}}}"""
    path = '''/""/"in/out"/"it's ${x} \\"'''
    typed_df = extract_properties(
        make_bodies_df(spark, [body]), {"v": (path, StringType())}
    )
    assert typed_df.first().v == "found"


def test_find_by_paths_matches_only_the_same_json_type(spark):
    documents_df = make_bodies_df(
        spark, ['{"n": 1}', '{"n": 1.0}', '{"n": "1"}', '{"n": true}']
    )
    assert find_by_paths(documents_df, {"/n": 1}).count() == 2
    assert collect_sorted(find_by_paths(documents_df, {"/n": "1"})) == [('{"n": "1"}',)]
    assert collect_sorted(find_by_paths(documents_df, {"/n": True})) == [
        ('{"n": true}',)
    ]


def test_stripping_system_properties_is_idempotent(spark):
    first_pass_df = without_system_properties(
        make_bodies_df(spark, ['{"_a": 1, "b_": null, "c": {"_d": 2}}'])
    )
    second_pass_df = without_system_properties(first_pass_df.select("body"))
    assert collect_sorted(first_pass_df) == [
        (["b_", "c"], 1, '{"b_":null,"c":{"_d":2}}')
    ]
    assert collect_sorted(second_pass_df) == [
        (["b_", "c"], 0, '{"b_":null,"c":{"_d":2}}')
    ]


@given(st.lists(st.none() | st.text().filter(lambda name: '"' not in name)))
def test_path_segments_round_trip(names):
    assert path_names("".join(map(path_step, names))) == names


def test_converts_between_json_and_column_names():
    assert [property_name(name) for name in ("category_name", "_ts")] == [
        "categoryName",
        "_ts",
    ]
    assert [column_name(path) for path in ("/specs/widthCm", "/_ts")] == [
        "specs_width_cm",
        "_ts",
    ]
    assert canonical_path('/"_etag"/a b/[]') == '/_etag/"a b"/[]'


def test_token_expiry(spark):
    # All tokens are synthetic and unsigned.
    expected = {
        token(b'{"exp":1700000000,"s":"???>>>~"}'): ("ok", 1700000000),
        "h.eyJleHAiOjB9": ("ok", 0),
        "h.eyJleHAiOjEwfQ==.s.more": ("ok", 10),
        token(b'{"exp":1,"exp":2}'): ("ok", 2),
        token(b'{"exp":"5"}'): ("ok", None),
        token(b'{"exp":null}'): ("missing_exp", None),
        token(b'{"Exp":5,"a":{"exp":5}}'): ("missing_exp", None),
        token(b'{"exp":5} trailing'): ("bad_payload", None),
        token(b'{"exp":5,"n":"\xff"}'): ("bad_payload", None),
        token(b"[5]"): ("bad_payload", None),
        "h.eyJle HAiOjB9": ("bad_payload", None),
        "h..s": ("bad_payload", None),
        "nodots": ("bad_format", None),
        None: ("bad_format", None),
    }
    rows = with_token_expiry(make_bodies_df(spark, expected), "body").collect()
    assert {row.body: (row.status, row.expires_on) for row in rows} == expected
