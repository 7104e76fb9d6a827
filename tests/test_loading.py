"""Tests for loading directories of JSON files. The malformed files are synthetic."""

import json

import pytest
from docshelf.policies import CollectionSpec, VectorPolicy
from docshelf.schemas import OFFER_FIELDS
from docshelf.sources.collection import Database
from docshelf.sources.json_files import (
    parse_documents,
    read_json_files,
)
from tests.helpers import make_df, collect_sorted

SPEC = CollectionSpec("small", vectors=VectorPolicy(dimensions=2))


def document(id_, **properties):
    return {"categoryName": "c", "id": id_} | properties


def make_files_df(spark, *files):
    rows = [
        (file_id, None if content is None else json.dumps(content))
        for file_id, content in files
    ]
    return make_df(spark, "file_id BIGINT, payload STRING", rows)


@pytest.fixture
def folder(tmp_path):
    invalid_documents = [document("a", vectors=[1]), 7, document(5), {"id": "x"}]
    files = {
        "2.json": [*invalid_documents, document("a", name="saw")],
        "10.json": [
            document("a", name="late"),
            document("b", vectors=[3, 4], tags=[None], _ts=7),
        ],
        "11.json": [],
        "12.json": document("lone"),
    }
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for name, content in files.items():
        (upload_dir / name).write_text(json.dumps(content, indent=1))
    (upload_dir / "13.json").write_text(
        json.dumps([document("cut"), document("off")])[:-9]
    )
    (upload_dir / "14.json").write_bytes(b'["\xff"]')
    return str(upload_dir)


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "database"))


def test_documents_can_be_parsed_without_loading(spark, folder):
    files_df = read_json_files(spark, folder)
    assert parse_documents(files_df).count() == 6
    named_df = parse_documents(files_df, OFFER_FIELDS).dropna(subset="name")
    assert collect_sorted(named_df, "name") == [("late",), ("saw",)]
