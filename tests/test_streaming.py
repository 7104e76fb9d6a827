"""Streams that are stopped at awkward moments, fed late and repeated rows, and restarted."""

import itertools
import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from docshelf.operators.lookups import match_any
from docshelf.operators.vector.quantize import Codebook
from docshelf.operators.writes import KEYLESS_CHANGES, merge, with_change_id
from docshelf.policies import CATALOG
from docshelf.schemas import CATALOG_DOCUMENT, TABLES, struct_of
from docshelf.sources.collection import Database
from docshelf.streaming.batches import run_available_now, for_each_batch, replay
from docshelf.streaming.ingest import keep_merging
from docshelf.streaming.vectors import (
    open_code_table,
    keep_encoding,
    keep_matching,
    open_match_table,
)
from docshelf.streaming.views import ProductRatings, TopProducts
from docshelf.streaming.write_rates import (
    keep_counting,
    open_rate_table,
    compute_write_rates,
)
from tests.helpers import make_df, collect_sorted, count_scanned_rows

CHANGE_SCHEMA = struct_of(TABLES["catalog_changes"], TABLES["vector_changes"])


def write(change_id, id_, ts, **columns):
    envelope = {"change_id": change_id, "received_at": datetime(1970, 1, 1, 2)}
    return (
        envelope | {"category_name": "c", "id": id_, "_ts": ts, "_etag": "e"} | columns
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Lands some changes, then starts the job from its checkpoint and lets it catch up."""
    inbox = str(tmp_path / "inbox")

    def run(job, *changes):
        if changes:
            make_df(spark, CHANGE_SCHEMA, list(changes)).write.mode("append").parquet(
                inbox
            )
        stream = spark.readStream.schema(CHANGE_SCHEMA).parquet(inbox)
        run_available_now(job(stream), str(tmp_path / "checkpoint"))

    return run


def patch_to_fail_once(monkeypatch, owner, method, after):
    """Make the next call of a method fail, before or after it has done its work."""
    original = getattr(owner, method)
    calls = itertools.count()

    def patched(*arguments, **options):
        if next(calls):
            return original(*arguments, **options)
        if after:
            original(*arguments, **options)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(owner, method, patched)
    return pytest.raises(StreamingQueryException, match="stopped by the test")


@pytest.mark.parametrize("after", [False, True])
def test_views_survive_a_stop_around_their_update(
    spark, tmp_path, deliver, monkeypatch, after
):
    stored = [
        write(None, id_, 1, doc_type="product", current_price=ord(id_))
        for id_ in "abcd"
    ]
    stored += [
        write(None, id_, 1, doc_type="review", product_id="a", stars=1) for id_ in "rs"
    ]
    documents = with_change_id(make_df(spark, CATALOG_DOCUMENT, stored))
    collection = Database(spark, str(tmp_path)).store(CATALOG, documents)
    ranking = TopProducts(collection, str(tmp_path / "ranking"), limit=2)
    ratings = ProductRatings(collection, str(tmp_path / "ratings"))

    def job(stream):
        return keep_merging(stream, collection, [ratings, ranking])

    moved = write(1, "r", 5, doc_type="review", product_id="b", stars=4)
    cheaper = write(2, "d", 5, doc_type="product", current_price=1)
    with patch_to_fail_once(monkeypatch, ratings, "update", after):
        deliver(job, moved, cheaper, write(3, None, 5))
    stale = write(4, "d", 2, doc_type="product", current_price=999)
    deliver(job, moved, stale, write(3, None, 5), write(5, "c", 5, doc_type="question"))

    assert collect_sorted(ranking.read(), "price_rank", "id") == [(1, "b"), (2, "a")]
    assert collect_sorted(ratings.read()) == [
        ("c", "a", 1, 1, 1.0),
        ("c", "b", 1, 1, 4.0),
    ]
    assert collect_sorted(collection.quarantined(KEYLESS_CHANGES), "change_id") == [
        (3,)
    ]


def test_a_view_added_during_a_stop_does_not_count_the_replayed_batch_twice(
    spark, tmp_path, deliver, monkeypatch
):
    nothing = with_change_id(make_df(spark, CATALOG_DOCUMENT, []))
    collection = Database(spark, str(tmp_path)).store(CATALOG, nothing)
    review = write(1, "r", 1, doc_type="review", product_id="a", stars=4)
    with patch_to_fail_once(monkeypatch, collection, "upsert", after=True):
        deliver(lambda stream: keep_merging(stream, collection), review)
    ratings = ProductRatings(collection, str(tmp_path / "ratings"))
    deliver(lambda stream: keep_merging(stream, collection, [ratings]))
    assert collect_sorted(ratings.read()) == [("c", "a", 1, 1, 4.0)]


def test_a_group_that_empties_leaves_the_views(spark, tmp_path, deliver):
    stored = [write(None, "a", 1, doc_type="product")]
    stored += [write(None, "r", 1, doc_type="review", product_id="a")]
    documents = with_change_id(make_df(spark, CATALOG_DOCUMENT, stored))
    collection = Database(spark, str(tmp_path)).store(CATALOG, documents)

    def views():
        kinds = (TopProducts, ProductRatings)
        return [kind(collection, str(tmp_path / kind.__name__)) for kind in kinds]

    assert [view.read().count() for view in views()] == [1, 1]
    untyped = write(1, "a", 2), write(2, "r", 2)
    deliver(lambda rows: keep_merging(rows, collection, views()), *untyped)
    assert [view.read().count() for view in views()] == [0, 0]


def test_ratings_read_the_applied_changes_once(spark, tmp_path):
    stored = [write(None, "r", 1, doc_type="review", product_id="a", stars=4)]
    documents = with_change_id(make_df(spark, CATALOG_DOCUMENT, stored))
    collection = Database(spark, str(tmp_path)).store(CATALOG, documents)
    ratings = ProductRatings(collection, str(tmp_path / "ratings"))
    reviews = [
        write(no, str(no), 2, doc_type="review", product_id="a") for no in range(1000)
    ]
    applied = merge(
        collection, make_df(spark, CHANGE_SCHEMA, reviews), ratings.remembers
    ).applied
    assert count_scanned_rows(spark, lambda: ratings.update(applied)) < 1100
    assert collect_sorted(ratings.read()) == [("c", "a", 1001, 1, 4.0)]


def test_ratings_take_unlinked_unrated_repeated_and_stale_reviews(
    spark, tmp_path, deliver
):
    def review(change_id, id_, ts, product_id, stars):
        return write(
            change_id, id_, ts, doc_type="review", product_id=product_id, stars=stars
        )

    stored = [review(None, "r", 1, "a", 2), review(None, "s", 1, None, 5)]
    documents = with_change_id(make_df(spark, CATALOG_DOCUMENT, stored))
    collection = Database(spark, str(tmp_path)).store(CATALOG, documents)
    ratings = ProductRatings(collection, str(tmp_path / "ratings"))

    def job(stream):
        return keep_merging(stream, collection, [ratings])

    deliver(job, review(1, "r", 0, "a", 5), review(2, None, 9, "a", 5))
    deliver(job, write(3, "a", 2, doc_type="product"))
    assert collect_sorted(ratings.read()) == [("c", "a", 1, 1, 2.0)]
    edits = [review(4, "r", 2, None, 2), review(5, "s", 2, "a", 5)]
    unrated = [review(6, "t", None, "a", None), review(7, "u", 2, "", 6)]
    deliver(job, *(edits + unrated) * 2)
    assert collect_sorted(ratings.read()) == [
        ("c", "", 1, 0, None),
        ("c", "a", 2, 1, 5.0),
    ]


def test_an_old_vector_cannot_revive_a_spoiled_one(
    spark, tmp_path, deliver, monkeypatch
):
    codes = open_code_table(spark, str(tmp_path / "codes"))

    def job(stream):
        return keep_encoding(stream, codes, Codebook(np.eye(2, dtype=np.float32)[None]))

    with patch_to_fail_once(monkeypatch, codes, "upsert", after=True):
        deliver(job, write(1, "a", 5, vectors=[0, 0]), write(2, "b", 5, vectors=[1, 0]))
    deliver(job, write(3, "a", 4, vectors=[1, 0]), write(4, "b", 5, vectors=[0, 9]))
    assert collect_sorted(codes.read(), "id", "change_id", "code") == [
        ("a", 1, None),
        ("b", 4, b"\x01"),
    ]


def test_each_match_is_emitted_once(spark, tmp_path, deliver, monkeypatch):
    matches = open_match_table(spark, str(tmp_path / "matches"))
    saved = [(1, None, None, [1, 0]), (2, "x", None, [1, 0])]
    searches = make_df(spark, TABLES["vector_queries"], saved)

    def job(stream):
        return keep_matching(stream, searches, matches, 0.6, dimensions=2)

    on_the_line = write(7, "a", 1, vectors=[3, 4])
    with patch_to_fail_once(monkeypatch, matches, "append", after=True):
        deliver(job, on_the_line, on_the_line, write(8, "b", 1, vectors=[1, 2]))
    deliver(job, on_the_line, write(9, "a", 0, vectors=[1, 0]))
    found = collect_sorted(matches.read(), "query_id", "change_id", "similarity")
    assert found == [(1, 7, 0.6), (1, 9, 1.0)]


def test_late_and_repeated_writes_count_once_in_their_hour(
    spark, tmp_path, deliver, monkeypatch
):
    rates = open_rate_table(spark, str(tmp_path / "rates"))

    def job(stream):
        return keep_counting(stream, rates)

    deliver(job, write(1, "a", 3600), write(2, "a", 10**9))
    with patch_to_fail_once(monkeypatch, rates, "upsert", after=True):
        deliver(job, write(1, "a", 3600), write(3, "a", 3599), write(4, "b", 7199))
    deliver(job)
    counted = sorted(
        collect_sorted(rates.read(), "window_start", "writes", "late_writes")
    )
    assert counted == [(0, 1, 1), (3600, 2, 0), (999_997_200, 1, 0)]
    assert collect_sorted(
        compute_write_rates(spark.read.parquet(f"{tmp_path}/inbox"))
    ) == collect_sorted(rates.read())


def test_a_replay_delivers_every_row_once_in_order_of_arrival(spark, tmp_path):
    days = [(day, datetime(2025, 1, day)) for day in (1, 2, 5, 9)]
    log = make_df(spark, "day INT, at TIMESTAMP_NTZ", days)
    batches = {}

    def remember(batch, tag):
        batches[tag] = sorted(row.day for row in batch.collect())

    replay(log, "at", lambda stream: for_each_batch(stream, remember), str(tmp_path))
    assert list(batches.values()) == [[1, 2], [5], [9]]
    assert len({tag.split("/")[0] for tag in batches} - {"None"}) == 1
