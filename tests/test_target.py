"""Tests for writing documents to a rate-limited target, using a fake target and responses."""

import time
from contextlib import contextmanager, nullcontext
from pathlib import Path

import pytest

from docshelf.functions.matrices import CHUNK_ROWS
from docshelf.sources.table import Table
from docshelf.sources.target import WriteRejection, RetryPolicy, WriteAborted, send
from tests.helpers import collect_sorted

THROTTLED = WriteRejection(429)


@pytest.mark.parametrize(
    ("replies", "status", "attempts", "waits"),
    [
        ([], "loaded", 1, []),
        ([WriteRejection(429, 250)], "loaded", 2, [0.25]),
        ([WriteRejection(429, 0), WriteRejection(429, -5)], "loaded", 3, [0, 0]),
        ([THROTTLED] * 5, "loaded", 6, [1] * 5),
        ([THROTTLED] * 9, "skipped", 6, [1] * 5),
        ([WriteRejection(503)], "failed", 1, []),
        ([THROTTLED] * 5 + [WriteRejection(403)], "failed", 6, [1] * 5),
    ],
)
def test_retry_rules(replies, status, attempts, waits):
    sleep_calls, responses = [], iter(replies)
    outcome = RetryPolicy(sleep=sleep_calls.append).deliver(
        lambda _: next(responses, None), {}
    )
    assert outcome[:3] == (status, attempts, 1000 * sum(waits))
    assert sleep_calls == waits


def test_writer_exception_marks_document_as_failed():
    outcome = RetryPolicy().deliver(lambda document: document["absent"], {})
    assert (outcome.status, outcome.error) == ("failed", "KeyError('absent')")


def make_logging_target(log_path: Path, rejections: dict):
    """Return a target that appends accepted ids to a file and always rejects ``rejections`` ids."""

    @contextmanager
    def open_writer():
        with log_path.open("a", buffering=1) as file:
            yield lambda row: rejections.get(row["id"]) or print(
                row["id"] + "\n", end="", file=file
            )

    return open_writer


def documents(spark, count, tasks=1):
    range_df = spark.range(count, numPartitions=tasks)
    return range_df.selectExpr("'c' AS category_name", "string(id) AS id")


def test_reading_outcomes_and_rerunning_do_not_resend_documents(spark, tmp_path):
    target = make_logging_target(tmp_path / "log", {"3": WriteRejection(429, 1)})
    first = send(
        documents(spark, 10), target, str(tmp_path / "outcomes"), connections=3
    )
    second = send(
        documents(spark, 10), target, str(tmp_path / "outcomes"), connections=3
    )
    assert (first.loaded, first.skipped, second.loaded, second.skipped) == (9, 1, 0, 0)
    skipped_df = second.outcomes.where("status = 'skipped'")
    assert collect_sorted(skipped_df, "id", "attempts", "waited_ms", "run_no") == [
        ("3", 6, 5, 1)
    ]
    assert sorted((tmp_path / "log").read_text().split()) == list("012456789")


def test_non_retryable_error_aborts_run_and_next_run_resumes(spark, tmp_path):
    log_path = tmp_path / "log"
    outcomes_path = str(tmp_path / "outcomes")
    count = 3 * CHUNK_ROWS
    failing_target = make_logging_target(log_path, {"4": WriteRejection(500)})
    with pytest.raises(WriteAborted, match="status 500") as exc_info:
        send(documents(spark, count), failing_target, outcomes_path, slices=1)
    assert exc_info.value.key == {"category_name": "c", "id": "4"}
    assert log_path.read_text().split() == list("0123")

    report = send(
        documents(spark, count), make_logging_target(log_path, {}), outcomes_path
    )
    assert sorted(map(int, log_path.read_text().split())) == list(range(count))
    assert collect_sorted(report.outcomes.groupBy("run_no").count()) == [
        (1, 4),
        (2, count - 4),
    ]


def test_interrupted_run_preserves_committed_slices(spark, tmp_path, monkeypatch):
    outcomes_path = str(tmp_path / "outcomes")
    original_append = Table.append
    target = make_logging_target(tmp_path / "log", {})

    def fail_after_two_appends(table, *args):
        return original_append(table, *args) if table.version < 2 else 1 / 0

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "append", fail_after_two_appends)
        send(documents(spark, 100), target, outcomes_path)
    report = send(documents(spark, 100), target, outcomes_path)
    assert 30 < report.loaded < 70
    assert sorted(map(int, (tmp_path / "log").read_text().split())) == list(range(100))
    counts_per_run = collect_sorted(report.outcomes.groupBy("run_no").count())
    assert counts_per_run == [(1, 100 - report.loaded), (2, report.loaded)]


def test_non_retryable_error_stops_other_tasks(spark, tmp_path):
    stop_marker_dir = tmp_path / "stops"

    def write(row):
        """Reject the first document and block the other task until a stop marker exists."""
        if row["id"] == "0":
            return WriteRejection(500)
        deadline = time.monotonic() + 60
        while not any(stop_marker_dir.glob("[!_]*")):
            assert time.monotonic() < deadline
            time.sleep(0.05)
        return None

    documents_df = documents(spark, 8 * CHUNK_ROWS, tasks=2)
    with pytest.raises(WriteAborted, match="status 500"):
        send(documents_df, lambda: nullcontext(write), str(tmp_path), slices=1)
    assert (
        Table(spark, str(tmp_path)).read().where("status = 'loaded'").count()
        <= CHUNK_ROWS
    )
