"""End-to-end tests of the built-in jobs against SQL, brute-force results or held-out labels."""

import os
import re
import struct
import zlib
from hashlib import sha256

import duckdb
import pytest
from tokenizers import Tokenizer

from docshelf.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows, get_physical_plan, read_rows
from tests.llm import brute_force
from tests.llm.texts import to_multiset
from tests.test_lost_executors import lose_shuffle_files


@pytest.fixture(scope="module")
def texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL),
        (jobs.exact_copies, jobs_sql.EXACT_DUPLICATES_SQL),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["benchmark_overlap", "exact_copies", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(job(spark, data_dir).toArrow(), conn.sql(sql).to_arrow_table())


@pytest.mark.parametrize(
    ("job", "base_spans", "kinds"),
    [
        (jobs.secret_spans, brute_force.base_secrets, "assign access hex"),
        (
            jobs.personal_data_spans,
            brute_force.base_personal_data,
            "email ip card phone",
        ),
    ],
)
def test_span_reports_match_brute_force_without_python_udfs(
    spark, data_dir, texts, job, base_spans, kinds
):
    report_df = job(spark, data_dir)
    rows = report_df.collect()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert any(row.spans for row in rows)
    for row in rows:
        spans = base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        for kind in kinds.split():
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_toxicity_on_held_out_labels(spark, large_data_dir):
    rows = jobs.toxicity_scores(spark, large_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_data_dir, "labels")
    }
    confusion_matrix = to_multiset(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_assigns_every_document_to_a_shard(spark, data_dir, texts):
    rows = jobs.shard_placement(spark, data_dir, shards=8).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        texts.items()
    )
    assert {row.shard for row in rows} == set(range(8))


def test_near_duplicate_components_match_brute_force(spark, data_dir, texts):
    components_df = jobs.near_duplicate_classes(spark, data_dir)
    rows = components_df.select(
        "doc_id", "n_shingles", "n_links", "component_id"
    ).collect()
    assert to_multiset(rows) == to_multiset(
        brute_force.near_duplicates(list(texts.items()), 4, 85)
    )


@pytest.mark.parametrize("job", [jobs.near_duplicate_classes, jobs.repeated_passages])
def test_result_is_unchanged_after_executor_loss(spark, data_dir, job):
    result_df = job(spark, data_dir)
    expected = to_multiset(result_df.collect())
    lose_shuffle_files(spark)
    assert not spark._jsc.getPersistentRDDs()
    assert to_multiset(result_df.collect()) == expected


def test_url_model_blocks_abusive_hosts_without_matching_rule(spark, large_data_dir):
    rows = jobs.url_verdicts(spark, large_data_dir).collect()
    assert len(rows) == len(read_rows(large_data_dir, "pages"))
    abusive_pattern = re.compile(r"\b(ads|adult|bets|casino|pills|spam)\b")
    outcomes = to_multiset(
        (bool(abusive_pattern.search(r.host)), r.verdict)
        for r in rows
        if r.rule is None
    )
    assert set(outcomes) == {(True, "block"), (False, "allow")}


def test_token_digests_match_reference_tokenizer(spark, data_dir, texts):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )

    def compute_digests(text):
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        return len(ids), *(sha256(output).hexdigest() for output in outputs)

    expected = to_multiset(
        (doc_id, *compute_digests(text)) for doc_id, text in texts.items()
    )
    assert to_multiset(jobs.token_digests(spark, data_dir).collect()) == expected
