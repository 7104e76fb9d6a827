"""Pipeline tests on a synthetic corpus that contains rows for each stage to filter out."""

import pytest

import corpus_pipeline
from docshelf.llm.corpus import stage
from tests.helpers import make_df
from tests.llm.test_toxicity import corpus
from tests.llm.texts import (
    to_multiset,
    collect_row_multiset,
    documents,
    apply_random_edits,
    prose,
)

QUESTION = prose("question", 15)
TOXIC_ROWS = corpus(range(0, 200, 4))
CLEAN_ROWS = [
    *corpus(n for n in range(200) if n % 4),
    (None, prose("no id", 40)),
    (300, None),
    (301, " "),
    (302, prose("long", 30_000)),
]
DUPLICATE_ROWS = [
    (-1, CLEAN_ROWS[0][1]),
    CLEAN_ROWS[1],
    (-2, ""),
    (None, CLEAN_ROWS[2][1]),
]
NEAR_DUPLICATE_ROWS = [
    (400, apply_random_edits(CLEAN_ROWS[-1][1], 1, 100)),
    (401, CLEAN_ROWS[3][1] + " "),
]
CONTAMINATED_ROWS = [(500, f"{prose('leak', 100)} {QUESTION}.")]


def write_tables(spark, data_dir, rows):
    labels = [(n, int(n % 4 == 0)) for n in range(150)] if rows else []
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id BIGINT, toxic INT", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = make_df(
        spark, "item_id BIGINT, text STRING", [(1, QUESTION)] if rows else []
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rows = (
        CLEAN_ROWS
        + TOXIC_ROWS
        + DUPLICATE_ROWS
        + NEAR_DUPLICATE_ROWS
        + CONTAMINATED_ROWS
    )
    data_dir = write_tables(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = to_multiset(rows)
    for (name, transform), dropped_rows in zip(
        corpus_pipeline.STAGES,
        (TOXIC_ROWS, DUPLICATE_ROWS, NEAR_DUPLICATE_ROWS, CONTAMINATED_ROWS),
    ):
        filtered_df = stage(transform(spark, docs, data_dir))
        expected -= to_multiset(dropped_rows)
        assert filtered_df.schema == docs.schema
        assert collect_row_multiset(filtered_df, "doc_id", "text") == expected, name
        docs = filtered_df


@pytest.mark.parametrize(
    "rows",
    [CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS, []],
    ids=["full", "empty"],
)
def test_pipeline_tokenizes_retained_documents(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).collect()
    assert to_multiset((row.doc_id, row.n_tokens > 0) for row in result) == to_multiset(
        (doc_id, bool((text or "").strip()))
        for doc_id, text in (CLEAN_ROWS if rows else [])
    )
    assert all(len(row.packed_ids) == 4 * row.n_tokens for row in result)
