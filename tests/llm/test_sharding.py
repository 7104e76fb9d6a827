from collections import Counter

import pytest
from pyspark.sql import functions as F

from docshelf.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.helpers import make_df, get_physical_plan, collect_sorted
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    to_multiset,
    collect_row_multiset,
    documents,
    prose,
    make_rows_with_edge_cases,
)


def test_distributes_slots_evenly_or_by_weight():
    assert set(Counter(build_lookup_table(100)).values()) == {
        DEFAULT_SLOTS // 100,
        DEFAULT_SLOTS // 100 + 1,
    }
    assert Counter(build_lookup_table({5: 1, 9: 3}, 101)) == {5: 25, 9: 76}


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table(
        {shard: 1 for shard in reversed(range(50)) if shard != 7}
    )
    assert 7 not in after
    assert (
        sum(old not in (7, new) for old, new in zip(before, after))
        < 0.01 * DEFAULT_SLOTS
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(4, 100), (0, 101), (102, 101), ({1: 0}, 101)]
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_shard_assignments_match_lookup_table(spark):
    rows = make_rows_with_edge_cases(prose(n, 5) for n in range(300))
    docs = documents(spark, rows).withColumns(
        {"slot": F.lit("old"), "shard": F.lit("old")}
    )
    assignments = collect_row_multiset(
        assign_shards(docs, 7, slots=101), "doc_id", "text", "slot", "shard"
    )
    assert to_multiset(row[:2] for row in assignments.elements()) == to_multiset(rows)
    assert len(assignments) == len(set(rows))
    lookup_table = build_lookup_table(7, 101)
    assert all(lookup_table[slot] == shard for _, _, slot, shard in assignments)


def test_distributes_null_ids_and_colocates_rows_by_shard_key(spark):
    docs = documents(spark, [(None, prose(n, 5)) for n in range(200)])
    assert len(collect_row_multiset(assign_shards(docs, 4), "shard")) == 4
    assert len(collect_row_multiset(assign_shards(docs, 4, key=["a.b"]), "shard")) == 1


def test_uses_broadcast_join_and_partitions_output_by_shard(spark, tmp_path):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(n, prose(n, 5)) for n in range(100)])
    sharded_df = assign_shards(docs, 3)
    assert "BroadcastHashJoin" in get_physical_plan(
        sharded_df
    ) and "hashpartitioning" not in get_physical_plan(sharded_df)
    write_shards(docs, f"{tmp_path}/shards", 3)
    partition_df = spark.read.parquet(f"{tmp_path}/shards/shard=1")
    assert collect_sorted(partition_df, "doc_id", "text") == collect_sorted(
        sharded_df.where("shard = 1"), "doc_id", "text"
    )


def test_handles_empty_input(spark):
    assert not collect_row_multiset(assign_shards(documents(spark, []), 4), "shard")
