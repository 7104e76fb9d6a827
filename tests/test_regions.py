"""Check that vectors are shuffled once per region of cells and still join every member of their probed cells."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from docshelf.operators.vector import neighbours, regions
from tests.helpers import make_df, collect_sorted
from tests.test_vectors import normal, table


def test_staged_vectors_are_not_replicated_per_probed_cell(spark, monkeypatch):
    staged_counts = []
    original_stage = neighbours.stage

    def stage_and_count(*args):
        staged_df = original_stage(*args)
        staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(neighbours, "stage", stage_and_count)
    vectors = normal(4, 64).repeat(500, axis=0) + 0.6 * normal(2000, 64, seed=1)
    search = neighbours.NeighbourSearch(crowded_above=600, cell_rows=40, dimensions=64)
    assert search.run(table(spark, vectors)).count() == 5 * 2000
    assert max(staged_counts) < 1.2 * 2000


def test_overlapping_cells_are_grouped_up_to_region_size_limit():
    probed = np.array([[1, 0, 1, 0, 0], [1, 0, 1, 0, 1], [0, 1, 0, 1, 0]], bool)
    assert regions.group_cells_into_regions(probed, np.full(5, 10), 20).tolist() == [
        0,
        1,
        0,
        1,
        4,
    ]
    assert regions.group_cells_into_regions(probed, np.full(5, 10), 99).tolist() == [
        0,
        1,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize("region_rows", [3, 1000])
def test_row_joins_each_member_of_its_probed_cells_once(spark, region_rows):
    rows = []
    for i in range(120):
        probed_cells = ["abc"[i % 3], "bca"[i % 3], "empty"][: 1 + i % 7]
        rows.append(
            (
                "xy"[i % 2],
                probed_cells,
                probed_cells[0] if i % 5 else None,
                i,
                bytes([i] * 8),
            )
        )
    input_schema = (
        "region STRING, cells ARRAY<STRING>, home STRING, id BIGINT, vectors BINARY"
    )

    def cross_join(queries, members):
        pairs = [
            (a, b[0])
            for a in queries["id"].to_pylist()
            for b in members["vectors"].to_pylist()
        ]
        return pa.table(list(map(list, zip(*pairs))), ["id", "member"])

    output_schema = StructType.fromDDL("id BIGINT, member BIGINT")
    joined_df = regions.join_within_regions(
        make_df(spark, input_schema, rows), cross_join, output_schema, region_rows
    )
    expected = [
        (a[3], b[3]) for a in rows for b in rows if a[0] == b[0] and b[2] in a[1]
    ]
    assert Counter(collect_sorted(joined_df)) == Counter(expected)
