"""Compare rows with the members of many cells without replicating each vector per cell.

Cells probed by the same rows are grouped into a *region*, whose members fit in one task. Each row
is shuffled once per region. Its *placement* in that region lists the ``cells`` it probes and its
``home`` cell, if any. A task buffers the members and streams the probe rows against them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from docshelf.functions.scalars import hash_bucket
from docshelf.operators.joins import broadcast_if_small, join_lookup
from docshelf.operators.vector.blocks import (
    MAX_BROADCAST_SCOPES,
    Kernel,
    group_by_column,
)
from docshelf.schemas import struct_of

PLACEMENT_SCHEMA = struct_of(
    region=StringType(), cells=ArrayType(StringType()), home=StringType()
)
# Packed vectors lose Parquet's encodings. Lossless compression keeps them near their stored size.
CODEC = "zstd"
# Members per tile, as a multiple of the planned region size, which is only an estimate.
MEMBERS_PER_TILE = 1.5
# Probe rows per tile, as a multiple of the planned region size.
PROBE_ROWS_PER_TILE = 6
# Maximum number of rows decompressed at a time.
RUN_ROWS = 2048


def group_cells_into_regions(
    probe_matrix: np.ndarray, sizes: np.ndarray, region_rows: int
) -> np.ndarray:
    """Assign a region id to each cell, given a ``probe_matrix`` of sample rows by probed cells.

    Greedily merges the two regions that share the most rows relative to their combined size,
    until no overlapping pair fits in ``region_rows``.
    """
    probes = probe_matrix.T.astype(np.float32, order="C")
    sizes = sizes.astype(float)
    overlap = probes @ probes.T
    region_ids = np.arange(len(sizes))
    while True:
        merged_sizes = sizes[:, None] + sizes
        gain = np.triu(
            np.where(merged_sizes <= region_rows, overlap / (merged_sizes + 1), 0), 1
        )
        target, source = np.unravel_index(gain.argmax(), gain.shape)
        if not gain[target, source]:
            return region_ids
        region_ids[region_ids == source] = target
        sizes[target], sizes[source] = merged_sizes[target, source], np.inf
        probes[target] = np.maximum(probes[target], probes[source])
        overlap[target] = overlap[:, target] = probes @ probes[target]


def explode_probes(block: pa.Table) -> pa.Table:
    """Return one record per ``row`` and probed ``cell``, with its region and a membership flag."""
    cells = block["cells"].combine_chunks()
    row_indices = np.repeat(
        np.arange(block.num_rows), pc.list_value_length(cells).to_numpy()
    )
    is_member = pc.equal(cells.flatten(), block["home"].take(row_indices)).fill_null(
        False
    )
    columns = [
        row_indices,
        block["region"].take(row_indices),
        cells.flatten(),
        is_member,
    ]
    return pa.table(columns, ["row", "region", "cell", "member"])


def collect_placements(probes: pa.Table, num_rows: int) -> pa.Array:
    """Collect the list of placements for each row. The inverse of :func:`explode_probes`."""
    with_home = probes.append_column(
        "home", pc.if_else(probes["member"], probes["cell"], None)
    )
    grouped = with_home.group_by(["row", "region"], use_threads=False)
    placements = grouped.aggregate([("cell", "list"), ("home", "max")]).sort_by("row")
    fields = [
        placements[name].combine_chunks()
        for name in ("region", "cell_list", "home_max")
    ]
    offsets = np.searchsorted(
        placements["row"].to_numpy(), np.arange(num_rows + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, PLACEMENT_SCHEMA.names)
    )


def join_within_regions(
    df: DataFrame,
    kernel: Kernel,
    schema: StructType,
    region_rows: int,
    prune: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Run ``kernel(probe rows, members)`` for each cell, comparing every pair exactly once.

    ``df`` must have the placement columns and packed vectors. ``prune`` reduces each row's
    results across all cells of a tile.
    """
    key_columns = [
        name for name in df.columns if name not in (*PLACEMENT_SCHEMA.names, "vectors")
    ]
    kernel_columns = [*key_columns, "vectors"]

    def probe_members(
        block: pa.Table, members: dict[str, pa.Table]
    ) -> list[pa.RecordBatch]:
        results = [
            kernel(
                block.select(kernel_columns).take(probes["row"]),
                members[cell].select(kernel_columns),
            )
            for cell, probes in group_by_column(explode_probes(block), "cell")
            if cell in members
        ]
        if results and prune is not None:
            results = [prune(pa.concat_tables(results))]
        return [batch for table in results for batch in table.to_batches()]

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(
            chain.from_iterable(map(_iter_runs, batches)), itemgetter(0)
        ):
            members = {}
            for _, home, block in tile:
                if home is None:
                    yield from probe_members(block, members)
                else:
                    members[home] = pa.concat_tables(
                        [members.get(home, block[:0]), block]
                    )
            for cell_members in members.values():
                for batch in filter(len, cell_members.to_batches()):
                    yield from probe_members(pa.table(batch), members)

    return _partition_by_tile(
        _compress_vectors(df), key_columns, region_rows
    ).mapInArrow(join_partition, schema)


def _partition_by_tile(
    df: DataFrame, key_columns: list[str], region_rows: int
) -> DataFrame:
    """Partition and sort by tile, members first. Only oversized regions have multiple tiles."""
    grids = df.groupBy("region").agg(
        F.expr(f"INT(ceil(count(*) / {PROBE_ROWS_PER_TILE * region_rows})) AS _height"),
        F.expr(f"INT(count(home) / {MEMBERS_PER_TILE * region_rows}) + 1 AS _width"),
    )
    grids = broadcast_if_small(grids, MAX_BROADCAST_SCOPES)
    (num_tiles,) = grids.selectExpr("coalesce(sum(_height * _width), 1)").first()
    grid_position = {
        "_row": hash_bucket(F.col("_height"), *key_columns),
        "_column": hash_bucket(F.col("_width"), *key_columns),
    }
    target_tiles_sql = """explode(array_union(
        sequence(_row * _width, (_row + 1) * _width - 1),
        if(home IS NULL, array(), sequence(_column, _height * _width - 1, _width))))"""
    tile_placement = {
        "cells": F.expr("if(_tile DIV _width = _row, cells, array())"),
        "home": F.expr("if(_tile % _width = _column, home, NULL)"),
    }
    return (
        join_lookup(df, grids, ["region"])
        .withColumns(grid_position)
        .withColumn("_tile", F.expr(target_tiles_sql))
        .withColumns(tile_placement)
        .select(*df.columns, "_tile")
        # Use more partitions than tiles so that few tiles hash to the same partition.
        .repartition(3 * num_tiles, "region", "_tile")
        .sortWithinPartitions("region", "_tile", F.asc_nulls_last("home"), "cells")
    )


def _compress_vectors(df: DataFrame) -> DataFrame:
    @F.arrow_udf("binary")
    def compress(vectors: pa.Array) -> pa.Array:
        codec = pa.Codec(CODEC)
        return pa.array(
            [codec.compress(v, asbytes=True) for v in vectors.to_pylist()], pa.binary()
        )

    return df.withColumn("_bytes", F.length("vectors")).withColumn(
        "vectors", compress("vectors")
    )


def _iter_runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, str | None, pa.Table]]:
    """Yield ``(tile, home, decompressed rows)`` for consecutive rows with the same tile and home."""
    codec = pa.Codec(CODEC)
    keys = list(zip(*(batch[name].to_pylist() for name in ("region", "_tile", "home"))))
    starts = [
        i for i, key in enumerate(keys) if i % RUN_ROWS == 0 or key != keys[i - 1]
    ]
    for start, end in pairwise([*starts, len(keys)]):
        run = pa.table(batch[start:end])
        compressed = zip(run["vectors"].to_pylist(), run["_bytes"].to_pylist())
        vectors = pa.array(
            (codec.decompress(*pair, asbytes=True) for pair in compressed), pa.binary()
        )
        # Copy the rows, since a slice would keep the whole batch in memory.
        block = run.drop_columns("vectors").take(np.arange(end - start))
        yield keys[start][:2], keys[start][2], block.append_column("vectors", vectors)
