"""Approximate nearest neighbour search for every document, without an all-pairs comparison.

The collection is partitioned into cells by k-means, and oversized cells are split recursively.
A document is a *member* of one cell and *probes* every cell within a margin of the nearest. The
margin is calibrated at each split to meet a recall loss budget. Each document is then compared
exactly with the members of the cells it probes. Its vector is stored and shuffled once per region
(a group of cells) rather than once per cell.

Centroids are fitted from sums over all members. When there are too many to broadcast, they are
joined to their rows with a shuffle, so the number of cells is not limited by a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from docshelf.functions import matrices as M
from docshelf.functions.scalars import deterministic_uniform
from docshelf.operators.joins import broadcast_if_small, join_lookup, union_all
from docshelf.operators.ranking import top_per_group
from docshelf.operators.vector import cells, regions
from docshelf.operators.vector.blocks import (
    BLOCK_ROWS,
    MAX_BROADCAST_SCOPES,
    block_join_by_scope,
    group_by_column,
)
from docshelf.operators.vector.centroids import score_centroids
from docshelf.operators.vector.search import Search
from docshelf.policies import DIMENSIONS
from docshelf.schemas import DOCUMENT_KEY, struct_of
from docshelf.session import checkpoint
from docshelf.sources.parquet import stage

SPLIT_ITERATIONS = 2
# A split's recall loss is estimated from TESTED_MEMBERS queries against a sample of about
# MEASURED_MEMBERS members.
TESTED_MEMBERS = 1024
MEASURED_MEMBERS = 8192
# Region capacity, in maximum-size cells: 200 MB of vectors by default.
FULL_CELLS_PER_REGION = 4


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each document's ``limit`` nearest neighbours at approximately the target ``recall``.

    The collection is partitioned into cells of about ``cell_rows`` members. Any cell with more
    than ``crowded_above`` members is split again.
    """

    limit: int = 5
    recall: float = 0.9
    crowded_above: int = BLOCK_ROWS
    cell_rows: int = 1024
    dimensions: int = DIMENSIONS
    seed: int = 0

    def run(self, documents: DataFrame) -> DataFrame:
        """Return (document, neighbour) pairs with ``hit_rank`` and exact cosine similarity."""
        num_documents = documents.count()
        # Smaller regions keep all cores busy on a small collection without affecting results.
        rows_per_task = num_documents // (
            2 * documents.sparkSession.sparkContext.defaultParallelism
        )
        max_region_rows = FULL_CELLS_PER_REGION * self.crowded_above
        region_rows = min(max(rows_per_task, self.crowded_above), max_region_rows)
        placements = self._placed(documents, num_documents, region_rows)
        # Request one extra hit, since a document may match itself.
        search = Search(
            self.limit + 1,
            ties=["neighbour_id", "neighbour_category"],
            dimensions=self.dimensions,
            decode_documents=M.float_rows,
        )
        neighbour_aliases = {
            "category_name": "neighbour_category",
            "id": "neighbour_id",
        }
        hits = search.run_in_regions(placements, neighbour_aliases, region_rows)
        neighbours = hits.where(
            "neighbour_id != id OR neighbour_category != category_name"
        )
        return top_per_group(
            neighbours, DOCUMENT_KEY, ["hit_rank"], self.limit, "hit_rank"
        ).select(
            *DOCUMENT_KEY,
            "hit_rank",
            "neighbour_category",
            "neighbour_id",
            "similarity",
        )

    def _placed(
        self, documents: DataFrame, num_documents: int, region_rows: int
    ) -> DataFrame:
        """Return one row per document and region in which it probes cells."""
        placements = self._in_one_cell(documents)
        finalized = []
        # Allow enough levels for balanced splits, plus two. Cells still oversized are tiled.
        target_cells = max(num_documents / self.cell_rows, 1)
        for level in range(
            1, math.ceil(math.log(target_cells, cells.MAX_CHILDREN)) + 3
        ):
            sizes = (
                _select_cell_members(placements)
                .groupBy("region", "cell")
                .agg(F.count("*").alias("members"))
            )
            cells_to_split = sizes.where(
                f"cell = '' OR members > {self.crowded_above:d}"
            )
            cells_to_split = broadcast_if_small(cells_to_split, MAX_BROADCAST_SCOPES)
            if cells_to_split.isEmpty():
                break
            finalized.append(
                join_lookup(placements, cells_to_split, ["region"], "left_anti")
            )
            # The per-level fractions of the recall loss budget (2/3, 2/9, ...) sum to less than 1.
            recall_loss = (1 - self.recall) * 2 / 3**level
            placements = self._split(
                placements, cells_to_split, recall_loss, region_rows
            )
        return union_all([*finalized, placements])

    def _in_one_cell(self, documents: DataFrame) -> DataFrame:
        """Normalize the valid vectors, pack them as binary and assign them to the root cell.

        Splitting cannot separate duplicate vectors, but only the first few can be returned as
        neighbours. The remaining duplicates probe cells without being members.
        """

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in M.split_batches(batches):
                valid_indices, points = M.unit_rows(batch["vectors"], self.dimensions)
                packed = M.to_binary(points.astype(np.float32))
                yield batch.select(DOCUMENT_KEY).take(valid_indices).append_column(
                    "vectors", packed
                )

        schema = "category_name STRING, id STRING, vectors BINARY"
        packed = documents.select(*DOCUMENT_KEY, "vectors").mapInArrow(
            pack_batches, schema
        )
        packed = stage(
            packed.withColumn("digest", F.xxhash64("vectors")), regions.CODEC
        )
        digests = packed.select(*DOCUMENT_KEY, "digest")
        ranked = top_per_group(
            digests, ["digest"], DOCUMENT_KEY, self.limit + 2, "copy_no"
        )
        ranked = ranked.where(F.col("copy_no") == self.limit + 2)
        cutoff_keys = ranked.select(
            "digest", F.struct(*DOCUMENT_KEY).alias("first_surplus")
        )
        cutoff_keys = broadcast_if_small(cutoff_keys, MAX_BROADCAST_SCOPES)
        is_member = "coalesce(struct(category_name, id) < first_surplus, true)"
        with_cutoff = join_lookup(packed, cutoff_keys, ["digest"], "left")
        placement_exprs = (
            "'' AS region",
            "array('') AS cells",
            f"if({is_member}, '', NULL) AS home",
        )
        return with_cutoff.selectExpr(*DOCUMENT_KEY, "vectors", *placement_exprs)

    def _split(
        self,
        placements: DataFrame,
        cells_to_split: DataFrame,
        recall_loss: float,
        region_rows: int,
    ) -> DataFrame:
        """Split cells within the ``recall_loss`` budget and reroute the rows of their regions."""
        with_counts = join_lookup(
            _select_cell_members(placements), cells_to_split.drop("region"), ["cell"]
        )
        members = with_counts.select("cell", *DOCUMENT_KEY, "vectors")
        centroids = cells.sample_centroids(members, "cell", self.cell_rows, self.seed)
        for _ in range(SPLIT_ITERATIONS):
            centroids = cells.update_centroids(
                members, centroids, "cell", self.dimensions
            )
        with_random = with_counts.withColumn(
            "draw", deterministic_uniform("cell", *DOCUMENT_KEY, F.lit(self.seed))
        )
        sample = with_random.where(f"draw <= {MEASURED_MEMBERS} / members").drop(
            *DOCUMENT_KEY
        )
        routing_fields = {
            "margin": DoubleType(),
            "region": StringType(),
            "child_region": StringType(),
        }
        calibrated = (
            union_all([centroids, sample])
            .groupBy("cell")
            .applyInArrow(
                lambda group: self._with_margin(group, recall_loss, region_rows),
                struct_of(centroids.schema, **routing_fields),
            )
        )
        affected_rows = join_lookup(placements, cells_to_split, ["region"], "left_semi")
        base_schema = placements.select(*DOCUMENT_KEY, "vectors").schema
        schema = struct_of(base_schema, places=ArrayType(regions.PLACEMENT_SCHEMA))
        routed = block_join_by_scope(
            affected_rows, checkpoint(calibrated), "region", self._routed, schema
        )
        return stage(
            routed.select(*base_schema.names, F.inline("places")), regions.CODEC
        )

    def _routed(self, block: pa.Table, centroids: pa.Table) -> pa.Table:
        """Route one region's rows to the children of its split cells, recorded in ``places``."""
        _, points = M.unit_rows(block["vectors"], self.dimensions)
        probes = regions.explode_probes(block)
        probe_tables = [
            probes.filter(
                pc.invert(pc.is_in(probes["cell"], centroids["cell"].unique()))
            )
        ]
        for cell, children in group_by_column(centroids, "cell"):
            children, cell_probes = children.sort_by("child"), probes.filter(
                pc.equal(probes["cell"], cell)
            )
            rows = cell_probes["row"].to_numpy()
            is_member = cell_probes["member"].to_numpy()
            scores = score_centroids(
                points[rows], cells.centroid_matrix(children, self.dimensions)
            )
            threshold = (
                scores.max(axis=1, keepdims=True) - children["margin"][0].as_py()
            )
            probe_indices, child_indices = np.nonzero(scores >= threshold)
            child_names = pa.array(
                [f"{cell}/{child_id}" for child_id in children["child"].to_pylist()]
            )
            is_child_member = is_member[probe_indices] & (
                scores.argmax(axis=1)[probe_indices] == child_indices
            )
            columns = [
                rows[probe_indices],
                children["child_region"].take(child_indices),
                child_names.take(child_indices),
                is_child_member,
            ]
            probe_tables.append(pa.table(columns, schema=probes.schema))
        placements = regions.collect_placements(
            pa.concat_tables(probe_tables), block.num_rows
        )
        return block.select([*DOCUMENT_KEY, "vectors"]).append_column(
            "places", placements
        )

    def _with_margin(
        self, group: pa.Table, recall_loss: float, region_rows: int
    ) -> pa.Table:
        """Return a cell's child centroids with their calibrated probe margin and regions.

        ``group`` holds the centroids and a sample of the cell's members. The children stay in the
        parent's region if the parent fits in one; otherwise they are grouped into new regions.
        """
        sample = group.filter(group["child"].is_null()).sort_by("draw")
        centroids = group.filter(group["child"].is_valid()).select(
            ["cell", "child", "vectors"]
        )
        _, points = M.float_rows(sample["vectors"], self.dimensions)
        centroids = centroids.sort_by("child")
        scores = score_centroids(
            points, cells.centroid_matrix(centroids, self.dimensions)
        )
        retained_indices = self._well_filled(scores)
        cell, region, num_members = (
            sample[name][0].as_py() for name in ("cell", "region", "members")
        )
        centroids = centroids.take(retained_indices)
        scores = scores[:, retained_indices]
        required_margins = self._margins_needed(points, scores, num_members)
        margin = np.quantile(required_margins, 1 - recall_loss, method="higher")
        parent_regions = child_regions = [region] * len(retained_indices)
        if num_members > region_rows:
            probe_mask = scores >= scores.max(axis=1, keepdims=True) - margin
            sizes = (
                np.bincount(scores.argmax(axis=1), minlength=len(retained_indices))
                * num_members
                / len(points)
            )
            child_regions = [
                f"{cell}/{region_id}"
                for region_id in regions.group_cells_into_regions(
                    probe_mask, sizes, region_rows
                )
            ]
        routing_cols = {
            "margin": [margin] * len(retained_indices),
            "region": parent_regions,
            "child_region": child_regions,
        }
        return pa.table(
            dict(zip(centroids.column_names, centroids.columns)) | routing_cols
        )

    def _margins_needed(
        self, points: np.ndarray, scores: np.ndarray, num_members: int
    ) -> np.ndarray:
        """Return the probe margin each sampled query needs to find each of its neighbours."""
        similarity = points[:TESTED_MEMBERS] @ points.T
        query_scores = scores[:TESTED_MEMBERS]
        np.fill_diagonal(similarity, -np.inf)
        # Scale k by the sampling rate: the sample holds only that fraction of the true neighbours.
        k = min(math.ceil(self.limit * len(points) / num_members), len(points) - 1)
        neighbours = np.argpartition(similarity, -k, axis=1)[:, -k:]
        neighbour_cell_scores = np.take_along_axis(
            query_scores, scores.argmax(axis=1)[neighbours], 1
        )
        return query_scores.max(axis=1, keepdims=True) - neighbour_cell_scores

    def _well_filled(self, scores: np.ndarray) -> np.ndarray:
        """Return the indices of centroids guaranteed to have more than ``limit`` members.

        This gives each member a full neighbour list. If none qualify, use the first centroid.
        """
        is_unambiguous = (
            scores >= scores.max(axis=1, keepdims=True) - cells.DISTANCE_TOLERANCE
        ).sum(axis=1) == 1
        is_large_enough = (
            np.bincount(
                scores[is_unambiguous].argmax(axis=1), minlength=scores.shape[1]
            )
            > self.limit
        )
        return (
            np.flatnonzero(is_large_enough)
            if is_large_enough.any()
            else np.zeros(1, int)
        )


def _select_cell_members(placements: DataFrame) -> DataFrame:
    return (
        placements.where("home IS NOT NULL")
        .withColumnRenamed("home", "cell")
        .drop("cells")
    )
