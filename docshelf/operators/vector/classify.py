"""Nearest-centroid classifier that suggests the category with the most similar mean embedding.

The model is a table with one row per category. Each centroid comes from a plain sum of vectors, so
a training document's contribution can be subtracted exactly for leave-one-out scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions.matrices import split_batches, unit_rows
from docshelf.operators.vector import sums
from docshelf.operators.vector.search import Search
from docshelf.policies import DIMENSIONS
from docshelf.schemas import DOCUMENT_KEY

# This similarity margin over the second-best category gives a confidence of 0.76.
CONFIDENT_MARGIN = 0.1


def train_category_model(
    documents: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Compute the centroid of each category.

    Each row holds the category (``label``), its document count (``examples``), its mean vector
    (``vectors``) and that vector's norm (``mean_length``).
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, sums.SUM_CHUNK_ROWS):
            valid_indices, points = unit_rows(batch["vectors"], dimensions)
            if len(valid_indices):
                labels = batch["category_name"].take(valid_indices).dictionary_encode()
                num_labels = len(labels.dictionary)
                segments = sums.to_segments(
                    sums.group_totals(labels.indices.to_numpy(), points, num_labels)
                )
                label_indices = np.repeat(
                    np.arange(num_labels), segments.num_rows // num_labels
                )
                yield segments.append_column(
                    "label", labels.dictionary.take(label_indices)
                )

    labelled = documents.select("category_name", "vectors").where(
        "category_name IS NOT NULL"
    )
    partial_sums = labelled.mapInArrow(
        compute_partial_sums, f"{sums.SEGMENT_COLUMNS}, label STRING"
    )
    mean_expr = f"transform(slice(total, 1, {dimensions:d}), x -> x / {sums.FIXED_POINT_SCALE} / examples)"
    return (
        sums.sum_segments(partial_sums, ["label"])
        .groupBy("label")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(strip, numbers))).numbers) AS total"
            )
        )
        .withColumn("examples", F.col("total")[dimensions])
        .withColumn("mean", F.expr(mean_expr))
        .selectExpr(
            "label",
            "examples",
            "sqrt(aggregate(mean, 0D, (squares, x) -> squares + x * x)) AS mean_length",
            "CAST(mean AS ARRAY<FLOAT>) AS vectors",
        )
    )


def suggest_categories(
    documents: DataFrame,
    model: DataFrame,
    trained_on: bool,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Predict a ``suggested_category`` for each document, with a ``confidence`` from 0 to 1.

    ``agrees`` is true if the prediction matches the current category. If the model was trained on
    these documents, pass ``trained_on=True`` to use leave-one-out scoring.
    """
    # Leave-one-out can only lower the score of the document's own category, so the top three
    # candidates always contain the final top two.
    search = Search(3, ties=["label"], dimensions=dimensions)
    hits = search.run_on_few(
        documents.select(*DOCUMENT_KEY, "vectors"), model, DOCUMENT_KEY
    )
    if trained_on:
        # Derive cos(x, S - x) from cos(x, S) and |S|, for unit vector x and category sum S.
        leave_one_out_expr = """CASE WHEN examples > 1 THEN try_divide(
            similarity * length - 1,
            sqrt(greatest(length * length - 2 * similarity * length + 1, 0))) END"""
        hits = hits.withColumn("length", F.expr("mean_length * examples")).withColumn(
            "similarity",
            F.expr(f"if(label = category_name, {leave_one_out_expr}, similarity)"),
        )
    candidates_expr = """sort_array(collect_list(struct(-similarity AS distance, label))
        FILTER (WHERE similarity IS NOT NULL)) AS best"""
    margin_expr = "coalesce(get(best, 1).distance, 1) - get(best, 0).distance"
    return (
        hits.groupBy(*DOCUMENT_KEY)
        .agg(F.expr(candidates_expr))
        .selectExpr(
            *DOCUMENT_KEY,
            "get(best, 0).label AS suggested_category",
            f"coalesce(tanh(({margin_expr}) / {CONFIDENT_MARGIN}), 0) AS confidence",
            "coalesce(get(best, 0).label = category_name, false) AS agrees",
        )
    )
