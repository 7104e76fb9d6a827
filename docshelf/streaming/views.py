"""Materialized views that are updated incrementally from a collection's changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions.products import rating, sort_price
from docshelf.operators.catalog import (
    DEFAULT_LIMIT,
    linked_reviews,
    top_products_by_category,
)
from docshelf.operators.joins import broadcast_if_small, join_lookup, union_all
from docshelf.schemas import DOCUMENT_KEY, PRODUCT, PRODUCT_JOIN_KEY
from docshelf.sources.collection import Collection
from docshelf.sources.table import Layout, Table

CATEGORY = ["category_name"]
# Broadcast the categories to recompute only if at most this many top products were demoted.
MAX_BROADCAST_DEMOTIONS = 100_000


def _open_or_init_view_table(
    collection: Collection, path: str, initial: DataFrame, key: list[str]
) -> Table:
    """Open the view's table, populating it with ``initial`` on first use.

    The table inherits the collection's tag: ``initial`` already includes that batch, so a replay
    of it must be skipped.
    """
    layout = Layout(slices=collection.layout.slices)
    table = Table.create(collection.spark, path, initial.schema, key, layout)
    if table.version == 0:
        table.append(initial, tag=collection.tag)
    return table


class TopProducts:
    """A materialized view of the N highest-priced products in each category.

    Changed products are usually ranked against just the stored top N. A category is recomputed
    from the collection only if one of its top N drops in price or is no longer a product.
    """

    remembers = ()
    _columns = (*DOCUMENT_KEY, "doc_type", "name", "current_price")

    def __init__(
        self, collection: Collection, path: str, limit: int = DEFAULT_LIMIT
    ) -> None:
        self._collection = collection
        self._limit = limit
        self._table = _open_or_init_view_table(
            collection, path, self._ranked(collection.read()), CATEGORY
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            *CATEGORY, "price_rank", "id", "name", "current_price"
        )

    def update(self, changes: DataFrame, tag: str | None = None) -> None:
        rank_key = F.struct(F.col("doc_type").eqNullSafe(PRODUCT), sort_price())
        affected = changes.select(*CATEGORY).distinct()
        demotions = (
            self._table.read()
            .withColumn("before", rank_key)
            .join(
                changes.select(*DOCUMENT_KEY, rank_key.alias("after")),
                list(DOCUMENT_KEY),
            )
            .where("after < before")
        )
        to_recompute = broadcast_if_small(
            demotions.select(*CATEGORY), MAX_BROADCAST_DEMOTIONS
        )
        top_n = self._table.read_matching(affected).join(
            changes, list(DOCUMENT_KEY), "left_anti"
        )
        incremental = join_lookup(
            union_all([top_n, changes]), to_recompute, CATEGORY, "left_anti"
        )
        candidates = union_all(
            [incremental, self._collection.read_matching(to_recompute)]
        )
        self._table.upsert(self._ranked(candidates), clear=affected, tag=tag)

    def _ranked(self, documents: DataFrame) -> DataFrame:
        return top_products_by_category(documents.select(*self._columns), self._limit)


class ProductRatings:
    """A materialized view of each product's review count and mean rating.

    When a review changes, its previous contribution is retracted and the new one is added, so the
    cost of an update doesn't depend on how many reviews a product already has.
    """

    remembers = ("doc_type", "product_id", "stars")
    _totals = ("review_count", "rating_count", "star_total")

    def __init__(self, collection: Collection, path: str) -> None:
        initial = self._summed([self._contributions(collection.read(), "1L")])
        self._table = _open_or_init_view_table(
            collection, path, initial, list(PRODUCT_JOIN_KEY)
        )

    def read(self) -> DataFrame:
        reviewed = self._table.read().where("review_count > 0")
        mean = F.try_divide("star_total", "rating_count")
        return reviewed.withColumn("mean_stars", mean).drop("star_total")

    def update(self, changes: DataFrame, tag: str | None = None) -> None:
        new = ", ".join(self.remembers)
        old = ", ".join(f"previous.{name}" for name in self.remembers)
        signed = changes.selectExpr(
            *CATEGORY, f"stack(2, 1L, {new}, -1L, {old}) AS (sign, {new})"
        )
        # Stage the per-product deltas, since both the lookup and the new totals read them.
        deltas, cells = self._table.stage_batch(
            self._summed([self._contributions(signed, "sign")])
        )
        existing = self._table.read_matching(deltas.select(*PRODUCT_JOIN_KEY), cells)
        self._table.upsert(self._summed([existing, deltas]), tag=tag)

    def _contributions(self, documents: DataFrame, sign: str) -> DataFrame:
        """Return each review's contribution to the totals, times the SQL expression ``sign``."""
        reviews = linked_reviews(documents).withColumn("rating", rating())
        return reviews.selectExpr(
            *PRODUCT_JOIN_KEY,
            f"{sign} AS review_count",
            f"if(rating IS NULL, 0, {sign}) AS rating_count",
            f"coalesce(rating, 0) * {sign} AS star_total",
        )

    def _summed(self, dfs: list[DataFrame]) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._totals)
        return union_all(dfs).groupBy(*PRODUCT_JOIN_KEY).agg(*sums)
