"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

The matrix follows Li, Yu and Koudas, "LES3", PVLDB 2021. A token is the 64-bit hash of a shingle.

1. Collapse exact duplicates into one node. Prune a node if too few of its smallest tokens occur
   elsewhere for a match to be possible, which handles most of a corpus at a quarter of the cost.
2. Partition the remaining nodes into bounded-size groups by a token that their near duplicates are
   likely to share, and store each group with the union of its tokens.
3. Use a text's overlap with that union as an upper bound on its overlap with any member. Compute
   the bound only for groups containing one of the text's rarest tokens, as no others can match.
4. Compute all overlaps for the qualifying groups by matrix multiplication. Tasks emit only a match
   count and one edge per text, never the full list of pairs.

Nothing is sampled or capped. Counting every edge is quadratic in the size of a near-duplicate
cluster. Finding only the components avoids that cost by skipping groups known to be connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.functions.scalars import hash_bucket
from docshelf.llm.corpus import (
    join_findings,
    document_key,
    select_documents,
    stage,
    stage_with_node_ids,
    text_digest,
    fetch_texts,
    text_or_empty,
)
from docshelf.llm.words import (
    sizes_to_offsets,
    ngram_hashes,
    iter_slices,
    to_list_array,
    split_words,
)
from docshelf.operators.components import connected_components
from docshelf.operators.joins import join_lookup, union_all
from docshelf.session import checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Approximate limits on texts and tokens per group. Larger groups are split.
MAX_GROUP_TEXTS = 512
MAX_GROUP_TOKENS = 1 << 18
# Extra sketch length beyond the tokens that a matching set may lack, as a fraction of the set size.
_SKETCH_MARGIN = Fraction(1, 10)
_MATMUL_BLOCK_COLUMNS = 4096


@dataclass(frozen=True)
class _SimilarityRule:
    """Shingle size and Jaccard threshold, with the pruning bounds derived from them."""

    words: int
    similarity: Fraction

    @classmethod
    def of(cls, shingle_words: int, similarity: float) -> _SimilarityRule:
        if shingle_words < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and a similarity is over 0 and at most 1"
            )
        return cls(shingle_words, Fraction(similarity).limit_denominator(10**6))

    @property
    def margin(self) -> Fraction:
        return min(_SKETCH_MARGIN, self.similarity)

    def sketch_size(self, size: int) -> int:
        return size - math.ceil(self.similarity * size) + math.ceil(self.margin * size)

    def overlap(self, size: str) -> str:
        """Return SQL for the minimum token overlap between a set of this size and any match."""
        return _ceil_product_sql(self.similarity, size)

    def sketch_overlap(self, size: str) -> str:
        """Return SQL for the minimum sketch overlap between a set of this size and any match."""
        return _ceil_product_sql(self.margin, self.overlap(size))


def _ceil_product_sql(factor: Fraction, value: str) -> str:
    return f"(({factor.numerator}L * {value} + {factor.denominator - 1}) DIV {factor.denominator})"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    max_group_texts: int = MAX_GROUP_TEXTS,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id`` to every row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is
    a single shingle. Rows match when the Jaccard similarity of their shingle sets is at least
    ``similarity``, which includes duplicate texts and rows. ``component_id`` is the smallest id in
    the connected component, or null if all its ids are null. Null or wordless texts never match.
    """
    rule = _SimilarityRule.of(shingle_words, similarity)
    texts = _distinct_texts(docs, rule)
    components = _assign_components(
        docs,
        texts,
        _find_all_edges(_find_candidates(docs, texts, rule), rule, max_group_texts),
    )
    labeled = components.withColumn("component_id", F.col("leader.doc_id"))
    return join_findings(docs, labeled.drop("leader"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    max_group_texts: int = MAX_GROUP_TEXTS,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` component, unchanged."""
    rule = _SimilarityRule.of(shingle_words, similarity)
    texts = _distinct_texts(docs, rule)
    edges = _find_spanning_edges(
        _find_candidates(docs, texts, rule), rule, max_group_texts
    )
    return select_documents(
        docs, _assign_components(docs, texts, edges).where("document = leader")
    )


def _find_all_edges(
    candidates: DataFrame, rule: _SimilarityRule, max_group_texts: int
) -> DataFrame:
    groups = checkpoint(_aggregate_groups(_assign_groups(candidates, max_group_texts)))
    return stage(
        _opened(_prune_group_pairs(groups, _candidate_group_pairs(groups), rule), rule)
    )


def _find_spanning_edges(
    candidates: DataFrame, rule: _SimilarityRule, max_group_texts: int
) -> DataFrame:
    """Find enough edges to produce the same connected components as the full edge set.

    The parts of a split group are first compared along a tree, connecting most texts in linear time.
    The resulting large components are regrouped and compared only with texts outside them.
    """
    split_nodes = _assign_groups(candidates, max_group_texts).where("parts > 1")
    if split_nodes.isEmpty():
        return _find_all_edges(candidates, rule, max_group_texts)
    split_groups = checkpoint(_aggregate_groups(split_nodes))
    components = stage(
        connected_components(
            _opened(
                _prune_group_pairs(
                    split_groups, _spanning_tree_pairs(split_groups), rule
                ),
                rule,
            )
        )
    )

    nodes = candidates.selectExpr("node", "member.document AS id", "member.size").join(
        components, "id"
    )
    component_sizes = nodes.groupBy("group_id").agg(
        F.min("node").alias("known"), _required_group_count("size", max_group_texts)
    )
    large_components = join_lookup(
        nodes, component_sizes.where("parts > 1"), ["group_id"]
    ).select("node", "known")
    labeled = candidates.drop("known").join(stage(large_components), "node", "left")
    groups = checkpoint(_aggregate_groups(_assign_groups(labeled, max_group_texts)))
    pairs = _candidate_group_pairs(groups).unionByName(_cross_component_pairs(groups))
    return union_all(
        [components, stage(_opened(_prune_group_pairs(groups, pairs, rule), rule))]
    )


def _assign_components(
    docs: DataFrame, texts: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each ``document`` with ``n_shingles``, ``n_links`` and its component's ``leader``."""
    edge_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    components = edge_counts.join(connected_components(edges), "id")
    nodes = (
        texts.withColumnRenamed("document", "id")
        .drop("sketch")
        .join(components, "id", "left")
    )
    members = join_lookup(
        docs.select(document_key(), text_digest()).distinct(), nodes, ["digest"]
    )
    return members.selectExpr(
        "document",
        "size AS n_shingles",
        "if(size = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links",
        "if(size = 0, document, coalesce(group_id, id)) AS leader",
    )


def _token_sets(text: Column, rule: _SimilarityRule, sketch_only: bool) -> Column:
    """Return the shingle set's ``size`` and sorted ``tokens`` (the smallest if ``sketch_only``)."""

    @F.arrow_udf("size BIGINT, tokens ARRAY<BIGINT>")
    def shingle_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            token_sets = list(_shingle_sets(texts, rule.words))
            selected = (
                [tokens[: rule.sketch_size(len(tokens))] for tokens in token_sets]
                if sketch_only
                else token_sets
            )
            token_lists = to_list_array(
                np.concatenate(selected),
                sizes_to_offsets([len(tokens) for tokens in selected]),
            )
            sizes = pa.array(map(len, token_sets), pa.int64())
            yield pa.StructArray.from_arrays([sizes, token_lists], ["size", "tokens"])

    return shingle_texts(text).alias("set")


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    ngrams = ngram_hashes(words.hashes, size)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < size:
            yield ngram_hashes(words.hashes[start:end], max(end - start, 1))
        else:
            tokens = np.sort(ngrams[start : end - size + 1])
            yield tokens[np.append(True, tokens[1:] != tokens[:-1])]


def _distinct_texts(docs: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Return one ``node`` per distinct text with its first ``document``, ``copies`` and ``sketch``."""
    sketches = docs.select(
        document_key(), text_digest(), _token_sets(text_or_empty(), rule, True)
    )
    return stage_with_node_ids(
        sketches.groupBy("digest").agg(
            F.min("document").alias("document"),
            F.count("*").alias("copies"),
            F.first("set.size").alias("size"),
            F.first("set.tokens").alias("sketch"),
        )
    )


def _find_candidates(
    docs: DataFrame, texts: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Return the nodes that may have a match, each with its shared ``tokens``, rarest first.

    ``probes`` is a prefix filter: matching nodes always share one of these tokens. ``anchor``, the
    blocking key, is the first probe about as frequent as the last, which skips tokens that a few
    duplicates share by chance. ``known`` is null until the node is assigned to a large component.
    """
    by_token = texts.select("node", F.explode("sketch").alias("token")).groupBy("token")
    singleton_tokens = by_token.agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    ).where("n = 1")
    sketch_sizes = texts.selectExpr(
        "node", "document", "copies", "size", "size(sketch) AS sketched"
    )
    prefiltered = sketch_sizes.join(
        singleton_tokens.groupBy("node").count(), "node", "left"
    ).where(
        f"size > 0 AND sketched - coalesce(count, 0) >= {rule.sketch_overlap('size')}"
    )
    with_text = fetch_texts(
        docs, stage(prefiltered.select("node", "document", "copies"))
    )
    shingled = with_text.select(
        "node", "document", "copies", _token_sets(F.col("text"), rule, False)
    )
    token_sets = stage(shingled.select("node", "document", "copies", "set.*"))

    node_tokens = token_sets.select("node", F.explode("tokens").alias("token"))
    shared_tokens = join_lookup(
        node_tokens, node_tokens.groupBy("token").count().where("count > 1"), ["token"]
    )
    ranked = shared_tokens.groupBy("node").agg(
        F.expr("sort_array(collect_list(struct(count, token))) AS ranked")
    )
    slack_sql = f"size(ranked) - {rule.overlap('size')}"
    candidates = ranked.join(token_sets.drop("tokens"), "node").where(
        f"{slack_sql} >= 0"
    )
    return stage(
        candidates.withColumn(
            "rarest", F.expr(f"slice(ranked, 1, int({slack_sql}) + 1)")
        ).selectExpr(
            "node",
            "struct(document, copies, size, ranked.token AS tokens) AS member",
            "rarest.token AS probes",
            "filter(rarest, r -> 2 * r.count > element_at(rarest, -1).count)[0].token AS anchor",
            "CAST(NULL AS BIGINT) AS known",
        )
    )


def _required_group_count(size: str, max_group_texts: int) -> Column:
    """Return an aggregate for the number of groups needed to meet the text and token limits."""
    group_count_sql = (
        f"greatest(count(*) / {max_group_texts}, sum({size}) / {MAX_GROUP_TOKENS})"
    )
    return F.expr(f"ceil({group_count_sql}) AS parts")


def _assign_groups(candidates: DataFrame, max_group_texts: int) -> DataFrame:
    """Assign each node a ``group`` by salting its blocking key (``family``) into ``parts`` buckets."""
    keyed = candidates.withColumn("family", F.struct("known", "anchor"))
    group_counts = keyed.groupBy("family").agg(
        _required_group_count("member.size", max_group_texts)
    )
    group_key = F.struct(
        "known", "anchor", hash_bucket(F.col("parts"), "node").alias("part")
    )
    return join_lookup(keyed, group_counts, ["family"]).withColumn("group", group_key)


def _aggregate_groups(assigned_nodes: DataFrame) -> DataFrame:
    """Build the token-group matrix: each ``group`` with its ``members`` and their ``token_union``."""
    return (
        assigned_nodes.groupBy("group")
        .agg(
            F.collect_list("member").alias("members"),
            F.collect_set("probes").alias("probes"),
        )
        .selectExpr(
            "group",
            "members",
            "array_distinct(flatten(members.tokens)) AS token_union",
            "array_distinct(flatten(probes)) AS probes",
        )
    )


def _candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Return (``asking``, ``group``) pairs that share a probe, unless both have known components."""
    group_probes = groups.select("group", F.explode("probes").alias("token"))
    query_probes = group_probes.where("group.known IS NULL").withColumnRenamed(
        "group", "asking"
    )
    return (
        query_probes.join(group_probes, "token")
        .where("asking < group")
        .drop("token")
        .distinct()
    )


def _cross_component_pairs(groups: DataFrame) -> DataFrame:
    """Pair groups sharing a probe across known components, without generating pairs within one."""
    labeled_groups = groups.where("group.known IS NOT NULL")
    group_probes = labeled_groups.select(
        "group", "group.known", F.explode("probes").alias("token")
    )
    query_probes = group_probes.selectExpr("token", "group AS asking")
    component_probes = group_probes.drop("group").distinct()
    cross_matches = join_lookup(query_probes, component_probes, ["token"]).where(
        "asking.known < known"
    )
    return (
        cross_matches.join(group_probes, ["token", "known"])
        .select("asking", "group")
        .distinct()
    )


def _spanning_tree_pairs(groups: DataFrame) -> DataFrame:
    """Pair the parts of each split group as a binary tree, and add candidate pairs between roots."""
    parent = F.expr(
        "struct(group.known, group.anchor, int(group.part DIV 2) AS part) AS asking"
    )
    tree_pairs = groups.where("group.part > 0").select(parent, "group")
    return tree_pairs.unionByName(
        _candidate_group_pairs(groups.where("group.part = 0"))
    )


def _prune_group_pairs(
    groups: DataFrame, pairs: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Return ``queries`` that pass the overlap bound and the target ``members``, per surviving pair.

    ``queries`` is null for comparisons within a group.
    """
    with_queries = join_lookup(
        pairs, groups.selectExpr("group AS asking", "members AS queries"), ["asking"]
    )
    bound_sql = (
        f"size(array_intersect(token_union, q.tokens)) >= {rule.overlap('q.size')}"
    )
    pruned = join_lookup(
        with_queries, groups.select("group", "token_union"), ["group"]
    ).selectExpr("group", f"filter(queries, q -> {bound_sql}) AS queries")
    cross_group = join_lookup(
        pruned.where("size(queries) > 0"), groups.select("group", "members"), ["group"]
    )
    within_group = groups.where("size(members) > 1 AND group.known IS NULL").select(
        "members"
    )
    return cross_group.select("queries", "members").unionByName(
        within_group, allowMissingColumns=True
    )


def _opened(qualifying: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Verify candidates by exact Jaccard similarity.

    For each comparison, return every matched text (``id``), the number of rows it matches
    (``links``) and the root of its local component (``group_id``).
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["queries"], batch["members"], strict=True)
            edge_batches = [
                _compute_edges(queries.values, members.values, rule)
                for queries, members in pairs
            ]
            if edge_batches:
                yield pa.concat_batches(edge_batches)

    output_template = qualifying.selectExpr(
        "members[0].document AS id", "members[0].document AS group_id", "0L AS links"
    )
    return qualifying.mapInArrow(verify_batches, output_template.schema)


def _compute_edges(
    queries: pa.StructArray | None, members: pa.StructArray, rule: _SimilarityRule
) -> pa.RecordBatch:
    query_nodes = members if queries is None else queries
    overlaps = _intersection_sizes(query_nodes.field("tokens"), members.field("tokens"))
    union_sizes = np.add.outer(
        query_nodes.field("size").to_numpy(), members.field("size").to_numpy()
    )
    union_sizes -= overlaps
    is_match = (
        overlaps * rule.similarity.denominator
        >= union_sizes * rule.similarity.numerator
    )
    if queries is None:
        nodes, (left, right) = members, np.nonzero(np.triu(is_match, 1))
    else:
        nodes, (left, right) = pa.concat_arrays([queries, members]), np.nonzero(
            is_match
        )
        right = right + len(queries)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    match_counts = np.zeros(len(nodes), np.int64)
    np.add.at(match_counts, src, nodes.field("copies").to_numpy()[dst])
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    matched = np.flatnonzero(match_counts)
    documents = nodes.field("document")
    columns = [
        documents.take(matched),
        documents.take(roots[matched]),
        match_counts[matched],
    ]
    return pa.record_batch(columns, ["id", "group_id", "links"])


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the ``left`` and ``right`` token sets."""
    (left_rows, left_tokens), (right_rows, right_tokens) = _build_inverted_index(
        left
    ), _build_inverted_index(right)
    common_tokens = np.intersect1d(left_tokens, right_tokens)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_tokens), _MATMUL_BLOCK_COLUMNS):
        column_tokens = common_tokens[start : start + _MATMUL_BLOCK_COLUMNS]
        a = _incidence_matrix(left_rows, left_tokens, len(left), column_tokens)
        b = _incidence_matrix(right_rows, right_tokens, len(right), column_tokens)
        overlaps += (a @ b.T).astype(np.int64)
    return overlaps


def _build_inverted_index(token_sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices and tokens, sorted by token."""
    tokens = token_sets.flatten().to_numpy()
    order = np.argsort(tokens)
    return (
        np.repeat(np.arange(len(token_sets)), token_sets.value_lengths().to_numpy())[
            order
        ],
        tokens[order],
    )


def _incidence_matrix(
    row_indices: np.ndarray,
    tokens: np.ndarray,
    num_sets: int,
    column_tokens: np.ndarray,
) -> np.ndarray:
    """Build a binary matrix where entry (i, j) is 1 if set i contains ``column_tokens[j]``."""
    token_range = slice(
        np.searchsorted(tokens, column_tokens[0]),
        np.searchsorted(tokens, column_tokens[-1], "right"),
    )
    col_indices = np.searchsorted(column_tokens, tokens[token_range])
    is_present = column_tokens[col_indices] == tokens[token_range]
    matrix = np.zeros((num_sets, len(column_tokens)), np.float32)
    matrix[row_indices[token_range][is_present], col_indices[is_present]] = 1
    return matrix
