"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With shingles ordered rarest first, a set shares at least one of its first ``slack + 1`` with every
similar set, and ``m`` of its first ``slack + m``. Each set uses the ``m`` with the lowest estimated
cost (Wang, Li and Feng, SIGMOD 2012), and only pairs with enough prefix matches are verified.

Identical sets are deduplicated to their smallest id. Candidate sets are grouped into *cells*, keyed
by the smallest id containing one of their prefix shingles. Near-duplicates share most of their
shingles and so land in very few cells, and a set is shuffled once per cell rather than per pair.
Large cells are split into *blocks*, and a task holds at most two blocks (a *tile*) at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import prepare_lookup, doc_id, stored, sanitize_text
from tallyhouse.llm.shingle_sets import (
    SimilarityRule,
    build_ordered_sets,
    estimate_shingle_frequencies,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import skew_join

# For shingles in at most this many sets, prefix matches are counted before fetching any full set.
_RARE_SHINGLE_THRESHOLD = 8
_BLOCK_SETS = 512
_BLOCK_SHINGLES = 1 << 19
_MATRIX_COLUMNS = 4096
_STAR_EDGE_SCHEMA = "cell long, doc_id long, root long"
_PAIR_SCHEMA = "left_id long, right_id long, similarity double"


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared similarity join that exposes similar pairs and connected components.

    ``membership`` has one row per input row, with ``doc_id``, ``n_shingles`` and
    ``representative`` (the smallest id with an identical shingle set).
    """

    rule: SimilarityRule
    membership: DataFrame
    _cells: DataFrame
    _sets: DataFrame

    def pairs(self) -> DataFrame:
        """Return similar pairs of representatives: ``left_id`` < ``right_id`` and ``similarity``.

        Output can be quadratic in the size of a near-duplicate cluster; ``components`` avoids that.
        """
        rule = self.rule
        tiles = self._with_sets(
            _build_block_pairs(self._cells.withColumn("settled", lit(False)))
        )
        return tiles.applyInArrow(
            lambda tile: _find_tile_pairs(rule, tile), _PAIR_SCHEMA
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

        Identical sets are counted without pairing, but all ``pairs`` of distinct sets are computed.
        """
        is_eligible = (col("n_shingles") > 0) & isnotnull("doc_id")
        copy_counts = stored(
            self.membership.filter(is_eligible).groupBy("representative").count(),
            "copies",
        )
        edge_expr = (
            "stack(2, left_id, right_id, right_id, left_id) AS (own, representative)"
        )
        edges = stored(self.pairs(), "pairs").selectExpr(edge_expr)
        counts = (
            skew_join(edges, copy_counts, ["representative"], "inner")
            .select(col("own").alias("representative"), "count")
            .unionByName(copy_counts)
            .groupBy("representative")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        n_links = when(is_eligible, col("n_links")).otherwise(0).alias("n_links")
        joined = skew_join(
            self.membership, stored(counts, "link-counts"), ["representative"]
        )
        return joined.select("doc_id", n_links)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id)."""
        star_edges = self._spanning_stars()
        clusters = connected_components(
            star_edges.select(col("doc_id").alias("member"), col("root").alias("tie"))
        )
        clusters = stored(
            clusters.selectExpr("member AS representative", "component"), "groups"
        )
        return skew_join(self.membership, clusters, ["representative"]).select(
            "doc_id",
            "n_shingles",
            coalesce("component", "representative").alias("component_id"),
        )

    def _spanning_stars(self) -> DataFrame:
        """Build set-to-root edges with the same connected components as the similarity graph.

        Each block is first self-joined together with its cell's anchor, the set with the highest
        ``typicality``. Sets connected to the anchor are marked ``settled`` and need no further
        comparison with each other. Only the rest are then compared with every block in the cell.
        """
        anchor = max_by("doc_id", struct("typicality", -col("doc_id"))).alias("anchor")
        cell_stats = self._cells.groupBy("cell").agg(
            anchor, _block_count(lit(True)).alias("blocks")
        )
        members = skew_join(
            self._cells, stored(cell_stats, "shapes"), ["cell"], "inner"
        )
        is_anchor = col("doc_id") == col("anchor")
        n_blocks = col("blocks")
        anchor_blocks = when(is_anchor, sequence(lit(0), n_blocks - 1))
        block_members = members.withColumns(
            {
                "is_anchor": is_anchor,
                "block": explode(
                    anchor_blocks.otherwise(array(_assign_block(n_blocks)))
                ),
            }
        )
        intra_block_edges = self._stars(
            block_members.withColumn("partner", col("block"))
        )

        large_cells = members.filter(n_blocks > 1)
        if large_cells.isEmpty():
            return intra_block_edges
        anchored = (
            intra_block_edges.toDF("cell", "doc_id", "anchor")
            .distinct()
            .withColumn("met", lit(True))
        )
        large_cells = large_cells.join(
            anchored, ["cell", "doc_id", "anchor"], "left"
        ).select(
            "doc_id", "cell", "size", (is_anchor | isnotnull("met")).alias("settled")
        )
        block_pairs = _build_block_pairs(stored(large_cells, "large-cells")).withColumn(
            "is_anchor", lit(False)
        )
        return intra_block_edges.unionByName(self._stars(block_pairs))

    def _stars(self, tiles: DataFrame) -> DataFrame:
        rule = self.rule
        edges = self._with_sets(tiles).applyInArrow(
            lambda tile: _build_tile_star_edges(rule, tile), _STAR_EDGE_SCHEMA
        )
        return stored(edges, "stars")

    def _with_sets(self, tiles: DataFrame) -> GroupedData:
        tile_keys = {
            "low": least("block", "partner"),
            "high": greatest("block", "partner"),
        }
        return (
            tiles.withColumns(tile_keys)
            .join(self._sets, "doc_id")
            .groupBy("cell", *tile_keys)
        )


def jaccard_join(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> JaccardJoin:
    """Prepare a Jaccard similarity self-join of the documents.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle becomes a
    single shingle. Rows with no words or a null id match nothing. Duplicate rows are all returned.
    An id shared by several different texts gets the matches of all of them. Shingles are compared
    by 64-bit hash.
    """
    key_cols = ["doc_id", "text_hash"]
    texts = docs.select(
        doc_id(), xxhash64(sanitize_text()).alias("text_hash"), sanitize_text()
    )
    frequencies = estimate_shingle_frequencies(texts, rule)
    prefixes = stored(
        build_ordered_sets(texts, rule, frequencies, prefix_only=True), "prefixes"
    )

    is_eligible = (col("size") > 0) & isnotnull("doc_id")
    first_row = min_by(
        struct(*key_cols, "size", "slack", "shingles"), struct(*key_cols)
    ).alias("first")
    representatives = (
        prefixes.filter(is_eligible)
        .groupBy("digest")
        .agg(first_row)
        .select("digest", "first.*")
    )
    representatives = stored(representatives, "representatives")
    representative_ids = representatives.select("digest", col("doc_id").alias("first"))
    joined = skew_join(
        prefixes.select("doc_id", "size", "digest"), representative_ids, ["digest"]
    )
    membership = joined.select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_eligible, col("first"))
        .otherwise(col("doc_id"))
        .alias("representative"),
    )
    postings = stored(_select_adaptive_prefixes(representatives, rule), "postings")
    cells = stored(_assign_cell_members(postings, rule), "cells")

    candidates = cells.groupBy("doc_id").agg(F.min("matches").alias("matches"))
    candidates = stored(
        candidates.join(representatives.select(*key_cols), "doc_id"), "wanted"
    )
    candidate_texts = texts.join(prepare_lookup(candidates), key_cols).dropDuplicates(
        key_cols
    )
    sets = build_ordered_sets(candidate_texts, rule, frequencies, prefix_only=False)
    sets = stored(sets.select("doc_id", "matches", "shingles"), "sets")
    return JaccardJoin(
        rule, stored(membership, "membership"), cells.drop("matches"), sets
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Duplicate rows are reduced to one. Rows with a null id match nothing and are all kept.
    """
    clusters = jaccard_join(docs, rule).components().dropna(subset="doc_id")
    is_first = bool_or(col("doc_id") == col("component_id")).alias("is_first")
    duplicates = clusters.groupBy("doc_id").agg(is_first, count("*").alias("rows"))
    duplicates = stored(
        duplicates.filter(~col("is_first") | (col("rows") > 1)), "duplicates"
    )
    keyed_docs = docs.select(doc_id(), struct("*").alias("row"))
    deduped = keyed_docs.join(
        prepare_lookup(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("is_first").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = keyed_docs.join(
            prepare_lookup(repeated_ids), "doc_id", "left_semi"
        )
        canonical_row = max_by("row", struct("row.text")).alias("row")
        deduped = deduped.unionByName(
            repeated_docs.groupBy("doc_id").agg(canonical_row)
        )
    return deduped.select("row.*")


def _select_adaptive_prefixes(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the shared shingles in each set's cheapest prefix, with ``holders`` and ``cell``.

    Each prefix shingle costs one probe per other set containing it. At most one in ``m`` probes
    yields a candidate, which costs the set's size to verify. ``holders`` is the document frequency
    over all sets' longest prefixes, so a set that shares too few shingles from its own longest
    prefix cannot match any other set.
    """
    size = col("size")
    slack = col("slack")
    position = col("place")
    exploded = posexplode("shingles").alias("place", "shingle")
    postings = sets.select("doc_id", size, slack, exploded)
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("cell"))
        .filter(col("holders") > 1)
    )
    postings = skew_join(
        postings, stored(shared_shingles, "shared"), ["shingle"], "inner"
    )

    doc_window = Window.partitionBy("doc_id")

    def estimate_cost(matches: int) -> Column:
        other_sets = when(position < slack + matches, col("holders") - 1)
        probes = coalesce(F.sum(other_sets).over(doc_window), lit(0))
        candidates = when(
            count(other_sets).over(doc_window) >= matches, probes / matches
        ).otherwise(0)
        estimate = struct(
            (probes + candidates * size).alias("cost"), lit(matches).alias("m")
        )
        return when(slack + matches <= size, estimate)

    match_counts = {
        min(1 << bit, rule.max_matches)
        for bit in range(rule.max_matches.bit_length() + 1)
    }
    cheapest = array_min(array(*map(estimate_cost, sorted(match_counts))))
    typicality = F.sum(log("holders").cast("decimal(9,6)")).over(doc_window) / (
        slack + 1
    )
    is_candidate = count("*").over(doc_window) >= least(
        size - slack, lit(rule.max_matches)
    )
    prefix_cols = {"matches": cheapest["m"], "typicality": typicality.cast("double")}
    return (
        postings.withColumns({**prefix_cols, "may_link": is_candidate})
        .filter(col("may_link") & (position < slack + col("matches")))
        .drop("may_link")
    )


def _assign_cell_members(postings: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign candidate sets to cells.

    Every set with a frequent prefix shingle is assigned to that shingle's cell. A pair that shares
    only rare shingles needs a cell only if it has enough prefix matches, and if the shingles after
    the last match could still reach the required overlap (positional filtering).
    """
    member_cols = ["doc_id", "size", "matches", "typicality"]
    is_rare = col("holders") <= _RARE_SHINGLE_THRESHOLD
    rare_postings = postings.filter(is_rare).select(
        "shingle",
        "cell",
        *member_cols,
        (col("size") - col("place") - 1).alias("rest"),
    )

    def pair_cols(name: str) -> tuple[Column, Column]:
        return col(f"a.{name}"), col(f"b.{name}")

    max_overlap = count("*") + F.min(least(*pair_cols("rest")))
    has_enough_matches = count("*") >= least(*pair_cols("matches"))
    pair_members = [
        struct(*[f"{side}.{name}" for name in member_cols]) for side in "ab"
    ]
    candidates = (
        rare_postings.alias("a")
        .join(rare_postings.alias("b"), ["shingle", "cell"])
        .filter(col("a.doc_id") < col("b.doc_id"))
        .filter(rule.reached(least(*pair_cols("size")), *pair_cols("size")))
        .groupBy(*[column for name in member_cols for column in pair_cols(name)])
        .agg(
            F.min("cell").alias("cell"),
            (has_enough_matches & rule.reached(max_overlap, *pair_cols("size"))).alias(
                "passes"
            ),
        )
        .filter("passes")
        .select(inline(array(*pair_members)), "cell")
    )
    return candidates.unionByName(
        postings.filter(~is_rare).select(*member_cols, "cell")
    ).distinct()


def _block_count(condition: Column) -> Column:
    """Return the number of blocks needed for a cell's sets that satisfy ``condition``."""
    weight = when(
        condition, greatest("size", lit(_BLOCK_SHINGLES // _BLOCK_SETS))
    ).otherwise(0)
    return ceil(F.sum(weight) / _BLOCK_SHINGLES)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("cell", "doc_id"), n_blocks)


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each member's ``block`` with every ``partner`` block, unless both are ``settled``."""
    is_settled = col("settled")
    n_open = col("n_open")
    n_settled = col("n_settled")
    cell_stats = members.groupBy("cell").agg(
        _block_count(~is_settled).alias("n_open"),
        _block_count(is_settled).alias("n_settled"),
    )
    block = when(is_settled, n_open + _assign_block(n_settled)).otherwise(
        _assign_block(n_open)
    )
    partners = sequence(lit(0), n_open + when(is_settled, 0).otherwise(n_settled) - 1)
    cell_stats = stored(cell_stats.filter(n_open > 0), "shapes")
    return skew_join(members, cell_stats, ["cell"], "inner").select(
        "doc_id", "cell", block.alias("block"), explode(partners).alias("partner")
    )


def _compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as incidence matrix products, with a zero diagonal."""
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, columns, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[columns]
    rows = rows[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[columns[shared_mask]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    width = is_shared.sum()
    for start in range(0, width, _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, width - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, 0)
    return overlaps


def _compute_similarities(rule: SimilarityRule, tile: pa.Table) -> np.ndarray:
    """Compute a tile's Jaccard similarity matrix, with 0 for pairs that do not match."""
    sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    sizes = np.array(list(map(len, sets)))
    matches = tile["matches"].to_numpy()
    prefixes = [
        shingles[: rule.slack(len(shingles)) + m] for shingles, m in zip(sets, matches)
    ]
    is_candidate = _compute_intersection_sizes(prefixes) >= np.minimum.outer(
        matches, matches
    )
    is_candidate &= rule.reached(np.minimum.outer(sizes, sizes), sizes[:, None], sizes)

    similarities = np.zeros(is_candidate.shape)
    candidates = np.flatnonzero(is_candidate.any(axis=0))
    if len(candidates):
        overlaps = _compute_intersection_sizes([sets[index] for index in candidates])
        sizes = sizes[candidates]
        pair_indices = np.ix_(candidates, candidates)
        is_match = is_candidate[pair_indices] & rule.reached(
            overlaps, sizes[:, None], sizes
        )
        similarities[pair_indices] = (
            is_match * overlaps / (sizes[:, None] + sizes - overlaps)
        )
    return similarities


def _find_tile_pairs(rule: SimilarityRule, tile: pa.Table) -> pa.Table:
    ids, blocks, partners = (
        tile[name].to_numpy() for name in ("doc_id", "block", "partner")
    )
    similarities = _compute_similarities(rule, tile)
    is_tile_pair = (ids[:, None] < ids) & (partners[:, None] == blocks)
    left, right = np.nonzero((similarities > 0) & is_tile_pair)
    return pa.table(
        {
            "left_id": ids[left],
            "right_id": ids[right],
            "similarity": similarities[left, right],
        }
    )


def _build_tile_star_edges(rule: SimilarityRule, tile: pa.Table) -> pa.Table:
    """Map each matched set to its component's root in the tile: the anchor, or the smallest id."""
    tile = tile.sort_by([("is_anchor", "descending"), ("doc_id", "ascending")])
    adjacency = _compute_similarities(rule, tile) > 0
    members = np.flatnonzero(adjacency.any(axis=0))
    roots = np.full(len(tile), -1)
    for root in members:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    edges = tile.select(["cell", "doc_id"]).take(members)
    return edges.append_column("root", tile["doc_id"].take(roots[members]))
