"""Exact Jaccard similarity join of documents on word shingles, using prefix trees.

Prefix filtering: two sets that meet the threshold must share a shingle in their *prefixes*, the
first shingles of each. Every shingle in two or more prefixes gets a *leader*, the document with the
fewest unshared shingles among those with it in their prefix. Each document is assigned to the group
of the leader of each of its prefix shingles. Similar documents therefore always share a group, and
a cluster of near duplicates needs few leaders however many shingles it shares. Each group is split
into blocks of bounded size, and each block is joined using a prefix tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.llm.crowds import SkewedGroupSplitter
from tickloom.llm.frames import broadcast_if_small, unused_column_name, join_results
from tickloom.llm.prefix_tree import PrefixTree
from tickloom.llm.shingles import ShingleSets, build_shingle_sets
from tickloom.llm.texts import sizes_to_offsets, offsets_to_parent_indices, run_offsets
from tickloom.sources.workspace import materialize

# Fixed per-set overhead added to its shingle count; bounds the number of small sets per block.
_SET_WEIGHT = 128


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if their sets of ``width``-word shingles meet the Jaccard ``threshold``.

    ``block_shingles`` is the size of one prefix tree, and ``task_shingles`` is the number of
    shingles counted per task, at 30 to 100 bytes each. Both affect the plan but never the result.
    """

    threshold: float = 0.8
    width: int = 5
    block_shingles: int = 1 << 17
    task_shingles: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError("the threshold must be in (0, 1] and the width positive")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def near_duplicate_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Append ``n_shingles`` and ``component_id``, the minimum id in the connected component.

    A text without words has no shingles and matches nothing. Rows that share an id are treated as
    one document, represented by one of their texts. Rows with a null id are skipped and get nulls.
    Texts are never truncated, and the threshold is inclusive. Each input row yields one output row;
    existing columns with these two names are replaced and all others pass through.
    """
    sets = build_shingle_sets(documents, rule.width, rule.task_shingles)
    components = connected_components(_SimilarityJoin(sets, rule).spanning_links())
    joined = sets.members.join(
        components, F.col("original_id") == F.col("node"), "left"
    )
    component = F.coalesce("component", "original_id").alias("component_id")
    results = broadcast_if_small(joined.select("doc_id", "n_shingles", component))
    return join_results(documents, results, {"doc_id": F.col("doc_id")})


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row with the minimum id per near-duplicate group, plus all rows with a null id."""
    row_col = unused_column_name(documents)
    packed = documents.select("doc_id", "text", F.struct("*").alias(row_col))
    deduplicated = near_duplicate_groups(packed, rule).filter("doc_id = component_id")
    n_non_null_ids, n_distinct_ids = documents.agg(
        F.count("doc_id"), F.count_distinct("doc_id")
    ).first()
    if n_distinct_ids < n_non_null_ids:
        deduplicated = deduplicated.groupBy("doc_id").agg(
            F.min_by(row_col, F.xxhash64(f"{row_col}.text")).alias(row_col)
        )
    return deduplicated.select(f"{row_col}.*").union(
        documents.filter(F.col("doc_id").isNull())
    )


def find_similar_pairs(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The pairs are ``left_id < right_id, jaccard`` between original ids, and the mapping is
    ``doc_id, n_shingles, original_id``. Exact duplicates add no pairs, but a cluster of near
    duplicates yields a quadratic number of them, which :func:`near_duplicate_groups` avoids.
    """
    sets = build_shingle_sets(documents, rule.width, rule.task_shingles)
    return _SimilarityJoin(sets, rule).all_links(), sets.members


class _SimilarityJoin:
    """Self-join over the sorted shingle sets that could have a match, grouped by leader."""

    def __init__(self, sets: ShingleSets, rule: SimilarityRule) -> None:
        self._rule = rule
        size = F.col("n_shingles")
        n_shared = F.size("shingles")
        min_overlap = F.ceil(size * rule.ratio.numerator / rule.ratio.denominator)
        self._sets = materialize(
            sets.shared.repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("frequency", "shingle")).alias("shingles"))
            .join(sets.members, "doc_id")
            .filter(n_shared >= min_overlap)
            .select("doc_id", size, F.sort_array("shingles").alias("ordered"))
            .select("doc_id", size, "ordered.frequency", "ordered.shingle")
            .toDF("doc_id", "n_shingles", "frequencies", "shingles")
        )
        # Unshared shingles sort first, so they count towards the prefix length.
        prefixes = self._sets.select(
            "doc_id",
            (size - n_shared).alias("n_own"),
            (n_shared + _SET_WEIGHT).alias("weight"),
            F.explode(
                F.slice("shingles", 1, (n_shared - min_overlap + 1).cast("int"))
            ).alias("shingle"),
        )
        leaders = prefixes.groupBy("shingle").agg(
            F.count("*").alias("n"),
            F.min(F.struct("n_own", "doc_id"))["doc_id"].alias("leader"),
        )
        assignments = prefixes.join(
            broadcast_if_small(leaders.filter("n > 1").drop("n")), "shingle"
        )
        self._seats = materialize(
            assignments.select("leader", "doc_id", "weight").distinct()
        )

    def all_links(self) -> DataFrame:
        """Return all similar pairs by probing each block with every set in its group."""
        threshold = self._rule.ratio
        schema = "left_id long, right_id long, jaccard double"

        def find_pairs(block: pa.Table) -> pa.Table:
            return _find_similar_pairs(block, threshold)

        return (
            self._against_all(self._seats, self._seats)
            .applyInArrow(find_pairs, schema)
            .distinct()
        )

    def spanning_links(self) -> DataFrame:
        """Return enough edges to produce the same connected components as all similar pairs.

        Each block is first joined with itself and the leader, which resolves most groups. Sets left
        disconnected from their leader are rehashed into new blocks for a second pass, so that a
        cluster is connected even if its leader is dissimilar. Sets in a group's largest component
        then needn't be compared with each other, so only the remaining sets probe all of its
        blocks. A group with many remaining sets is split first.
        """
        first_pass = self._within_blocks(self._seats, deal=0)
        edges = first_pass.select("doc_id", "root")
        disconnected = first_pass.filter("is_stray AND n_blocks > 1").select(
            *self._seats.columns
        )
        if not disconnected.count():
            return edges
        second_pass = self._within_blocks(disconnected, deal=1)
        components = connected_components(
            edges.union(second_pass.select("doc_id", "root"))
        )
        unresolved_leaders = broadcast_if_small(
            disconnected.select("leader").distinct()
        )
        assignments = self._seats.join(unresolved_leaders, "leader", "semi")
        component = F.coalesce("component", "doc_id").alias("component")
        labeled = assignments.join(components, F.col("doc_id") == F.col("node"), "left")
        splitter = SkewedGroupSplitter(
            self._sets, self._rule.ratio, self._rule.block_shingles
        )
        assignments = splitter.regroup(
            materialize(labeled.select(*assignments.columns, component))
        )
        forests = self._forests(
            self._against_all(_exclude_largest_component(assignments), assignments)
        )
        return components.union(forests.select("doc_id", "root"))

    def _within_blocks(self, assignments: DataFrame, deal: int) -> DataFrame:
        """Join each block with itself and its leader. ``deal`` salts the hash that forms blocks."""
        with_counts = assignments.join(
            broadcast_if_small(self._block_counts(assignments, "n_blocks")), "leader"
        )
        leader_blocks = F.when(
            F.col("doc_id") == F.col("leader"), _index_range("n_blocks")
        )
        block = F.explode(
            leader_blocks.otherwise(F.array(_hash_bucket("n_blocks", deal)))
        )
        bucketed = with_counts.withColumns({"block": block, "turn": F.lit(0)})
        return materialize(
            self._forests(
                self._filled(_assign_join_role(bucketed, stored=True, probes=True))
            )
        )

    def _forests(self, blocks: GroupedData) -> DataFrame:
        threshold = self._rule.ratio
        schema = "leader long, doc_id long, weight int, n_blocks long, root long, is_stray boolean"

        def find_components(block: pa.Table) -> pa.Table:
            return _block_connected_components(block, threshold)

        return blocks.applyInArrow(find_components, schema)

    def _block_counts(self, assignments: DataFrame, output_col: str) -> DataFrame:
        n_blocks = F.least(
            F.ceil(F.sum("weight") / self._rule.block_shingles), F.count("*")
        )
        return assignments.groupBy("leader").agg(n_blocks.alias(output_col))

    def _against_all(self, probes: DataFrame, assignments: DataFrame) -> GroupedData:
        """Pair the probes with every block of their group, in batches (``turn``) of bounded size."""
        block_counts = self._block_counts(assignments, "n_blocks")
        counts = broadcast_if_small(
            self._block_counts(probes, "n_turns").join(block_counts, "leader")
        )
        build_side = assignments.join(counts, "leader").withColumns(
            {
                "block": _hash_bucket("n_blocks"),
                "turn": F.explode(_index_range("n_turns")),
            }
        )
        probe_side = probes.join(counts, "leader").withColumns(
            {
                "block": F.explode(_index_range("n_blocks")),
                "turn": _hash_bucket("n_turns"),
            }
        )
        return self._filled(
            _assign_join_role(build_side, stored=True).unionByName(
                _assign_join_role(probe_side, probes=True)
            )
        )

    def _filled(self, assignments: DataFrame) -> GroupedData:
        return assignments.join(self._sets, "doc_id").groupBy("leader", "block", "turn")


def _exclude_largest_component(assignments: DataFrame) -> DataFrame:
    """Drop the assignments in each group's largest ``component`` by total weight."""
    largest = (
        assignments.groupBy("leader", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(F.max(F.struct("weight", "component"))["component"].alias("component"))
    )
    return materialize(
        assignments.join(broadcast_if_small(largest), ["leader", "component"], "anti")
    )


def _assign_join_role(
    assignments: DataFrame, *, stored: bool = False, probes: bool = False
) -> DataFrame:
    """Flag the sets as the build side (stored in the tree), the probe side, or both."""
    return assignments.withColumns({"stored": F.lit(stored), "probes": F.lit(probes)})


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _hash_bucket(count_col: str, deal: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(deal)), F.col(count_col))


def _find_block_matches(
    block: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rank a block's shingles in global frequency order, then build and probe its prefix tree."""
    shingles = pc.list_flatten(block["shingles"]).to_numpy()
    order = np.lexsort((shingles, pc.list_flatten(block["frequencies"]).to_numpy()))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = offsets_to_parent_indices(run_offsets(shingles[order]))
    offsets = sizes_to_offsets(pc.list_value_length(block["shingles"]).to_numpy())
    stored, probes = (
        np.flatnonzero(block[role].to_numpy()) for role in ("stored", "probes")
    )
    tree = PrefixTree(
        np.split(ranks, offsets[1:-1]), block["n_shingles"].to_numpy(), stored
    )
    return tree.similar(probes, threshold)


def _block_connected_components(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Label each set with the minimum id of its connected component within the block."""
    ids = block["doc_id"].to_numpy()
    roots = ids.copy()
    for stored, probes, _ in _find_block_matches(block, threshold):
        matched_roots = roots[np.append(probes, stored)]
        if (matched_roots != matched_roots[0]).any():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    is_disconnected = ~np.isin(roots, roots[ids == block["leader"][0].as_py()])
    columns = {name: block[name] for name in ("leader", "doc_id", "weight", "n_blocks")}
    return pa.table({**columns, "root": roots, "is_stray": is_disconnected})


def _find_similar_pairs(block: pa.Table, threshold: Fraction) -> pa.Table:
    ids = block["doc_id"].to_numpy()
    sizes = block["n_shingles"].to_numpy()
    matches = [
        np.stack(np.broadcast_arrays(*match))
        for match in _find_block_matches(block, threshold)
    ]
    left, right, overlap = np.hstack([np.empty((3, 0), np.int64), *matches])
    jaccard = overlap / (sizes[left] + sizes[right] - overlap)
    pairs = pa.table({"left_id": ids[left], "right_id": ids[right], "jaccard": jaccard})
    return pairs.filter(ids[left] < ids[right])
