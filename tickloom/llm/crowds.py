"""Split skewed groups of sets that share shingles but are not similar, such as filled-in templates.

Joining a skewed group would replicate every set to every block. However, two similar sets share not
only a first shingle but also a second soon after it, and so on, as the similarity threshold limits
how many they can skip. A skewed group is therefore split recursively, like a trie, by the next
shingle each set could share, as long as this reduces shuffle volume. Shingles that always co-occur
are treated as a single step, called a *bundle*.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import broadcast_if_small
from tickloom.sources.workspace import materialize

# A group is skewed if joining it would replicate its sets more than this many times.
_MAX_COPIES = 4


@dataclass(frozen=True)
class SkewedGroupSplitter:
    """Operates on assignments ``leader, doc_id, weight, component``; ``leader`` is the group key."""

    sets: DataFrame
    ratio: Fraction
    block_weight: int

    def regroup(self, assignments: DataFrame) -> DataFrame:
        """Split skewed groups if it lowers the cost. Similar sets in a group still share a group."""
        skewed_groups = materialize(self._crowds(assignments))
        (cost,) = skewed_groups.agg(F.sum("cost")).first()
        if cost is None:
            return assignments
        members = (
            assignments.join(broadcast_if_small(skewed_groups), "leader", "semi")
            .drop("leader")
            .distinct()
        )
        regrouped = materialize(
            self._descend(materialize(members)).select(*assignments.columns)
        )
        (new_cost,) = self._costs(regrouped).agg(F.sum("cost")).first()
        if (new_cost or 0) >= cost:
            return assignments
        return materialize(
            assignments.join(
                broadcast_if_small(skewed_groups), "leader", "anti"
            ).unionByName(regrouped)
        )

    def _descend(self, members: DataFrame) -> DataFrame:
        """Split groups level by level, counting each path's ``passed`` and ``matched`` shingles."""
        bundles = materialize(self._bundles(members))
        (min_set_size,) = bundles.agg(F.min("n_shingles")).first()
        initial_state = {
            "leader": 0,
            "passed": 0,
            "matched": 0,
            "smallest": min_set_size,
        }
        root = members.withColumns(
            {name: F.lit(value) for name, value in initial_state.items()}
        )
        frontier = self._children(root, bundles)
        leaf_dfs = []
        while not leaf_dfs or not frontier.isEmpty():
            skewed_groups = broadcast_if_small(self._crowds(frontier))
            children = self._children(frontier.join(skewed_groups, "leader"), bundles)
            split_costs = (
                self._costs(children, "parent").groupBy("parent").agg(F.sum("cost"))
            )
            groups_to_split = skewed_groups.join(
                split_costs.toDF("leader", "total"), "leader"
            ).filter("total < cost")
            split_keys = broadcast_if_small(
                groups_to_split.select(F.col("leader").alias("split"))
            )
            leaf_dfs.append(
                frontier.join(split_keys, F.col("leader") == F.col("split"), "anti")
            )
            frontier = materialize(
                children.join(split_keys, F.col("parent") == F.col("split"), "semi")
            )
        return reduce(DataFrame.union, leaf_dfs)

    def _children(self, assignments: DataFrame, bundles: DataFrame) -> DataFrame:
        """Assign each set to a child group per next bundle where the smallest set could still match."""

        def is_candidate(bundle: Column) -> Column:
            max_overlap = F.col("matched") + F.col("n_listed") - bundle["before"]
            min_union = F.col("n_shingles") + F.col("smallest") - max_overlap
            meets_threshold = (
                max_overlap * self.ratio.denominator >= min_union * self.ratio.numerator
            )
            return (bundle["before"] >= F.col("passed")) & meets_threshold

        next_bundles = F.inline(F.filter("bundles", is_candidate))
        exploded = (
            assignments.drop("n_shingles")
            .join(bundles, "doc_id")
            .select("*", next_bundles)
        )
        return materialize(
            exploded.selectExpr(
                "leader AS parent",
                "xxhash64(leader, bundle) AS leader",
                "before + size AS passed",
                "matched + size AS matched",
                *("doc_id", "weight", "component", "n_shingles"),
            )
        )

    def _bundles(self, members: DataFrame) -> DataFrame:
        """Return each set's bundles, ranked rarest first.

        A trailing empty sentinel bundle groups the pairs that share no further bundle.
        """
        sets = self.sets.join(members, "doc_id", "semi")
        doc_shingles = materialize(
            sets.select("doc_id", "n_shingles", F.explode("shingles"))
        )
        shingle_aggs = (
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("doc_id")).alias("bundle"),
        )
        with_bundle_ids = doc_shingles.join(
            broadcast_if_small(doc_shingles.groupBy("col").agg(*shingle_aggs)), "col"
        )
        bundle_sizes = with_bundle_ids.groupBy(
            "doc_id", "n_shingles", "n", "bundle"
        ).agg(F.count("*").alias("size"))

        running_size = F.sum("size").over(
            Window.partitionBy("doc_id").orderBy("n", "bundle")
        )
        by_doc = bundle_sizes.withColumn(
            "before", running_size - F.col("size")
        ).groupBy("doc_id", "n_shingles")
        bundle_list = F.collect_list(F.struct("before", "size", "bundle"))
        sentinel = F.expr("named_struct('before', sum(size), 'size', 0L, 'bundle', 0L)")
        bundles = F.array_append(bundle_list, sentinel).alias("bundles")
        return by_doc.agg(bundles, F.sum("size").alias("n_listed"))

    def _crowds(self, assignments: DataFrame) -> DataFrame:
        return (
            self._costs(assignments)
            .filter(F.col("cost") > _MAX_COPIES * F.col("all"))
            .drop("all")
        )

    def _costs(self, assignments: DataFrame, *extra_keys: str) -> DataFrame:
        """Estimate each group's shuffle cost to join sets outside its largest component to all sets."""
        component_stats = assignments.groupBy(*extra_keys, "leader", "component").agg(
            F.sum("weight").cast("double").alias("weight"),
            F.min(
                "n_shingles" if "n_shingles" in assignments.columns else F.lit(0)
            ).alias("smallest"),
        )
        build_weight = F.sum("weight")
        probe_weight = F.sum("weight") - F.max("weight")
        n_build_blocks, n_probe_blocks = (
            F.ceil(weight / self.block_weight)
            for weight in (build_weight, probe_weight)
        )
        return component_stats.groupBy(*extra_keys, "leader").agg(
            (probe_weight * n_build_blocks + build_weight * n_probe_blocks).alias(
                "cost"
            ),
            build_weight.alias("all"),
            F.min("smallest").alias("smallest"),
        )
