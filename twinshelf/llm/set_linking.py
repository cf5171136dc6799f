"""Find exact connected components of similar sets that share a bucket, without enumerating each bucket's pairs.

1. Assign each set to one bounded-size cell, together with its pivot: the most central set it shares a bucket with.
   Each cell is compared with one matrix product and yields at most one edge per set, so a group of near-duplicates of
   any size is connected in linear time.
2. A bucket is resolved if its sets are now connected or were all in one cell. Sets in unresolved buckets are
   re-bucketed by their rarest shingles, which loses no edges (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006)
   and separates documents that only share boilerplate.
3. Sets that still share a bucket but belong to different components are compared block by block.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.llm.arrays import (
    from_lists,
    argsort_hashes,
    bounds_to_row_indices,
    concat_ranges,
    mark_run_starts,
)
from twinshelf.llm.storage import Workspace
from twinshelf.operators.clusters import find_connected_components

# Number of shingles per additional slot that a set occupies in its block.
SHINGLES_PER_PLACE = 4096
# Keep `home` partitions small: one task looks up all of a partition's shared shingles, which grow with its set count.
SETS_PER_HOME = 16
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SetLinker:
    """Links sets whose Jaccard similarity is at least `threshold`. Each set is a `node` of size `n_shingles`."""

    work: Workspace
    threshold: Fraction
    sets_per_block: int

    def shared_buckets(self, members: DataFrame, unit_col: str = "node") -> DataFrame:
        """Return the members of each `bucket` with multiple distinct `unit_col` values, plus the bucket's `pivot`.

        The pivot is the member with the largest total bucket size, i.e. the original among its near-duplicates.
        """
        bucket_sizes = members.groupBy("bucket").agg(
            F.count("*").alias("size"),
            (F.min(unit_col) < F.max(unit_col)).alias("mixed"),
        )
        weight = F.sum("size").over(Window.partitionBy("node")).alias("weight")
        weighted = self.work.table(
            members.join(
                self.work.table(bucket_sizes.filter("mixed")), "bucket"
            ).select(
                *members.columns,
                F.struct(weight, F.col("node"), F.col(unit_col).alias("unit")).alias(
                    "claim"
                ),
            )
        )
        pivots = self.work.table(
            weighted.groupBy("bucket").agg(F.max("claim").alias("pivot"))
        )
        return self.work.table(weighted.join(pivots, "bucket").drop("claim"))

    def components(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return each linked `node`'s `component`, given `shared_buckets` output and the nodes' sorted `shingles`."""
        assignments = self._home_cells(candidates)
        replicated_pivots = assignments.select(
            F.col("cell.pivot").alias("node"), "cell"
        )
        edges = self._compare(
            assignments.drop("home").union(replicated_pivots).distinct(), sets
        )
        components = find_connected_components(edges)

        labeled_nodes = assignments.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        members = self.work.table(candidates.join(labeled_nodes, "node"))
        is_unresolved = (F.min("component") < F.max("component")) & (
            F.min("cell") < F.max("cell")
        )
        unresolved_buckets = self.work.table(
            members.groupBy("bucket").agg(is_unresolved.alias("open")).filter("open")
        )
        if unresolved_buckets.isEmpty():
            return components

        unresolved_nodes = (
            members.join(unresolved_buckets, "bucket")
            .select("node", "n_shingles", "component", "home")
            .distinct()
        )
        prefix_candidates = self.shared_buckets(
            self._rarest_shingles(self.work.table(unresolved_nodes.join(sets, "node"))),
            "component",
        )
        if prefix_candidates.isEmpty():
            return components
        return find_connected_components(
            edges.union(self._compare(self._tiles(prefix_candidates), sets))
        )

    def _home_cells(self, candidates: DataFrame) -> DataFrame:
        """Assign each node a `cell` and a `home`: a large and a small hash partition of the nodes sharing its pivot."""
        node_pivots = candidates.groupBy("node", "n_shingles").agg(
            F.max("pivot")["node"].alias("pivot")
        )
        n_blocks = self._blocks(F.lit(True)).alias("blocks")
        n_homes = self._blocks(F.lit(True), SETS_PER_HOME)
        partition_counts = self.work.table(
            node_pivots.groupBy("pivot").agg(n_blocks, n_homes.alias("homes"))
        )
        cell = F.struct("pivot", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
        home = F.xxhash64("pivot", F.pmod(F.xxhash64("node"), "homes"))
        return self.work.table(
            node_pivots.join(partition_counts, "pivot").select(
                "node", cell.alias("cell"), home.alias("home")
            )
        )

    def _rarest_shingles(self, sets: DataFrame) -> DataFrame:
        """Apply prefix filtering: emit as `bucket` each shingle that could be the rarest shared with a similar set.

        Similar sets overlap by at least `threshold` times the size of either, so at least that many shingles must be
        no rarer than an emitted one. Sets in a `home` partition share most of their shingles, so frequencies are
        counted and looked up once per partition.
        """
        threshold = self.threshold

        def count_shingles(partition: pa.Table) -> pa.Table:
            shingles, counts = np.unique(
                partition["shingles"].combine_chunks().flatten(), return_counts=True
            )
            return pa.table(
                {
                    "home": pa.repeat(partition["home"][0], len(counts)),
                    "shingle": shingles,
                    "count": counts,
                }
            )

        def select_prefix_shingles(
            partition: pa.Table, shared_counts: pa.Table
        ) -> pa.Table:
            shingles, bounds = from_lists(partition["shingles"].combine_chunks())
            counts = (
                shared_counts["count"]
                .take(pc.index_in(shingles, shared_counts["shingle"]))
                .fill_null(1)
                .to_numpy()
            )
            row_idx = bounds_to_row_indices(bounds)
            sizes = np.diff(bounds)
            by_frequency_desc = np.lexsort((-counts, row_idx))
            in_prefix = (
                concat_ranges(1, sizes) * threshold.denominator
                >= sizes[row_idx] * threshold.numerator
            )
            selected = by_frequency_desc[in_prefix & (counts[by_frequency_desc] > 1)]
            members = partition.select(["node", "n_shingles", "component"]).take(
                row_idx[selected]
            )
            return members.append_column("bucket", pa.array(shingles[selected]))

        sets_by_home = sets.groupBy("home")
        partial_counts = self.work.table(
            sets_by_home.applyInArrow(
                count_shingles, "home long, shingle long, count long"
            )
        )
        shared_counts = self.work.table(
            partial_counts.groupBy("shingle")
            .agg(F.sum("count").alias("count"))
            .filter("count > 1")
        )
        counts_by_home = (
            partial_counts.drop("count").join(shared_counts, "shingle").groupBy("home")
        )
        schema = "node long, n_shingles long, component long, bucket long"
        return self.work.table(
            sets_by_home.cogroup(counts_by_home).applyInArrow(
                select_prefix_shingles, schema
            )
        )

    def _tiles(self, candidates: DataFrame) -> DataFrame:
        """Build cells that pair each node outside its pivot's component with every other node assigned to that pivot.

        For a long chain of candidates, a small grid per pivot is cheapest. However, documents generated from one
        template each have hundreds of pivots and would be replicated into every grid, so a connected `group` may share
        a single pivot instead (`whole`). Both strategies are costed on ids; each group uses the one with fewer copies.
        """
        is_outside = F.col("outside")
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        strategy_key = ["group", "whole"]
        assignments = self._followers_both_ways(candidates)
        grids = self.work.table(
            assignments.groupBy(*strategy_key, "pivot").agg(
                self._blocks(is_outside).alias("outer"),
                self._blocks(~is_outside).alias("inner"),
                F.count_if(is_outside).alias("outsiders"),
                F.count_if(~is_outside).alias("insiders"),
            )
        )
        replication_cost = F.sum(
            F.col("outsiders") * (n_outer + n_inner - 1) + F.col("insiders") * n_outer
        ).alias("copies")
        best_strategy = F.min_by("whole", F.struct("copies", "whole")).alias("whole")
        selected_grids = self.work.table(
            grids.join(
                grids.groupBy(*strategy_key)
                .agg(replication_cost)
                .groupBy("group")
                .agg(best_strategy),
                strategy_key,
            )
        )

        node_hash = F.xxhash64("node")
        block = F.when(is_outside, F.pmod(node_hash, n_outer)).otherwise(
            n_outer + F.pmod(node_hash, n_inner)
        )
        other_blocks = F.sequence(
            F.lit(0), F.when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
        )
        cell = F.struct(
            "pivot",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        return (
            assignments.join(selected_grids, [*strategy_key, "pivot"])
            .select(
                "node",
                "pivot",
                block.alias("block"),
                F.explode(other_blocks).alias("other"),
            )
            .filter(F.col("block") != F.col("other"))
            .select("node", cell.alias("cell"))
        )

    def _followers_both_ways(self, candidates: DataFrame) -> DataFrame:
        """Pair each node with each of its own pivots, and also with its group's most central pivot (`whole` = true)."""
        node_pivots = self.work.table(
            candidates.select("node", "n_shingles", "component", "pivot").distinct()
        )
        groups = find_connected_components(
            node_pivots.selectExpr("node AS a", "pivot.node AS b")
        ).toDF("node", "group")
        by_pivot = node_pivots.join(groups, "node")
        group_pivots = self.work.table(
            by_pivot.groupBy("group").agg(F.max("pivot").alias("pivot"))
        )
        by_group = by_pivot.drop("pivot").distinct().join(group_pivots, "group")
        assignments = by_pivot.withColumn("whole", F.lit(False)).unionByName(
            by_group.withColumn("whole", F.lit(True))
        )
        output_exprs = (
            "group",
            "whole",
            "node",
            "n_shingles",
            "pivot.node AS pivot",
            "component != pivot.unit AS outside",
        )
        return self.work.table(assignments.selectExpr(*output_exprs))

    def _blocks(self, condition: Column, sets_per_block: int | None = None) -> Column:
        n_slots = F.sum(
            F.when(condition, 1 + F.floor(F.col("n_shingles") / SHINGLES_PER_PLACE))
        )
        return F.ceil(n_slots / (sets_per_block or self.sets_per_block))

    def _compare(self, cells: DataFrame, sets: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) that span the connected components of similar sets within each cell."""
        threshold = self.threshold

        def find_spanning_edges(cell: pa.Table) -> pa.Table:
            nodes = cell["node"].to_numpy()
            shingles, bounds = from_lists(cell["shingles"].combine_chunks())
            sizes = np.diff(bounds)
            intersections = intersection_sizes(shingles, bounds)
            unions = sizes[:, None] + sizes - intersections
            roots = _find_component_roots(
                intersections * threshold.denominator >= unions * threshold.numerator
            )
            is_non_root = nodes != nodes[roots]
            return pa.table({"a": nodes[roots][is_non_root], "b": nodes[is_non_root]})

        return self.work.table(
            cells.join(sets, "node")
            .groupBy("cell")
            .applyInArrow(find_spanning_edges, "a long, b long")
        )


def intersection_sizes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying the incidence matrix by its transpose."""
    n_sets = len(bounds) - 1
    order = argsort_hashes(shingles.view(np.uint64))
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = bounds_to_row_indices(bounds)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((n_sets, n_sets), dtype=np.int64)
    chunk_width = MATRIX_CELLS // n_sets
    for chunk in np.split(
        np.arange(len(columns)), np.flatnonzero(mark_run_starts(columns // chunk_width))
    )[1:]:
        incidence = np.zeros(
            (n_sets, columns[chunk[-1]] % chunk_width + 1), dtype=np.float32
        )
        incidence[rows[chunk], columns[chunk] % chunk_width] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, np.diff(bounds))
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, roots, len(adjacency)).min(axis=1)) != roots
    ).any():
        roots = min_labels[min_labels]
    return roots
