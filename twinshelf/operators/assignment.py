"""Greedy one-to-one assignment over many-to-many product matches."""

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinshelf.operators.clusters import with_components
from twinshelf.operators.frames import get_max_row_per_key, union_by_name
from twinshelf.operators.matching import match_sort_order
from twinshelf.operators.ordered_groups import OrderedGroups
from twinshelf.operators.pairs import is_left, select_pair_side, explode_pair_members
from twinshelf.session import checkpoint, get_task_count
from twinshelf.settings import PAIR_KEY, PRODUCT_KEY, RETAILERS

PAIRS_PER_TASK = 500_000
PAIRS_PER_STEP = 1_024

# Product assignment states. IN_DOUBT means an earlier slice or an unresolved pair may have assigned the product.
FREE, IN_DOUBT, TAKEN = range(3)


def assign_one_to_one(
    matches: DataFrame, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Select matches greedily from best to worst, keeping a pair if both its products are still unassigned.

    Connected components are independent, so they are processed in parallel, many per task. Only components with more
    than `pairs_per_task` pairs are split into slices and processed in multiple passes.
    """
    pairs = checkpoint(with_components(matches))
    component_sizes = checkpoint(pairs.groupBy("component").count())
    fits_in_task = F.col("count") <= pairs_per_task
    total_pairs, max_component_size = (
        component_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    pairs_with_size = pairs.join(component_sizes, "component")

    num_tasks = max(
        get_task_count(matches.sparkSession), math.ceil(total_pairs / pairs_per_task)
    )
    small_components = pairs_with_size.filter(fits_in_task).withColumn(
        "slice", F.pmod(F.xxhash64("component"), F.lit(num_tasks))
    )
    small_components = small_components.repartition(num_tasks, "slice").withColumns(
        {"left_is_new": F.lit(True), "right_is_new": F.lit(True)}
    )
    assignments = [_assign_per_slice(small_components, matches.schema)]
    if max_component_size > pairs_per_task:
        assignments += _assign_in_passes(
            pairs_with_size.filter(~fits_in_task).drop("count"), pairs_per_task
        )
    return union_by_name(assignments).select(*matches.columns)


def _assign_in_passes(pairs: DataFrame, pairs_per_task: int) -> Iterator[DataFrame]:
    """Yield the assignments from each pass over components that are too large for one task.

    Each slice resolves the pairs that do not depend on an earlier slice. Assigned products are then removed, and the
    remaining pairs go to the next pass. A pass resolves at least the first slice of each component and every mutual
    best match, which usually covers most pairs. When it does not, the likely cause is a group of duplicates spanning
    many slices, so those groups are assigned in a separate step.
    """
    remaining = checkpoint(pairs)
    remaining_count = remaining.count()
    while remaining_count:
        previous_count = remaining_count
        yield (
            assigned := checkpoint(
                _walk(remaining, math.ceil(remaining_count / pairs_per_task))
            )
        )
        remaining, remaining_count = _drop_assigned_products(remaining, assigned)
        if remaining_count > max(previous_count / 2, pairs_per_task):
            yield (assigned := checkpoint(_assign_tied_groups(remaining)))
            remaining, remaining_count = _drop_assigned_products(remaining, assigned)


def _drop_assigned_products(
    pairs: DataFrame, assigned: DataFrame
) -> tuple[DataFrame, int]:
    """Return the pairs whose products are both still unassigned, and their count."""
    remaining = pairs.join(assigned, "left_id", "left_anti").join(
        assigned, "right_id", "left_anti"
    )
    remaining = checkpoint(remaining.select(*pairs.columns))
    return remaining, remaining.count()


def _walk(pairs: DataFrame, slices: int) -> DataFrame:
    """Return the pairs each slice can assign independently, given only which products first appear in that slice."""
    partitioned = pairs.repartitionByRange(slices, "component", *match_sort_order())
    sliced = checkpoint(partitioned.withColumn("slice", F.spark_partition_id()))
    flagged_pairs = sliced
    for side in ("left", "right"):
        first_slices = sliced.groupBy(f"{side}_id").agg(
            F.min("slice").alias("slice"), F.lit(True).alias(f"{side}_is_new")
        )
        flagged_pairs = flagged_pairs.join(
            first_slices, [f"{side}_id", "slice"], "left"
        )
    return _assign_per_slice(flagged_pairs, pairs.schema)


def _assign_per_slice(flagged_pairs: DataFrame, schema: StructType) -> DataFrame:
    columns = schema.names
    return flagged_pairs.groupBy("slice").applyInArrow(
        lambda table: _assign_slice_greedily(table).select(columns), schema
    )


def _assign_slice_greedily(pairs: pa.Table) -> pa.Table:
    """Run greedy assignment on one slice. Mutual best matches cannot conflict, so they are resolved together."""
    pairs = pairs.sort_by(
        [
            ("semantic_similarity", "descending"),
            ("left_id", "ascending"),
            ("right_id", "ascending"),
        ]
    )
    left_indices, right_indices = (
        np.unique(pairs[key], return_inverse=True)[1] for key in PAIR_KEY
    )
    endpoints = np.column_stack([left_indices, right_indices + len(pairs)])
    state = np.full(2 * len(pairs), IN_DOUBT)
    state[
        endpoints[
            np.column_stack(
                [pairs["left_is_new"].is_valid(), pairs["right_is_new"].is_valid()]
            )
        ]
    ] = FREE

    is_assigned = np.zeros(len(pairs), dtype=bool)
    for pending in np.array_split(
        np.arange(len(pairs)), math.ceil(len(pairs) / PAIRS_PER_STEP)
    ):
        while len(pending := pending[(state[endpoints[pending]] != TAKEN).all(axis=1)]):
            _, first_occurrences = np.unique(endpoints[pending], return_index=True)
            is_mutual_best = (
                np.bincount(first_occurrences // 2, minlength=len(pending)) == 2
            )
            current = pending[is_mutual_best]
            pending = pending[~is_mutual_best]
            is_assigned[current] = (state[endpoints[current]] == FREE).all(axis=1)
            state[endpoints[current]] = np.where(is_assigned[current], TAKEN, IN_DOUBT)[
                :, None
            ]
    return pairs.filter(is_assigned)


def _assign_tied_groups(pairs: DataFrame) -> DataFrame:
    """Assign pairs in groups where each product's best matches are exactly the group's other side, all tied.

    In these groups, greedy assignment is equivalent to ranking each side by product ID and joining on rank.
    """
    mutual_best = pairs
    for side, other_side in permutations(("left", "right")):
        tie_key = [f"{side}_id", "semantic_similarity"]
        ties = pairs.groupBy(*tie_key).agg(
            F.count("*").alias(f"{other_side}s"),
            F.min(f"{other_side}_id").alias(f"first_{other_side}"),
        )
        best_ties = get_max_row_per_key(
            ties,
            [f"{side}_id"],
            ["semantic_similarity", f"{other_side}s", f"first_{other_side}"],
        )
        mutual_best = mutual_best.join(best_ties, tie_key)

    group_key = ["first_left", "first_right", "lefts", "rights"]
    members = checkpoint(
        explode_pair_members(mutual_best, *group_key)
        .groupBy(*group_key, *PRODUCT_KEY)
        .count()
    )
    left_count = F.col("lefts")
    right_count = F.col("rights")
    all_present = (F.count_if(is_left()) == left_count) & (
        F.count_if(~is_left()) == right_count
    )
    groups = members.groupBy(*group_key).agg(
        (all_present & (F.sum("count") == 2 * left_count * right_count)).alias(
            "complete"
        )
    )
    tied_products = checkpoint(
        members.join(checkpoint(groups.filter("complete")), group_key, "left_semi")
    )

    ordered_groups = OrderedGroups.measure(
        tied_products, [*group_key, "source_retailer"], [F.col("product_id")]
    )
    join_key = (*group_key, "place")
    ranked = ordered_groups.scan(totals={"place": F.lit(1)}).rows.select(
        *join_key, *PRODUCT_KEY
    )
    left, right = (
        select_pair_side(ranked, retailer, join_key) for retailer in RETAILERS
    )
    return pairs.join(left.join(right, list(join_key)), PAIR_KEY, "left_semi")
