"""Build and update the match table: similar pairs with a confidence tier and a rank per left product."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.vectors import confidence_tier
from twinshelf.operators.cosine_join import cosine_join
from twinshelf.operators.frames import (
    broadcast_if_small,
    union_by_name,
    get_top_n_per_key,
)
from twinshelf.operators.inverted_file import approximate_cosine_join
from twinshelf.operators.ordered_groups import ROWS_PER_SLICE, OrderedGroups
from twinshelf.operators.pairs import (
    SideSizes,
    count_by_retailer,
    is_left,
    select_pair_side,
    select_details,
)
from twinshelf.session import checkpoint
from twinshelf.settings import (
    HIGH,
    LEFT,
    LOW,
    MEDIUM,
    PAIR_KEY,
    PRODUCT_KEY,
    RETAILERS,
    WIDE_PROFILE,
    MatchProfile,
)

MATCH_COLUMNS = ["semantic_similarity", "match_confidence", "match_rank"]
MATCH_TABLE_COLUMNS = [
    *PAIR_KEY,
    "left_name",
    "right_name",
    "left_description",
    "right_description",
    *MATCH_COLUMNS,
]

# The largest per-group limit that Spark pushes below a window's shuffle by default.
MAX_WINDOW_GROUP_LIMIT = 1_000


def match_sort_order() -> list[Column]:
    """Return the standard sort order for matches: similarity descending, then ids ascending."""
    return [F.col("semantic_similarity").desc(), F.col("left_id"), F.col("right_id")]


def in_tier(*tiers: str) -> Column:
    """Return whether a match is in any of the given confidence tiers."""
    return F.col("match_confidence").isin(*tiers)


def is_confident() -> Column:
    """Return whether a match is confident enough for price comparison (HIGH or MEDIUM)."""
    return in_tier(HIGH, MEDIUM)


def match_products(
    products: DataFrame,
    profile: MatchProfile = WIDE_PROFILE,
    sizes: SideSizes | None = None,
) -> DataFrame:
    """Match products that each have one valid `embedding`. Other columns are carried through as pair details.

    Pass `sizes` if upper bounds on the product counts are cheaper to compute than materializing `products`.
    """
    if sizes is None:
        products = checkpoint(products)
        sizes = count_by_retailer(products)
    return rank_and_tier_pairs(
        score_pairs(products, sizes, profile), profile, sizes.right
    )


def score_pairs(
    products: DataFrame, sizes: SideSizes, profile: MatchProfile, top: int | None = None
) -> DataFrame:
    """Return unranked similar pairs using the exact or approximate join, as configured by `profile`.

    If `top` is set, pairs outside the profile's `top` most similar matches may be pruned.
    """
    if profile.recall:
        return approximate_cosine_join(
            products, profile.floor, profile.recall, profile.cap, profile.cells
        )
    return cosine_join(products, sizes, profile.floor, profile.cap, top)


def score_flagged_pairs(
    products: DataFrame, flag_column: str, profile: MatchProfile
) -> DataFrame:
    """Return similar pairs where `flag_column` is true for at least one product. Scans `products` multiple times."""
    is_flagged = F.col(flag_column)
    count_exprs = (
        F.count_if(side & condition)
        for condition in (is_flagged, ~is_flagged)
        for side in (is_left(), ~is_left())
    )
    flagged_left, flagged_right, unflagged_left, unflagged_right = products.agg(
        *count_exprs
    ).first()
    blocks = (
        (
            is_flagged | ~is_left(),
            SideSizes(flagged_left, flagged_right + unflagged_right),
        ),
        (is_flagged != is_left(), SideSizes(unflagged_left, flagged_right)),
    )
    return union_by_name(
        score_pairs(products.filter(predicate).drop(flag_column), sizes, profile)
        for predicate, sizes in blocks
    )


def find_spanning_pairs(products: DataFrame, profile: MatchProfile) -> DataFrame:
    """Return a subset of the similar pairs that preserves their connected components.

    A duplicate vector has the same neighbors as its canonical vector, so pairs of two duplicates are redundant.
    Skipping them makes the pair count linear rather than quadratic in the size of a duplicate group.
    """
    vector_groups = products.groupBy(
        "source_retailer", F.xxhash64("embedding"), F.hash("embedding")
    )
    canonical_keys = vector_groups.agg(F.min("product_id").alias("product_id")).select(
        *PRODUCT_KEY, F.lit(True).alias("original")
    )
    flagged_products = checkpoint(
        products.join(canonical_keys, PRODUCT_KEY, "left").fillna(False, ["original"])
    )
    return score_flagged_pairs(flagged_products, "original", profile)


def with_tiers(pairs: DataFrame, profile: MatchProfile) -> DataFrame:
    """Add `match_confidence` based on the profile's similarity thresholds."""
    return pairs.withColumn(
        "match_confidence", confidence_tier(F.col("semantic_similarity"), profile)
    )


def rank_and_tier_pairs(
    pairs: DataFrame,
    profile: MatchProfile,
    max_pairs_per_product: int,
    rows_per_slice: int = ROWS_PER_SLICE,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Add `match_confidence` and `match_rank`, partitioning by `left_id` and `within`, and apply the profile's cap.

    `max_pairs_per_product` is an upper bound on the pairs of one left product. If that is too many to sort in a single
    task, group sizes are measured and oversized groups are ranked in slices.
    """
    tiered = with_tiers(pairs, profile)
    partition_keys = ["left_id", *within]
    order_by = [-F.col("semantic_similarity"), F.col("right_id")]
    if profile.cap and profile.cap <= MAX_WINDOW_GROUP_LIMIT:
        return get_top_n_per_key(
            tiered, partition_keys, order_by, profile.cap, "match_rank"
        )
    if max_pairs_per_product <= rows_per_slice:
        groups = OrderedGroups(tiered, partition_keys, order_by)
    else:
        groups = OrderedGroups.measure(
            checkpoint(tiered), partition_keys, order_by, rows_per_slice
        )
    ranked = groups.scan(totals={"match_rank": F.lit(1)}).rows.select(
        *tiered.columns, F.col("match_rank").cast("int")
    )
    return limit_matches_per_product(ranked, profile.cap)


def filter_matches_to_profile(
    matches: DataFrame, source_profile: MatchProfile, profile: MatchProfile
) -> DataFrame:
    """Filter matches built with a broader `source_profile` down to `profile`, reading only the tiers that can qualify."""
    if profile == source_profile:
        return matches
    upper_bounds = {
        HIGH: math.inf,
        MEDIUM: source_profile.high,
        LOW: source_profile.medium,
    }
    tier_filter = in_tier(
        *(
            tier
            for tier, upper_bound in upper_bounds.items()
            if profile.floor < upper_bound
        )
    )
    filtered = matches.filter(
        tier_filter & (F.col("semantic_similarity") >= profile.floor)
    )
    return with_tiers(limit_matches_per_product(filtered, profile.cap), profile)


def limit_matches_per_product(matches: DataFrame, limit: int | None) -> DataFrame:
    """Return the top `limit` matches per left product, or all matches if `limit` is None."""
    return matches if limit is None else matches.filter(F.col("match_rank") <= limit)


class RematchResult(NamedTuple):
    """An incremental update: the `affected` left ids, their rows `before` and `after`, and the unaffected `others`."""

    affected: DataFrame
    before: DataFrame
    after: DataFrame
    others: DataFrame

    def table(self) -> DataFrame:
        """Return the full updated match table."""
        return self.others.unionByName(self.after)

    def changes(self) -> DataFrame:
        """Return the pairs that differ from the previous match table."""
        return diff_matches(self.before, self.after)


def rematch_changed(
    matches: DataFrame,
    products: DataFrame,
    profile: MatchProfile = WIDE_PROFILE,
    reworded: DataFrame | None = None,
) -> RematchResult:
    """Update matches incrementally, scoring only pairs with a `changed` vector. The result equals a full rebuild.

    `products` must contain every product with its current vector and the same detail columns as `matches`. It is
    scanned multiple times, so it should be materialized. A left product is affected only if it gains or loses a pair,
    or has a pair involving a `reworded` product. With a cap, a product that loses a pair is fully rematched, because
    the lower-ranked pairs that would replace it were not stored.
    """
    changed_keys = checkpoint(select_details(products.filter("changed")))
    changed_left, changed_right = (
        select_pair_side(changed_keys, side) for side in RETAILERS
    )
    stale_left_ids = checkpoint(
        matches.join(changed_right, "right_id", "left_semi")
        .select("left_id")
        .distinct()
    )
    if profile.cap:
        stale_keys = stale_left_ids.select(
            F.lit(LEFT).alias("source_retailer"),
            F.col("left_id").alias("product_id"),
            "left_id",
        )
        needs_rematch = F.col("changed") | F.col("left_id").isNotNull()
        products = checkpoint(
            products.join(stale_keys, PRODUCT_KEY, "left")
            .withColumn("changed", needs_rematch)
            .drop("left_id")
        )
        changed_left = changed_left.union(stale_left_ids)

    rescored = checkpoint(score_flagged_pairs(products, "changed", profile))
    left_id_dfs = [changed_left, stale_left_ids, rescored.select("left_id")]
    if reworded is not None:
        for side, key in zip(RETAILERS, PAIR_KEY):
            left_id_dfs.append(
                matches.join(
                    select_pair_side(select_details(reworded), side), key, "left_semi"
                ).select("left_id")
            )
    affected = broadcast_if_small(union_by_name(left_id_dfs).distinct())
    before = matches.join(affected, "left_id", "left_semi")
    unchanged = before.join(changed_left, "left_id", "left_anti").join(
        changed_right, "right_id", "left_anti"
    )
    pairs = unchanged.drop("match_confidence", "match_rank").unionByName(rescored)
    after = checkpoint(
        rank_and_tier_pairs(pairs, profile, count_by_retailer(products).right).select(
            *matches.columns
        )
    )
    return RematchResult(
        affected, before, after, matches.join(affected, "left_id", "left_anti")
    )


def diff_matches(old_matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    """Return the pairs that were added, removed, or changed in similarity or rank between two match tables."""
    before, after = (
        matches.select(
            *PAIR_KEY,
            F.col("semantic_similarity").alias(f"{prefix}_similarity"),
            F.col("match_rank").alias(f"{prefix}_rank"),
        )
        for prefix, matches in (("old", old_matches), ("new", new_matches))
    )
    is_changed = (F.col("old_similarity") != F.col("new_similarity")) | (
        F.col("old_rank") != F.col("new_rank")
    )
    change_type = (
        F.when(F.isnull("old_rank"), "added")
        .when(F.isnull("new_rank"), "removed")
        .when(is_changed, "changed")
    )
    return (
        before.join(after, PAIR_KEY, "full")
        .select(
            *PAIR_KEY,
            change_type.alias("change_type"),
            "old_similarity",
            "new_similarity",
            "old_rank",
            "new_rank",
        )
        .filter(F.col("change_type").isNotNull())
    )
