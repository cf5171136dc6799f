"""Per-category calibration of confidence tier cutoffs to meet a target precision.

Input matches must have a low-cardinality `known_category` column holding a supported category or null.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.operators.evaluation import with_ground_truth
from twinshelf.operators.ordered_groups import ROWS_PER_SLICE, OrderedGroups
from twinshelf.session import checkpoint
from twinshelf.settings import HIGH, LOW, MEDIUM


def calibrate_tier_cutoffs(
    matches: DataFrame,
    true_pairs: DataFrame,
    high_precision: float,
    medium_precision: float,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute `high_cutoff` and `medium_cutoff` for each category with labeled data. Precisions are percentages.

    Only matches whose left product has a confirmed pair are used, since the rest are unlabeled. A cutoff is the lowest
    similarity threshold that maximizes the surplus of true matches over the number the target precision requires.
    Simply taking the lowest threshold that meets the target would let accurate matches at the top offset a run of false
    positives below them. The cutoff is null if no threshold meets the target.
    """
    if not all(
        0 <= precision <= 100 for precision in (high_precision, medium_precision)
    ):
        raise ValueError(
            f"precisions are percentages, got {high_precision} and {medium_precision}"
        )
    # Checkpoint so that AQE can split skewed join partitions caused by products with many matches.
    labeled_ids = checkpoint(true_pairs.select("left_id").distinct())
    counts_by_similarity = checkpoint(
        with_ground_truth(matches, true_pairs)
        .join(labeled_ids, "left_id", "left_semi")
        .groupBy(_null_safe_category_key(), "semantic_similarity")
        .agg(F.count("*").alias("pairs"), F.count_if("is_true").alias("true_pairs"))
    )
    ordered_groups = OrderedGroups.measure(
        counts_by_similarity, ["group"], [-F.col("semantic_similarity")], rows_per_slice
    )
    cumulative_counts = ordered_groups.scan(
        totals={"from_here": F.col("pairs"), "true_from_here": F.col("true_pairs")}
    ).rows

    def compute_cutoff(precision: float) -> Column:
        surplus = 100 * F.col("true_from_here") - F.lit(
            Decimal(str(precision))
        ) * F.col("from_here")
        return F.max_by(
            "semantic_similarity",
            F.when(surplus >= 0, F.struct(surplus, -F.col("semantic_similarity"))),
        )

    return cumulative_counts.groupBy("group.known_category").agg(
        compute_cutoff(high_precision).alias("high_cutoff"),
        compute_cutoff(medium_precision).alias("medium_cutoff"),
        F.sum("pairs").alias("evidence_pairs"),
        F.sum("true_pairs").alias("true_pairs"),
    )


def with_calibrated_confidence(matches: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add each match's category cutoffs and the resulting `calibrated_confidence` tier."""
    similarity = F.col("semantic_similarity")
    tier = F.when(similarity >= F.col("high_cutoff"), HIGH).when(
        similarity >= F.col("medium_cutoff"), MEDIUM
    )
    cutoff_lookup = F.broadcast(
        cutoffs.select(_null_safe_category_key(), "high_cutoff", "medium_cutoff")
    )
    matches_with_cutoffs = (
        matches.select("*", _null_safe_category_key())
        .join(cutoff_lookup, "group", "left")
        .drop("group")
    )
    return matches_with_cutoffs.withColumn("calibrated_confidence", tier.otherwise(LOW))


def _null_safe_category_key() -> Column:
    """Wrap the category in a struct to make it a null-safe join key."""
    return F.struct("known_category").alias("group")
