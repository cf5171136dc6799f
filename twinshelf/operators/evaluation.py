"""Evaluate matches against manually labeled ground truth pairs. Duplicate ground truth pairs are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.functions.ratios import (
    SIMILARITY_SCALE_FACTOR,
    mean_similarity,
    percentage,
    to_similarity_units,
)
from twinshelf.functions.text import edit_distance, jaccard
from twinshelf.functions.vectors import cosine_similarity
from twinshelf.operators.frames import (
    broadcast_if_small,
    cross_join_single_rows,
    union_by_name,
)
from twinshelf.operators.matching import (
    MATCH_COLUMNS,
    in_tier,
    is_confident,
    with_tiers,
)
from twinshelf.operators.pairs import is_left, with_details
from twinshelf.operators.tile_scoring import OWN_FLOOR_COLUMN
from twinshelf.session import checkpoint
from twinshelf.settings import (
    HIGH,
    PAIR_KEY,
    PRODUCT_KEY,
    TIERS,
    WIDE_PROFILE,
    MatchProfile,
)

TRUE_MATCH = "TRUE_MATCH"
FALSE_MATCH = "FALSE_MATCH"


def deduplicate_pairs(true_pairs: DataFrame) -> DataFrame:
    """Return the distinct ground truth pair keys."""
    return true_pairs.select(*PAIR_KEY).distinct()


def with_ground_truth(pairs: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """Add an `is_true` flag indicating whether each pair is in the ground truth."""
    ground_truth = deduplicate_pairs(true_pairs).withColumn("is_true", F.lit(True))
    return pairs.join(ground_truth, PAIR_KEY, "left").fillna(False, ["is_true"])


def validate_matches(matches: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """Label each match as true or false in `ground_truth_label`."""
    label = F.when(F.col("is_true"), TRUE_MATCH).otherwise(FALSE_MATCH)
    match_columns = (name for name in MATCH_COLUMNS if name in matches.columns)
    return with_ground_truth(matches, true_pairs).select(
        *PAIR_KEY, *match_columns, label.alias("ground_truth_label")
    )


def filter_true_matches(matches: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """Return the matches that are in the ground truth."""
    return matches.join(deduplicate_pairs(true_pairs), PAIR_KEY, "left_semi")


def compute_model_performance(validation: DataFrame) -> DataFrame:
    """Compute precision and mean similarity per confidence tier, highest tier first."""
    predictions = F.count("*")
    true_positives = F.count_if(_is_true_match())
    per_tier = validation.groupBy("match_confidence").agg(
        predictions.alias("total_predictions"),
        true_positives.alias("true_positives"),
        (predictions - true_positives).alias("false_positives"),
        percentage(true_positives, predictions).alias("precision_pct"),
        mean_similarity(4).alias("avg_similarity"),
    )
    return per_tier.orderBy(
        F.array_position(F.lit(list(TIERS)), F.col("match_confidence"))
    )


def compute_precision_by_tier(validation: DataFrame) -> DataFrame:
    """Compute precision for the confidence tiers used in price comparisons."""
    return compute_model_performance(validation.filter(is_confident())).drop(
        "false_positives", "avg_similarity"
    )


def compute_overall_performance(
    validation: DataFrame, true_pairs: DataFrame
) -> DataFrame:
    """Return one row with top-1 match statistics and the recall and coverage of confident matches."""
    is_top1 = F.col("match_rank") == 1
    is_true_positive = is_confident() & _is_true_match()
    counts = validation.agg(
        F.count_if(is_top1).alias("total_predictions"),
        F.count_if(is_top1).alias("unique_left_products"),
        F.count_if(is_top1 & in_tier(HIGH)).alias("high_conf_matches"),
        mean_similarity(4, where=is_top1).alias("avg_similarity"),
        F.count_distinct(F.when(is_true_positive, F.col("left_id"))).alias(
            "covered_products"
        ),
        F.count_if(is_true_positive).alias("true_matches_found"),
    )
    return cross_join_single_rows(_count_true_pairs(true_pairs), counts).withColumns(
        {
            "recall_pct": percentage(
                F.col("true_matches_found"), F.col("total_ground_truth")
            ),
            "coverage_pct": percentage(
                F.col("covered_products"), F.col("unique_left_products")
            ),
        }
    )


def compute_ground_truth_coverage(
    validation: DataFrame, true_pairs: DataFrame
) -> DataFrame:
    """Return the ground truth size, HIGH-tier true match count and coverage percentage, one row per metric."""
    counts = validation.filter(_is_true_match()).agg(
        F.count("*").alias("found"), F.count_if(in_tier(HIGH)).alias("high")
    )
    metrics = {
        "Total Ground Truth": F.col("total_ground_truth"),
        "High Confidence Matches Found": F.col("high"),
        "Ground Truth Coverage %": percentage(
            F.col("found"), F.col("total_ground_truth")
        ),
    }
    columns = (
        value.cast("decimal(16,2)").alias(name) for name, value in metrics.items()
    )
    return (
        cross_join_single_rows(_count_true_pairs(true_pairs), counts)
        .select(*columns)
        .unpivot([], None, "metric", "metric_value")
    )


def compute_label_distribution(validation: DataFrame) -> DataFrame:
    """Compute the percentage of true and false matches within each tier."""
    counts = validation.groupBy("match_confidence", "ground_truth_label").agg(
        F.count("*").alias("match_count")
    )
    tier_total = F.sum("match_count").over(Window.partitionBy("match_confidence"))
    return counts.withColumn("percentage", percentage(F.col("match_count"), tier_total))


def sweep_thresholds(
    validation: DataFrame, true_pairs: DataFrame, min_pct: int = 55, max_pct: int = 99
) -> DataFrame:
    """Compute precision, recall and F1 at each similarity threshold from `min_pct` to `max_pct` percent.

    Matches are aggregated once into buckets of width 0.01. Only the bucket counts are exploded across thresholds.
    """
    bucket = F.floor(
        to_similarity_units(F.col("semantic_similarity"))
        / (SIMILARITY_SCALE_FACTOR // 100)
    )
    bucket_counts = validation.groupBy(
        F.least(bucket, F.lit(max_pct)).alias("reach")
    ).agg(
        F.count("*").alias("predictions"),
        F.count_if(_is_true_match()).alias("true_positives"),
    )
    counts = union_by_name(
        [
            bucket_counts,
            _count_true_pairs(true_pairs).withColumn("reach", F.lit(max_pct)),
        ]
    ).fillna(0)
    predictions = F.sum("predictions")
    true_positives = F.sum("true_positives")
    actual_positives = F.sum("total_ground_truth")
    return (
        counts.filter(F.col("reach") >= min_pct)
        .withColumn("cut_off", F.explode(F.sequence(F.lit(min_pct), "reach")))
        .groupBy((F.col("cut_off") / 100).cast("decimal(3,2)").alias("threshold"))
        .agg(
            predictions.alias("predictions"),
            true_positives.alias("true_positives"),
            percentage(true_positives, predictions).alias("precision_pct"),
            percentage(true_positives, actual_positives).alias("recall_pct"),
            percentage(2 * true_positives, predictions + actual_positives).alias(
                "f1_pct"
            ),
        )
        .orderBy("threshold")
    )


def compare_match_strategies(matches: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """Compute the top-1 accuracy of each signal when used alone to rank a product's matches.

    `matches` must include the `name`, `name_words` and `price` detail columns for both sides.
    """
    price_gap = F.abs(F.col("left_price") - F.col("right_price")).cast("double")
    costs = {
        "semantic": -F.col("semantic_similarity"),
        "jaccard": -jaccard("left_name_words", "right_name_words"),
        "edit_distance": edit_distance("left_name", "right_name"),
        "price": F.coalesce(price_gap, F.lit(float("inf"))),
    }
    predictions = (
        with_ground_truth(
            matches.select(
                *PAIR_KEY, *(cost.alias(name) for name, cost in costs.items())
            ),
            true_pairs,
        )
        .groupBy("left_id")
        .agg(
            *(
                F.min_by("is_true", F.struct(name, "right_id")).alias(name)
                for name in costs
            )
        )
        .join(true_pairs.select("left_id").distinct(), "left_id")
    )
    return (
        predictions.agg(
            F.count("*").alias("judged_products"),
            *(F.count_if(name).alias(name) for name in costs),
        )
        .unpivot("judged_products", list(costs), "strategy", "correct_picks")
        .select("strategy", "judged_products", "correct_picks")
        .withColumn(
            "accuracy_pct", percentage(F.col("correct_picks"), F.col("judged_products"))
        )
    )


def with_similarity_lower_bounds(
    vectors: DataFrame, true_pairs: DataFrame
) -> DataFrame:
    """Add `own_floor` to stored vectors: each left product's highest similarity to a ground truth match, if any.

    The nearest right product is at least this similar, so a nearest-neighbor search can prune anything below the bound.
    """
    # Spark underestimates the size of vectors, so hint a sort-merge join to prevent an automatic broadcast.
    pairs = with_details(
        deduplicate_pairs(true_pairs), vectors.hint("merge"), "embedding"
    )
    scored = pairs.select(
        "left_id",
        cosine_similarity("left_embedding", "right_embedding").alias("similarity"),
    )
    # Subtract a small tolerance so the true match meets the bound regardless of rounding in the last digit.
    bounds = scored.groupBy("left_id").agg(
        (F.max("similarity") - 2 / SIMILARITY_SCALE_FACTOR).alias(OWN_FLOOR_COLUMN)
    )
    join_condition = is_left() & (F.col("product_id") == F.col("left_id"))
    return vectors.join(broadcast_if_small(bounds), join_condition, "left").drop(
        "left_id"
    )


def compute_top1_accuracy(
    predictions: DataFrame, true_pairs: DataFrame, *group_columns: str
) -> DataFrame:
    """Compute top-1 accuracy per group, considering only left products that have a ground truth pair."""
    evaluated = predictions.join(
        true_pairs.select("left_id").distinct(), "left_id", "left_semi"
    )
    grouped = with_ground_truth(evaluated, true_pairs).groupBy(*group_columns)
    return grouped.agg(
        F.count("*").alias("judged_products"),
        F.count_if("is_true").alias("correct_picks"),
        percentage(F.count_if("is_true"), F.count("*")).alias("accuracy_pct"),
    )


def validate_true_pairs(
    true_pairs: DataFrame,
    products: DataFrame,
    vectors: DataFrame,
    profile: MatchProfile = WIDE_PROFILE,
) -> DataFrame:
    """Return the rows `validate_matches` would label true in an exact, uncapped run, scoring only `true_pairs`."""
    matches = _score_true_pairs(true_pairs, products, vectors).filter(
        F.col("semantic_similarity") >= profile.floor
    )
    return with_tiers(matches.drop("unknown"), profile).withColumn(
        "ground_truth_label", F.lit(TRUE_MATCH)
    )


def find_missed_true_pairs(
    true_pairs: DataFrame,
    products: DataFrame,
    vectors: DataFrame,
    profile: MatchProfile = WIDE_PROFILE,
    confident_matches: DataFrame | None = None,
) -> DataFrame:
    """Return ground truth pairs that are not confident matches, each with a reason. Only `true_pairs` are scored.

    A capped or approximate profile can also miss pairs that meet the similarity threshold. Pass its
    `confident_matches` to report those misses as "not_kept".
    """
    similarity = F.col("semantic_similarity")
    reason = (
        F.when(F.col("unknown"), "not_staged")
        .when(similarity.isNull(), "no_vector")
        .when(similarity < profile.medium, "low_similarity")
    )
    if confident_matches is not None:
        true_pairs = true_pairs.join(confident_matches, PAIR_KEY, "left_anti")
        reason = reason.otherwise("not_kept")
    scored = _score_true_pairs(true_pairs, products, vectors)
    return scored.select(*PAIR_KEY, reason.alias("reason"), similarity).dropna(
        subset="reason"
    )


def _score_true_pairs(
    true_pairs: DataFrame, products: DataFrame, vectors: DataFrame
) -> DataFrame:
    # Spark underestimates the size of vectors, so hint a sort-merge join to prevent an automatic broadcast.
    embedded = (
        products.join(vectors, PRODUCT_KEY, "left")
        .withColumn("staged", F.lit(True))
        .hint("merge")
    )
    scored = with_details(
        deduplicate_pairs(true_pairs), embedded, "staged", "embedding", how="left"
    ).select(
        *PAIR_KEY,
        (F.col("left_staged") & F.col("right_staged")).isNull().alias("unknown"),
        cosine_similarity("left_embedding", "right_embedding").alias(
            "semantic_similarity"
        ),
    )
    # Checkpoint to avoid sending the vectors to Python twice, once for a filter and once for the output.
    return checkpoint(scored)


def _is_true_match() -> Column:
    return F.col("ground_truth_label") == TRUE_MATCH


def _count_true_pairs(true_pairs: DataFrame) -> DataFrame:
    return deduplicate_pairs(true_pairs).agg(F.count("*").alias("total_ground_truth"))
