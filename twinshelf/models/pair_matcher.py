"""Logistic regression on similarity, text and price features, trained on confirmed pairs.

The model is stored as a small table of weights, so it is easy to inspect and Spark scores it as a column expression.
"""

import math

import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.session import checkpoint

INTERCEPT = "intercept"
# The L2 penalty has the weight of about this many examples, so its effect shrinks as the training set grows.
REGULARIZATION_STRENGTH = 1.0
# Floating-point sums vary slightly with aggregation order; rounding keeps reruns reproducible.
WEIGHT_DECIMALS = 6


def train_pair_matcher(matches: DataFrame) -> DataFrame:
    """Fit a `weight` per feature (`signal`) on matches that have the pair features and the `is_true` label.

    If either class is missing, the model has only an intercept: the log-odds of the smoothed positive rate.
    """
    feature_cols = _build_feature_columns()
    features = array_to_vector(F.array(*feature_cols.values())).alias("features")
    train_df = checkpoint(
        matches.select(features, F.col("is_true").cast("double").alias("label"))
    )
    n_pos, n_neg = train_df.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    weights = {INTERCEPT: math.log((n_pos + 1) / (n_neg + 1))}
    if n_pos and n_neg:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARIZATION_STRENGTH / (n_pos + n_neg)
        ).fit(train_df)
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        }
    rounded = [round(weight, WEIGHT_DECIMALS) for weight in weights.values()]
    return matches.sparkSession.createDataFrame(
        pa.table({"signal": list(weights), "weight": rounded})
    ).coalesce(1)


def with_match_probability(matches: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Add `match_probability` to matches that have the pair features."""
    feature_cols = {INTERCEPT: F.lit(1.0), **_build_feature_columns()}
    weights = dict(weights_df.select("signal", "weight").head(len(feature_cols)))
    log_odds = sum(
        feature * weights.get(name, 0.0) for name, feature in feature_cols.items()
    )
    return matches.withColumn("match_probability", 1 / (1 + F.exp(-log_odds)))


def evaluate_pair_matcher(scored_pairs: DataFrame) -> DataFrame:
    """Return one row with the count, mean squared error and ROC AUC of scored pairs labelled with `is_true`."""
    labelled_df = scored_pairs.select(
        "match_probability", F.col("is_true").cast("double").alias("label")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="match_probability")
    return labelled_df.agg(
        F.count("*").alias("pairs"),
        F.avg((F.col("match_probability") - F.col("label")) ** 2).alias(
            "mean_squared_error"
        ),
        F.when(F.min("label") < F.max("label"), evaluator.evaluate(labelled_df)).alias(
            "area_under_roc"
        ),
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build non-null feature columns, with long tails capped or log-scaled so that price outliers cannot dominate."""
    relative_gap = F.least(F.abs("price_diff_sym_pct"), F.lit(200.0)) / 100
    is_unpriced = F.isnull("price_diff_sym_pct")
    return {
        "similarity": F.col("semantic_similarity"),
        "is_first_match": (F.col("match_rank") == 1).cast("double"),
        "log_rank": F.log("match_rank"),
        "name_jaccard": F.col("name_jaccard"),
        "desc_jaccard": F.col("desc_jaccard"),
        "log_name_levenshtein": F.log1p("name_levenshtein"),
        "log_token_overlap": F.log1p("token_overlap"),
        "log_price_gap": F.log1p(F.coalesce("price_diff_abs", F.lit(0))),
        "relative_price_gap": F.when(is_unpriced, 0.0).otherwise(relative_gap),
        "is_unpriced": is_unpriced.cast("double"),
    }
