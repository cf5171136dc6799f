"""A regression model that predicts a product's price from its name, description, manufacturer and retailer."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.text import LETTERS_OR_DIGITS_PATTERN, LETTERS_PATTERN, words
from twinshelf.session import checkpoint

NUM_HASH_FEATURES = 2**17
# Term frequency multiplier for name and manufacturer words; numbers and description words have weight 1.
NAME_WORD_WEIGHT = 12
# For a name word, the penalty has the weight of about half an example, so its effect shrinks as the training set grows.
L2_PENALTY = 0.5 * NAME_WORD_WEIGHT**2
MAX_ITERATIONS = 30
LOWEST_PRICE, HIGHEST_PRICE = 0.01, 1e8


def train_price_model(
    products: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> PipelineModel | None:
    """Fit a ridge regression of log price on staged products with a positive price, or return None if there are none.

    Words are hashed into `num_features` buckets, each with a multiplicative effect on price. Numbers and description
    words are often shared by cheap and expensive products, so their factors are regularized more strongly toward 1.
    """
    priced_df = _with_words(products.filter(F.col("price_numeric") > 0))
    count = priced_df.count()
    if not count:
        return None
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features
    )
    train_df = hashing_tf.transform(priced_df).select(
        "features", F.log("price_numeric").alias("label")
    )
    ridge = LinearRegression(
        solver="l-bfgs",
        regParam=L2_PENALTY / count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    return PipelineModel([hashing_tf, ridge.fit(checkpoint(train_df))])


def with_predicted_price(products: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_price`, rounded to two decimal places, to staged products."""
    if model is None:
        return products.withColumn("predicted_price", F.lit(None).cast("double"))
    log_price = F.greatest(
        F.least("prediction", F.lit(math.log(HIGHEST_PRICE))),
        F.lit(math.log(LOWEST_PRICE)),
    )
    predicted_price = F.round(F.exp(log_price), 2).alias("predicted_price")
    return model.transform(_with_words(products)).select(
        *products.columns, predicted_price
    )


def compute_price_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and median absolute log error of products with a positive actual price."""
    abs_log_error = F.abs(F.log(F.col("predicted_price") / F.col("price_numeric")))
    return predictions.filter(F.col("price_numeric") > 0).agg(
        F.count("*").alias("priced_products"),
        F.percentile_approx(abs_log_error, 0.5).alias("median_abs_log_error"),
    )


def _with_words(products: DataFrame) -> DataFrame:
    name_words = words(
        F.concat_ws(" ", "product_name", "manufacturer"), LETTERS_PATTERN
    )
    name_words = F.array_append(
        name_words, F.concat(F.lit("sold by "), "source_retailer")
    )
    detail_words = words(
        F.concat_ws(" ", "product_name", "manufacturer", "description"),
        LETTERS_OR_DIGITS_PATTERN,
    )
    detail_words = F.transform(
        F.array_except(detail_words, name_words),
        lambda word: F.concat(F.lit("detail "), word),
    )
    return products.withColumn(
        "words",
        F.concat(F.flatten(F.array_repeat(name_words, NAME_WORD_WEIGHT)), detail_words),
    )
