"""A text classifier trained on LLM-generated labels, so that new products can be categorized without an LLM call."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.text import LETTERS_PATTERN, words
from twinshelf.operators.embeddings import input_text
from twinshelf.settings import CATEGORY_NAMES, FALLBACK_CATEGORY

NUM_HASH_FEATURES = 2**16
SMOOTHING = 0.01


def known_category() -> Column:
    """Return `category` if it exactly matches one of the uppercased `CATEGORY_NAMES`, otherwise null."""
    return F.when(
        F.col("category").isin([name.upper() for name in CATEGORY_NAMES]),
        F.col("category"),
    )


def train_category_classifier(
    products: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> PipelineModel | None:
    """Fit a naive Bayes classifier on the products with a `known_category`, or return None if there are none.

    Naive Bayes trains in a single counting pass and is robust to label noise.
    """
    labelled_df = _with_words(products.dropna(subset="known_category"))
    indexer = StringIndexer(
        inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(labelled_df)
    if not indexer.labels:
        return None
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features
    )
    nb_model = NaiveBayes(smoothing=SMOOTHING).fit(
        hashing_tf.transform(indexer.transform(labelled_df))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return PipelineModel([hashing_tf, nb_model, label_converter])


def with_predicted_category(
    products: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add `predicted_category` to staged products."""
    if model is None:
        return products.withColumn("predicted_category", F.lit(FALLBACK_CATEGORY))
    return model.transform(_with_words(products)).select(
        *products.columns, "predicted_category"
    )


def compute_category_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled products and the prediction accuracy on them."""
    is_correct = (F.col("predicted_category") == F.col("known_category")).cast("int")
    return predictions.agg(
        F.count(is_correct).alias("labelled_products"),
        F.avg(is_correct).alias("accuracy"),
    )


def _with_words(products: DataFrame) -> DataFrame:
    return products.withColumn("words", words(input_text(), LETTERS_PATTERN))
