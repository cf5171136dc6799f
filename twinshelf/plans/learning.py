"""Jobs that train a model, save it to the warehouse, and evaluate it on held-out products."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.functions.vectors import is_valid_vector
from twinshelf.models import category_classifier, pair_matcher, price_model
from twinshelf.models.encoder import HashingEncoder, learn_word_weights
from twinshelf.models.holdout import is_held_out
from twinshelf.operators.embeddings import Encoder, encode_products, input_text
from twinshelf.operators.evaluation import (
    compute_top1_accuracy,
    with_similarity_lower_bounds,
    with_ground_truth,
)
from twinshelf.operators.features import FEATURE_DETAILS, FEATURES, with_features
from twinshelf.operators.frames import union_by_name
from twinshelf.operators.matching import match_products
from twinshelf.operators.pairs import count_by_retailer
from twinshelf.plans.relations import MatchScope, open_relations
from twinshelf.plans.steps import publish_embeddings, log_summary
from twinshelf.session import checkpoint
from twinshelf.settings import PAIR_KEY, PRODUCT_KEY, WIDE_PROFILE
from twinshelf.sources import layout
from twinshelf.sources.warehouse import Location, Warehouse

CATEGORY_MODEL = "category_classifier"
PRICE_MODEL = "price_model"


def learn_categories(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Train a text classifier on LLM-generated labels and predict a category for every product."""
    label_columns = {
        "known_category": category_classifier.known_category(),
        "held_out": is_held_out("product_id"),
    }
    categorized = open_relations(spark, data_dir).categorized.withColumns(label_columns)
    products = checkpoint(
        categorized.select(*PRODUCT_KEY, "product_name", "description", *label_columns)
    )
    model = category_classifier.train_category_classifier(
        products.filter(~F.col("held_out"))
    )
    if model:
        Warehouse.at(spark, warehouse).save_model(CATEGORY_MODEL, model)
    predictions = category_classifier.with_predicted_category(products, model)
    log_summary(
        "held-out products",
        category_classifier.compute_category_accuracy(predictions.filter("held_out")),
    )
    return predictions.select(*PRODUCT_KEY, *label_columns, "predicted_category")


def learn_pair_matcher(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Fit similarity, text and price feature weights to the ground truth, and predict each match's probability."""
    source = open_relations(spark, data_dir)
    matches = with_features(source.matches(*FEATURE_DETAILS, ranked=True))
    matches = matches.select(*PAIR_KEY, "semantic_similarity", "match_rank", *FEATURES)
    labelled = checkpoint(
        with_ground_truth(matches, source.true_pairs).withColumn(
            "held_out", is_held_out("left_id")
        )
    )
    weights = pair_matcher.train_pair_matcher(labelled.filter(~F.col("held_out")))
    model = Warehouse.at(spark, warehouse).publish(layout.PAIR_MATCHER_WEIGHTS, weights)
    predictions = pair_matcher.with_match_probability(labelled, model)
    log_summary(
        "held-out pairs",
        pair_matcher.evaluate_pair_matcher(predictions.filter("held_out")),
    )
    return predictions.select(
        *PAIR_KEY, "semantic_similarity", "is_true", "held_out", "match_probability"
    )


def predict_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    word_slots: int = price_model.NUM_HASH_FEATURES,
) -> DataFrame:
    """Train a model on product text and predict a price for every product, including those without a valid price.

    `word_slots` is the number of hash features. Set it to a few times the vocabulary size of the catalogs.
    """
    staged = open_relations(spark, data_dir).products.withColumn(
        "held_out", is_held_out("product_id")
    )
    text_columns = "product_name", "description", "manufacturer"
    products = checkpoint(
        staged.select(*PRODUCT_KEY, *text_columns, "price_numeric", "held_out")
    )
    model = price_model.train_price_model(
        products.filter(~F.col("held_out")), word_slots
    )
    if model:
        Warehouse.at(spark, warehouse).save_model(PRICE_MODEL, model)
    predictions = price_model.with_predicted_price(products, model)
    log_summary(
        "held-out products",
        price_model.compute_price_error(predictions.filter("held_out")),
    )
    return predictions.drop(*text_columns)


def fine_tune_encoder(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Learn word weights from the ground-truth pairs and re-encode both catalogs with them.

    Pairs with a held-out left product are excluded so that `compare_encoders` can measure the improvement on them.
    """
    source = open_relations(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    products = checkpoint(
        source.products.select(*PRODUCT_KEY, "product_name", "description")
    )
    weights = learn_word_weights(
        products, source.true_pairs.filter(~is_held_out("left_id"))
    )
    encoder = HashingEncoder.tuned(target.publish(layout.WORD_WEIGHTS, weights))
    embeddings, _ = publish_embeddings(encode_products(products, encoder), target)
    return embeddings.select(
        *PRODUCT_KEY, input_text().alias("input_text"), "product_embedding"
    )


def compare_encoders(
    spark: SparkSession, data_dir: str, encoders: dict[str, Encoder] | None = None
) -> DataFrame:
    """Compute top-1 accuracy: how often our product's nearest competitor product is a ground-truth match.

    Compares the default encoder, the tuned encoder, and any additional named `encoders`. Each gets one row for the
    training split and one for the `held_out` split, which is the unbiased estimate.
    """
    source = open_relations(spark, data_dir)
    products = checkpoint(
        source.products.select(*PRODUCT_KEY, "product_name", "description")
    )
    tuned_encoder = HashingEncoder.tuned(
        learn_word_weights(products, source.true_pairs.filter(~is_held_out("left_id")))
    )
    eval_products = checkpoint(MatchScope(among=source.true_pairs).keep(products))
    catalog_sizes = count_by_retailer(eval_products)

    def find_nearest(name: str, encoder: Encoder) -> DataFrame:
        vectors = (
            encode_products(eval_products, encoder)
            .select(*PRODUCT_KEY, "embedding")
            .filter(is_valid_vector("embedding"))
        )
        vectors_with_bounds = with_similarity_lower_bounds(
            checkpoint(vectors), source.true_pairs
        )
        return match_products(
            vectors_with_bounds, replace(WIDE_PROFILE, floor=-1, cap=1), catalog_sizes
        ).withColumn("encoder", F.lit(name))

    top_matches = union_by_name(
        find_nearest(*item)
        for item in {
            "default": HashingEncoder(),
            "tuned": tuned_encoder,
            **(encoders or {}),
        }.items()
    )
    return compute_top1_accuracy(
        top_matches.withColumn("held_out", is_held_out("left_id")),
        source.true_pairs,
        "encoder",
        "held_out",
    )
