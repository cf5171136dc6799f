"""Tests for encoders and trained models, covering output invariants and quality on held-out data."""

import math
from statistics import fmean, median

import numpy as np
import pytest

from tests.support import (
    brute_force_cosines,
    assert_same_rows,
    day,
    brute_force_ranked_matches,
    read_rows,
    write_tables,
)
from twinshelf.models.adapters import make_batch_encoder, make_batch_categorizer
from twinshelf.models.category_classifier import with_predicted_category
from twinshelf.models.pair_matcher import with_match_probability
from twinshelf.models.price_model import with_predicted_price
from twinshelf.plans import builds, enrichment, learning
from twinshelf.plans.relations import Relations
from twinshelf.settings import CATEGORY_NAMES, PRODUCT_KEY
from twinshelf.sources.tables import SCHEMAS


def copy_tables_with_changes(source_dir: str, target_dir, **transforms) -> str:
    """Copy the input tables, applying the given transform to each named table's rows."""
    tables = {table: read_rows(source_dir, table) for table in SCHEMAS}
    return write_tables(
        target_dir,
        **tables
        | {table: transform(tables[table]) for table, transform in transforms.items()},
    )


def compute_embedding_cosines(embeddings) -> dict[tuple[int, int], float]:
    return brute_force_cosines(
        embeddings.select(*PRODUCT_KEY, "product_embedding").collect()
    )


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    positives, negatives = (
        [score for score, label in zip(scores, labels) if label == target]
        for target in (True, False)
    )
    return fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)


def test_fine_tuned_encoder_finds_more_held_out_matches_than_default(spark, sample_dir):
    true_pairs = set(read_rows(sample_dir, "true_pairs"))
    held_out_ids = {left for left, _ in true_pairs if left % 5 == 0}
    correct_counts = {}
    for name, job in (
        ("default", enrichment.embed_products),
        ("tuned", learning.fine_tune_encoder),
    ):
        cosines = compute_embedding_cosines(job(spark, sample_dir))
        true_pair_cosines, mean_cosine = [
            cosines[pair] for pair in true_pairs if pair in cosines
        ], fmean(cosines.values())
        assert fmean(cosine > mean_cosine for cosine in true_pair_cosines) > 0.95
        assert fmean(cosine >= 0.6 for cosine in true_pair_cosines) > 0.5
        correct_counts[name] = sum(
            row[:2] in true_pairs
            for row in brute_force_ranked_matches(cosines, -1, cap=1)
            if row[0] in held_out_ids
        )

    assert correct_counts["tuned"] > correct_counts["default"]
    held_out_metrics = learning.compare_encoders(spark, sample_dir).filter("held_out")
    assert (
        dict(held_out_metrics.select("encoder", "correct_picks").collect())
        == correct_counts
    )


def test_custom_models_override_stored_embeddings_and_category_replies(
    spark, odd_dir, warehouse
):
    def load_encoder():
        return lambda texts: [
            np.ones(768) if text.startswith("FAR") else None for text in texts
        ]

    def load_model():
        return lambda prompts: [f" {prompt.splitlines()[-1]} " for prompt in prompts]

    builds.publish_layers(
        spark,
        odd_dir,
        warehouse,
        make_batch_encoder(load_encoder, 3),
        make_batch_categorizer(load_model, 3),
    )
    assert spark.sql(
        "SELECT left_name, right_name FROM analytics.matches_wide"
    ).collect() == [("FAR CAMERA", "FAR")]
    categories = spark.sql(
        "SELECT category FROM analytics.categorize_products WHERE product_id = 123"
    )
    assert_same_rows(categories, [("DESCRIPTION: HUB",), ("DESCRIPTION: N/A",)])


def test_category_prompt_includes_all_categories_and_product_name(spark, odd_dir):
    for row in enrichment.categorize_products(
        spark, odd_dir, model=lambda prompt: prompt
    ).collect():
        assert all(
            text in row.ai_category for text in (*CATEGORY_NAMES, row.product_name)
        )


def test_category_classifier_is_accurate_and_reloadable_without_label_leakage(
    spark, sample_dir, tmp_path, warehouse
):
    rows = learning.learn_categories(spark, sample_dir, warehouse).collect()
    is_correct = [
        row.predicted_category == row.known_category
        for row in rows
        if row.held_out and row.known_category
    ]
    assert len(is_correct) > 100 and fmean(is_correct) > 0.9

    predictions = [(*row[:2], row.predicted_category) for row in rows]
    model = warehouse.load_model(learning.CATEGORY_MODEL)
    reloaded_predictions = with_predicted_category(
        Relations(spark, sample_dir).products, model
    )
    masked_dir = copy_tables_with_changes(
        sample_dir,
        tmp_path,
        category_replies=lambda rows: [row for row in rows if row[0] % 5],
    )
    for actual in (reloaded_predictions, learning.learn_categories(spark, masked_dir)):
        assert_same_rows(actual.select(*PRODUCT_KEY, "predicted_category"), predictions)


def test_match_probabilities_are_low_without_positive_labels(spark, odd_dir, tmp_path):
    rows = learning.learn_pair_matcher(
        spark, copy_tables_with_changes(odd_dir, tmp_path, true_pairs=lambda rows: [])
    ).collect()
    assert rows and all(0 < row.match_probability < 0.1 for row in rows)


def test_numeric_tokens_and_descriptions_affect_predicted_price(spark, tmp_path):
    variants = [
        ("TV 32", "plain", "200"),
        ("TV 65", "plain", "800"),
        ("TV 32", "gold plated", "600"),
    ]
    folder = write_tables(
        tmp_path,
        left_products=[
            (product_id, *variants[product_id % 3], day(0))
            for product_id in range(3000)
        ],
    )
    small, large, gold_plated = (
        learning.predict_prices(spark, folder).orderBy("product_id").take(3)
    )
    assert (
        large.predicted_price > gold_plated.predicted_price > 2 * small.predicted_price
    )


def test_price_model_is_accurate_and_reloadable_without_label_leakage(
    spark, sample_dir, tmp_path, warehouse
):
    rows = learning.predict_prices(spark, sample_dir, warehouse).collect()
    priced_rows = [row for row in rows if row.price_numeric and row.price_numeric > 0]
    baseline_price = median(
        row.price_numeric for row in priced_rows if not row.held_out
    )
    median_log_error = median(
        abs(math.log(row.predicted_price / float(row.price_numeric)))
        for row in priced_rows
        if row.held_out
    )
    assert median_log_error < 0.4 * median(
        abs(math.log(baseline_price / row.price_numeric))
        for row in priced_rows
        if row.held_out
    )

    def mask_held_out_prices(listings: list[tuple]) -> list[tuple]:
        return [row if row[0] % 5 else (*row[:-2], "1", row[-1]) for row in listings]

    predictions = [(*row[:2], row.predicted_price) for row in rows if not row.held_out]
    reloaded_predictions = with_predicted_price(
        Relations(spark, sample_dir).products,
        warehouse.load_model(learning.PRICE_MODEL),
    )
    masked_dir = copy_tables_with_changes(
        sample_dir,
        tmp_path,
        left_products=mask_held_out_prices,
        right_products=mask_held_out_prices,
    )
    for actual in (reloaded_predictions, learning.predict_prices(spark, masked_dir)):
        assert_same_rows(
            actual.filter("product_id % 5 != 0").select(
                *PRODUCT_KEY, "predicted_price"
            ),
            predictions,
        )


@pytest.mark.parametrize(
    "job, law",
    [
        (
            learning.learn_categories,
            lambda row: row.predicted_category in map(str.upper, CATEGORY_NAMES),
        ),
        (learning.learn_pair_matcher, lambda row: 0 <= row.match_probability <= 1),
        (learning.predict_prices, lambda row: 0 < row.predicted_price < math.inf),
        (
            learning.fine_tune_encoder,
            lambda row: math.isclose(
                math.hypot(*row.product_embedding), 1, rel_tol=1e-6
            ),
        ),
    ],
    ids=["categories", "pairs", "prices", "encoder"],
)
def test_training_handles_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, job, law
):
    rows = job(spark, odd_dir).collect()
    assert rows and all(map(law, rows))
    assert job(spark, empty_dir).isEmpty()


def test_predictions_with_zero_or_one_training_example(spark, odd_dir, tmp_path):
    def make_id_filter(*ids: int):
        return lambda rows: [row for row in rows if row[0] in ids]

    no_examples_dir = copy_tables_with_changes(
        odd_dir,
        tmp_path / "nothing",
        left_products=make_id_filter(5),
        right_products=make_id_filter(10),
    )
    assert {
        row.predicted_category
        for row in learning.learn_categories(spark, no_examples_dir).collect()
    } == {"OTHER"}
    assert {
        row.predicted_price
        for row in learning.predict_prices(spark, no_examples_dir).collect()
    } == {None}

    one_example_dir = copy_tables_with_changes(
        odd_dir,
        tmp_path / "one",
        left_products=make_id_filter(123),
        right_products=make_id_filter(10),
    )
    assert {
        row.predicted_category
        for row in learning.learn_categories(spark, one_example_dir).collect()
    } == {"ELECTRONICS"}
    assert {
        row.predicted_price
        for row in learning.predict_prices(spark, one_example_dir).collect()
    } == {100.0}
