"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from tests.small_shop import write_small_shop_tables
from tests.support import configured, day, get_executed_plan, write_tables
from twinshelf.operators import matching
from twinshelf.operators.pairs import with_details
from twinshelf.plans import builds, match_reports, pricing
from twinshelf.plans.directory import get_jobs
from twinshelf.plans.relations import Relations, open_relations
from twinshelf.sources.blocks import BlockStore

# Make the planner treat a few kilobytes the way it treats terabytes under the default configuration.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4_000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4_000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


def test_product_lookups_use_skew_join_for_hot_keys(spark, tmp_path, warehouse):
    product_ids = range(15_000)
    data_dir = write_tables(
        tmp_path,
        left_products=[(i, "name", None, "1", day(0)) for i in product_ids],
        right_products=[(i, "name", None, None, "1", day(0)) for i in product_ids],
        true_pairs=[pair for i in product_ids for pair in ((i, i), (1, i), (i, 2))],
    )
    builds.publish_layers(spark, data_dir, warehouse)
    with configured(spark, LARGE_TABLE_CONF):
        for source in (
            Relations(spark, data_dir),
            open_relations(spark, warehouse.root),
        ):
            for products_df, detail_column in (
                (source.products, "price"),
                (source.categorized, "category"),
            ):
                pairs_df = with_details(
                    source.true_pairs.distinct(), products_df, detail_column
                )
                pairs_df.collect()
                assert get_executed_plan(pairs_df).count("(skew=true)") == 2


def test_price_reports_scan_each_table_once_and_never_shuffle_pairs(
    spark, sample_dir, monkeypatch
):
    pre_match_plans = []
    original_write = BlockStore.write

    def spy_write(df, *args):
        pre_match_plans.append(get_executed_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(BlockStore, "write", spy_write)
    post_match_plan = get_executed_plan(pricing.parity_products(spark, sample_dir))
    assert [plan.count("FileScan") for plan in pre_match_plans] == [4]
    assert not re.search("Exchange|Join|Window|FileScan", post_match_plan)


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        get_executed_plan(match_reports.match_kpis(spark, sample_dir)),
    )


def test_listing_deduplication_uses_partial_aggregation(spark, sample_dir):
    plan = get_executed_plan(Relations(spark, sample_dir).products)
    assert "partial_max" in plan and "Window" not in plan


def test_match_reads_use_partition_pruning_and_predicate_pushdown(
    spark, odd_dir, warehouse
):
    builds.publish_layers(spark, odd_dir, warehouse)
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        tier_plan = get_executed_plan(
            match_reports.high_confidence_rate(spark, warehouse.root)
        )
        sql_plan = get_executed_plan(
            spark.sql(
                "SELECT * FROM analytics.matches_wide WHERE match_confidence = 'HIGH'"
            )
        )
        product_plan = get_executed_plan(
            match_reports.matches_for_product(spark, warehouse.root)
        )
    for plan in (tier_plan, sql_plan):
        assert re.search(r"PartitionFilters: \[[^]]*match_confidence#\d+ = HIGH", plan)
    assert "EqualTo(left_id,123)" in product_plan


OWN, RIVALS = {1, 2, 3, 4}, {11, 12, 13, 14, 15}
PRICE_AND_SIMILARITY_QUESTION = "Show matches with left price under $150 and right price over $90 and similarity above 0.9"


@pytest.mark.parametrize(
    "name, settings, expected",
    [
        ("parity_products", {}, [({1, 2, 4}, {11, 12, 13, 14}, 0.7, None)]),
        ("price_intelligence", {}, [({1, 2, 4}, RIVALS, 0.7, None)]),
        ("compare_encoders", {}, [({1, 2}, RIVALS, -1, 1)] * 2),
        ("products_under_price", {"limit": 150}, [({1, 4}, RIVALS, 0.6, 1)]),
        ("top_priced_matches", {}, [(OWN, RIVALS, 0.8, 10)]),
    ],
)
def test_report_filters_are_pushed_down_to_cosine_join(
    spark, tmp_path, monkeypatch, name, settings, expected
):
    calls, original_join = [], matching.cosine_join

    def spy_join(products, sizes, floor, best, top):
        rows = products.select("source_retailer", "product_id").collect()
        calls.append(
            (
                *(
                    {row[1] for row in rows if row[0] == side}
                    for side in ("LEFT", "RIGHT")
                ),
                floor,
                best,
            )
        )
        return original_join(products, sizes, floor, best, top)

    monkeypatch.setattr(matching, "cosine_join", spy_join)
    get_jobs()[name](spark, write_small_shop_tables(tmp_path), **settings)
    assert calls == expected
