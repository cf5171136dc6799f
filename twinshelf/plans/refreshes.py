"""Incremental refresh jobs for stored matches and warehouses. Only pairs whose vectors changed are rescored."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.operators import matching, updates
from twinshelf.operators.categories import build_category_table
from twinshelf.operators.differences import diff_opportunities
from twinshelf.operators.embeddings import build_embedding_table, find_changed_products
from twinshelf.operators.frames import broadcast_if_small
from twinshelf.operators.matching import MATCH_COLUMNS, MATCH_TABLE_COLUMNS
from twinshelf.operators.pairs import select_details, with_details
from twinshelf.operators.staging import get_latest_retailer_vectors
from twinshelf.plans.relations import PublishedRelations, Relations
from twinshelf.plans.steps import (
    publish_price_reports,
    publish_reports,
    publish_warehouse,
)
from twinshelf.session import checkpoint, run_concurrently
from twinshelf.settings import PAIR_KEY, PRODUCT_KEY, WIDE_PROFILE, MatchProfile
from twinshelf.sources import layout
from twinshelf.sources.build import Build
from twinshelf.sources.warehouse import Location, Warehouse


def refresh_matches_incrementally(
    spark: SparkSession,
    data_dir: str,
    since: datetime | str = "2024-02-01",
    profile: MatchProfile = WIDE_PROFILE,
    warehouse: Location = None,
) -> DataFrame:
    """Update the stored match table from vectors created at or after `since`, and return the changed pairs.

    A warehouse with a published build is refreshed as a whole, using that build's profile. Otherwise, the catalogs and
    `profile` must be those used to build its match table. A missing table is first bootstrapped from earlier vectors.
    """
    target = Warehouse.at(spark, warehouse)
    source = Relations(spark, data_dir, target)
    if latest_build := Build.latest(target):
        return _refresh_build(latest_build, latest_build.successor(), source)
    if not target.has(layout.MATCHES):
        initial_matches = _before(since, source).matches(
            "name", "description", profile=profile, ranked=True
        )
        target.publish(layout.MATCHES, initial_matches.select(*MATCH_TABLE_COLUMNS))

    latest_vectors = (
        get_latest_retailer_vectors(source.table("product_vectors"))
        .withColumn("changed", _is_new(since))
        .drop("created_at")
    )
    products = select_details(source.products, "name", "description").join(
        latest_vectors.hint("merge"), PRODUCT_KEY
    )
    rematch = matching.rematch_changed(
        target.read(layout.MATCHES), checkpoint(products), profile
    )
    target.replace_keys(layout.MATCHES, rematch.affected, rematch.after)
    return rematch.changes()


def refresh_warehouse_from_updates(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    since: datetime | str = "2024-02-01",
) -> DataFrame:
    """Apply listing updates and newer vectors to a published warehouse, and return the price opportunity changes.

    The refresh uses the warehouse's original profile and commits atomically. Rerunning it after an interruption
    produces the same tables and the same changes, which are also written to `mart.opportunity_changes`.
    `listing_updates` may contain just the new rows. An empty warehouse is first bootstrapped from the vectors created
    before `since`. Price-only updates leave the embeddings, the matches and their evaluation unchanged.
    """
    target = Warehouse.at(spark, warehouse)
    source = Relations(spark, data_dir, target)
    old_build = Build.latest(target) or publish_warehouse(
        _before(since, source), Build(target, WIDE_PROFILE)
    )
    if old_build.has(layout.REFRESHED_CATALOG):
        catalog = old_build.read(layout.REFRESHED_CATALOG)
    else:
        catalog = updates.build_initial_catalog(PublishedRelations(old_build).products)

    new_build = old_build.successor()
    new_build.publish(
        layout.REFRESHED_CATALOG,
        updates.merge_catalog_updates(catalog, source.table("listing_updates")),
    )
    _refresh_build(old_build, new_build, source)
    return new_build.read(layout.OPPORTUNITY_CHANGES)


def _refresh_build(old_build: Build, new_build: Build, source: Relations) -> DataFrame:
    """Refresh the analytics and marts of `new_build` from its products, commit it, and return the changed pairs.

    Vectors and LLM responses come from `source`, falling back to `old_build` for products that have none there.
    """
    if old_build.own_models:
        raise ValueError(
            "this warehouse was built with your own encoder or model; publish it again with them instead"
        )
    old_relations = PublishedRelations(old_build)
    products = PublishedRelations(new_build).products
    category_columns = ("ai_category", "category")
    categorized = (
        source.with_categories(products)
        .join(
            old_relations.categories.select(
                *PRODUCT_KEY, F.struct(*category_columns).alias("stored")
            ),
            PRODUCT_KEY,
            "left",
        )
        .withColumns(
            {name: F.coalesce(name, f"stored.{name}") for name in category_columns}
        )
    )
    changed_pairs, _ = run_concurrently(
        new_build.spark,
        [
            lambda: _refresh_matches(new_build, products, source),
            lambda: new_build.publish(
                layout.CATEGORIES, build_category_table(categorized)
            ),
        ],
    )
    if new_build.versions[layout.MATCHES] == old_build.versions[layout.MATCHES]:
        publish_price_reports(new_build)
    else:
        publish_reports(old_relations.true_pairs, new_build)
    changes = diff_opportunities(
        old_build.read(layout.OPPORTUNITIES), new_build.read(layout.OPPORTUNITIES)
    )
    new_build.publish(layout.OPPORTUNITY_CHANGES, changes)
    new_build.commit()
    return changed_pairs


def _refresh_matches(build: Build, products: DataFrame, source: Relations) -> DataFrame:
    """Replace the embeddings and matches affected by text or vector changes, and return the changed pairs."""
    existing_matches = build.read(layout.MATCHES).select(*PAIR_KEY, *MATCH_COLUMNS)
    changed_products = checkpoint(
        find_changed_products(
            source.with_vectors(products, "left"), build.read(layout.EMBEDDINGS)
        )
    )
    if changed_products.isEmpty():
        return matching.diff_matches(
            existing_matches.limit(0), existing_matches.limit(0)
        )

    affected_keys = broadcast_if_small(changed_products.select(*PRODUCT_KEY, "changed"))
    build.replace_keys(
        layout.EMBEDDINGS, affected_keys, build_embedding_table(changed_products)
    )
    vectors = (
        PublishedRelations(build)
        .vectors.join(affected_keys, PRODUCT_KEY, "left")
        .fillna({"changed": False})
    )
    rematch = matching.rematch_changed(
        existing_matches,
        vectors,
        build.profile,
        reworded=affected_keys.filter(~F.col("changed")),
    )
    enriched_matches = with_details(rematch.after, products, "name", "description")
    build.replace_keys(
        layout.MATCHES, rematch.affected, enriched_matches.select(*MATCH_TABLE_COLUMNS)
    )
    return rematch.changes()


def _is_new(since: datetime | str) -> Column:
    return F.col("created_at") >= F.lit(str(since)).cast("timestamp_ntz")


def _before(since: datetime | str, source: Relations) -> Relations:
    earlier_vectors = source.table("product_vectors").filter(~_is_new(since))
    return Relations(
        source.spark,
        source.folder,
        source.warehouse,
        given={"product_vectors": earlier_vectors},
    )
