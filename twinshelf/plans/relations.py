"""Shared input relations for jobs, either derived from the input tables or read from a warehouse."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.operators import evaluation, matching, pricing, staging, updates
from twinshelf.operators.categories import with_stored_categories
from twinshelf.operators.cosine_join import MAX_TILE_EDGE
from twinshelf.operators.embeddings import select_valid_vectors
from twinshelf.operators.frames import union_by_name
from twinshelf.operators.pairs import (
    SideSizes,
    count_by_retailer,
    is_left,
    select_pair_side,
    select_details,
    with_details,
)
from twinshelf.session import checkpoint
from twinshelf.settings import (
    HIGH,
    LEFT,
    LOW,
    MEDIUM,
    PAIR_KEY,
    PRODUCT_KEY,
    WIDE_PROFILE,
    MatchProfile,
)
from twinshelf.sources import layout
from twinshelf.sources.build import Build
from twinshelf.sources.tables import has_table, read_table
from twinshelf.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_CATALOGS = {
    retailer: table.removeprefix("raw.")
    for retailer, table in layout.RAW_CATALOGS.items()
}
RAW_TABLES = (*RAW_CATALOGS.values(), "true_pairs")


@dataclass(frozen=True)
class MatchScope:
    """Filters for the products to match. They are applied before matching wherever that does not affect ranks.

    `own` and `rival` are predicates on each side's staged columns, and `among` holds the `left_id`s to include.
    If `top` is set, only that many of the most similar matches in scope are required.
    """

    own: Column | None = None
    rival: Column | None = None
    among: DataFrame | None = None
    top: int | None = None

    @property
    def narrows_own(self) -> bool:
        """Whether the scope filters our own products."""
        return self.own is not None or self.among is not None

    def own_ids(self, products: DataFrame) -> DataFrame:
        """Return the `left_id`s in scope. Spark propagates a predicate on the id to the other side of a later join."""
        filtered = products if self.own is None else products.filter(self.own)
        return select_pair_side(select_details(self.keep(filtered)), LEFT)

    def keep(self, products: DataFrame, all_rivals: bool = True) -> DataFrame:
        """Filter to the products that need to be matched."""
        if self.own is not None:
            products = products.filter(~is_left() | self.own)
        if self.rival is not None and not all_rivals:
            products = products.filter(is_left() | self.rival)
        if self.among is not None:
            ids = self.among.select(
                F.lit(LEFT).alias("source_retailer"),
                F.col("left_id").alias("product_id"),
            )
            flagged = products.join(
                ids.distinct().withColumn("listed", F.lit(True)), PRODUCT_KEY, "left"
            )
            products = flagged.filter(~is_left() | F.col("listed")).drop("listed")
        return products


class Relations:
    """Derives the shared relations from input tables.

    Tables are looked up in `given`, then in `folder`, then in the raw layer of `warehouse`, which defaults to the
    warehouse in the same folder. `profile` is the profile used for the match table.
    """

    profile = WIDE_PROFILE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse | None = None,
        given: dict[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.warehouse = warehouse or Warehouse(spark, folder)
        self.given = given or {}

    def table(self, name: str) -> DataFrame:
        """Return an input table by name."""
        if name in self.given:
            return self.given[name]
        if not has_table(self.spark, self.folder, name) and self.warehouse.has(
            f"raw.{name}"
        ):
            return self.warehouse.read(f"raw.{name}")
        return read_table(self.spark, self.folder, name)

    def listings_of(self, retailer: str) -> DataFrame:
        """Return one retailer's raw listings in the standard schema."""
        return staging.standardize_listings(
            self.table(RAW_CATALOGS[retailer]), retailer
        )

    @cached_property
    def listings(self) -> DataFrame:
        """The raw listings of both retailers."""
        return union_by_name(map(self.listings_of, RAW_CATALOGS))

    @cached_property
    def true_pairs(self) -> DataFrame:
        """The confirmed pairs, including duplicates."""
        return self.table("true_pairs")

    @cached_property
    def products(self) -> DataFrame:
        """The staged products of both retailers."""
        return staging.stage_products(self.listings)

    @cached_property
    def categorized(self) -> DataFrame:
        """The staged products with their `category`."""
        return self.with_categories(self.products)

    @cached_property
    def categories(self) -> DataFrame:
        """The key and `category` of every staged product. May include other columns."""
        return self.categorized

    def with_categories(self, products: DataFrame) -> DataFrame:
        """Join the stored categories onto staged products."""
        return with_stored_categories(products, self.table("category_replies"))

    @cached_property
    def vectors(self) -> DataFrame:
        """The current `embedding` of every product that has a valid one."""
        return staging.get_latest_retailer_vectors(self.table("product_vectors")).drop(
            "created_at"
        )

    def with_vectors(self, products: DataFrame, how: str = "inner") -> DataFrame:
        """Join vectors onto staged products. Spark underestimates their size, so a merge hint prevents a broadcast."""
        return products.join(self.vectors.hint("merge"), PRODUCT_KEY, how)

    def matches(
        self,
        *detail_cols: str,
        profile: MatchProfile | None = None,
        ranked: bool = False,
        down_to: str = LOW,
        best: int | None = None,
        min_similarity: float = -1,
        wanted: MatchScope = MatchScope(),
    ) -> DataFrame:
        """Return the match table, or the matches for another `profile`, with `detail_cols` for both products.

        Spark cannot push filters or projections down into the matching, so callers specify them explicitly:

        - `ranked`: include the `match_rank` column, which may be missing otherwise
        - `down_to` and `min_similarity`: the lowest tier and similarity to include
        - `best`: the maximum number of matches for each of our products
        - `wanted`: the products in scope; our products are filtered exactly, the competitor's on a best-effort basis
        """
        narrowed_profile = (profile or self.profile).narrowed(
            down_to, best, min_similarity
        )
        return self._matches(
            tuple(dict.fromkeys(detail_cols)), narrowed_profile, ranked, wanted
        )

    def cluster_links(self) -> DataFrame:
        """Return edges that form the same connected components as the HIGH matches."""
        return matching.find_spanning_pairs(
            self.with_vectors(select_details(self.products)),
            self.profile.narrowed(HIGH),
        )

    def prices(self, *detail_cols: str, **match_options: object) -> DataFrame:
        """Return price intelligence for the given `matches` arguments. May include extra rows and columns."""
        default_options = {
            "down_to": MEDIUM,
            "wanted": MatchScope(own=has_price(), rival=has_price()),
        }
        return pricing.price_intelligence(
            self.matches("price", *detail_cols, **default_options | match_options)
        )

    def validation(
        self, profile: MatchProfile | None = None, ranked: bool = False
    ) -> DataFrame:
        """Return the match table, or the matches for another `profile`, labelled true or false."""
        return evaluation.validate_matches(
            self.matches(profile=profile, ranked=ranked), self.true_pairs
        )

    def validation_and_prices(self) -> tuple[DataFrame, DataFrame]:
        """Return labelled matches and price intelligence with names and categories, both from the same matches."""
        matches = checkpoint(self.matches("name", "price", "category"))
        return evaluation.validate_matches(
            matches, self.true_pairs
        ), pricing.price_intelligence(matches)

    def confirmed_validation(self) -> DataFrame:
        """Return at least the `validation` rows labelled true, scoring only the confirmed pairs."""
        return evaluation.validate_true_pairs(
            self.true_pairs, self.products, self.vectors, self.profile
        )

    def _matches(
        self,
        detail_cols: tuple[str, ...],
        profile: MatchProfile,
        ranked: bool,
        wanted: MatchScope,
    ) -> DataFrame:
        ranked = ranked or profile.cap is not None
        products = wanted.keep(self._described_by(detail_cols), all_rivals=ranked)
        sizes = self._sizes()
        # Recounting the filtered products costs an extra pass, so only do it if it can reduce the number of tiles.
        if wanted.narrows_own and sizes.left > MAX_TILE_EDGE:
            sizes = count_by_retailer(products)
        pairs = matching.score_pairs(
            self.with_vectors(select_details(products, *detail_cols)),
            sizes,
            profile,
            wanted.top,
        )
        return (
            matching.rank_and_tier_pairs(pairs, profile, sizes.right)
            if ranked
            else matching.with_tiers(pairs, profile)
        )

    def _sizes(self) -> SideSizes:
        return count_by_retailer(self.table("product_vectors"))

    def _described_by(self, detail_cols: tuple[str, ...]) -> DataFrame:
        return self.categorized if "category" in detail_cols else self.products


class PublishedRelations(Relations):
    """Reads the shared relations from the tables of a single build."""

    def __init__(self, build: Build) -> None:
        super().__init__(build.spark, build.root, build)
        self.profile = build.profile

    def table(self, name: str) -> DataFrame:
        return (
            self.warehouse.read(f"raw.{name}")
            if self.warehouse.has(f"raw.{name}")
            else super().table(name)
        )

    @cached_property
    def products(self) -> DataFrame:
        if self.warehouse.has(layout.REFRESHED_CATALOG):
            return updates.to_staged_schema(
                self.warehouse.read(layout.REFRESHED_CATALOG)
            )
        return union_by_name(map(self.warehouse.read, layout.STAGED_CATALOGS.values()))

    @cached_property
    def categories(self) -> DataFrame:
        return self.warehouse.read(layout.CATEGORIES).select(
            *PRODUCT_KEY, "ai_category", "category"
        )

    def with_categories(self, products: DataFrame) -> DataFrame:
        return products.join(self.categories, PRODUCT_KEY, "left")

    @cached_property
    def vectors(self) -> DataFrame:
        return select_valid_vectors(self.warehouse.read(layout.EMBEDDINGS)).select(
            *PRODUCT_KEY, "embedding"
        )

    def cluster_links(self) -> DataFrame:
        return self.matches(down_to=HIGH)

    def prices(self, *detail_cols: str, **match_options: object) -> DataFrame:
        return self.warehouse.read(layout.PRICE_INTELLIGENCE)

    def validation(
        self, profile: MatchProfile | None = None, ranked: bool = False
    ) -> DataFrame:
        if profile and not self.profile.covers(profile):
            return super().validation(profile, ranked)
        return matching.filter_matches_to_profile(
            self.warehouse.read(layout.VALIDATION),
            self.profile,
            profile or self.profile,
        )

    def validation_and_prices(self) -> tuple[DataFrame, DataFrame]:
        return self.validation(), self.prices()

    def confirmed_validation(self) -> DataFrame:
        return self.validation()

    def _matches(
        self,
        detail_cols: tuple[str, ...],
        profile: MatchProfile,
        ranked: bool,
        wanted: MatchScope,
    ) -> DataFrame:
        if not self.profile.covers(profile):
            log.warning(
                "matching the stored vectors again: %s needs more than the stored %s",
                profile,
                self.profile,
            )
            return super()._matches(detail_cols, profile, ranked, wanted)
        matches = matching.filter_matches_to_profile(
            self.warehouse.read(layout.MATCHES), self.profile, profile
        )
        if wanted.narrows_own:
            matches = matches.join(
                wanted.own_ids(self._described_by(detail_cols)), "left_id", "left_semi"
            )
        if missing_cols := tuple(
            name for name in detail_cols if f"left_{name}" not in matches.columns
        ):
            matches = with_details(
                matches, self._described_by(missing_cols), *missing_cols
            )
        prefixed_cols = (
            f"{side}_{name}" for name in detail_cols for side in ("left", "right")
        )
        return matches.select(*PAIR_KEY, *prefixed_cols, *matching.MATCH_COLUMNS)

    def _sizes(self) -> SideSizes:
        return count_by_retailer(self.products)


def has_price() -> Column:
    """Return a predicate for staged products with a non-null price."""
    return F.col("price_numeric").isNotNull()


def open_relations(spark: SparkSession, data_dir: str) -> Relations:
    """Open the relations of the latest committed build in `data_dir`, falling back to its input tables."""
    build = Build.latest(Warehouse(spark, data_dir))
    return PublishedRelations(build) if build else Relations(spark, data_dir)


def build_staged_catalog(source: Relations, retailer: str) -> DataFrame:
    """Build one retailer's staging table. Only the competitor's catalog has a `manufacturer` column."""
    products = staging.stage_products(source.listings_of(retailer))
    return products.drop("manufacturer") if retailer == LEFT else products
