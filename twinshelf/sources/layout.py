"""Warehouse layers, and the names and storage layout of tables shared between jobs."""

from twinshelf.settings import LEFT, PAIR_KEY, PRODUCT_KEY, RIGHT

LAYERS = ("raw", "staging", "analytics", "mart")

RAW_CATALOGS = {LEFT: "raw.left_products", RIGHT: "raw.right_products"}
TRUE_PAIRS = "raw.true_pairs"
QUARANTINE = "raw.quarantine"
LOAD_REPORT = "raw.load_report"

STAGED_CATALOGS = {
    LEFT: "staging.stage_left_catalog",
    RIGHT: "staging.stage_right_catalog",
}
CURRENT_CATALOG = "staging.current_catalog"
# Catalog snapshot from the last refresh of a published warehouse. Its analytics and mart tables are derived from this.
REFRESHED_CATALOG = "staging.refreshed_catalog"

EMBEDDINGS = "analytics.product_embeddings"
CATEGORIES = "analytics.categorize_products"
MATCHES = "analytics.matches_wide"
CAPPED_MATCHES = "analytics.matches_capped"
COMPETITOR_MATCHES = "analytics.competitor_matches"
TIER_CUTOFFS = "analytics.confidence_cutoffs"
PAIR_FEATURES = "analytics.product_pair_features"
PRICE_INTELLIGENCE = "analytics.price_intelligence"
VALIDATION = "analytics.match_validation"
CURRENT_POSITIONS = "analytics.current_price_positions"
DAILY_RANGES = "analytics.daily_price_ranges"
BEST_OWN_MATCHES = "analytics.best_own_matches"
PAIR_MATCHER_WEIGHTS = "analytics.pair_matcher_weights"
WORD_WEIGHTS = "analytics.encoder_word_weights"

OPPORTUNITIES = "mart.price_opportunities"
OPPORTUNITY_CHANGES = "mart.opportunity_changes"
MARKET_POSITIONS = "mart.market_positions"
ALERTS = "mart.undercut_alerts"

# Tables that exist only in a refreshed build.
REFRESH_TABLES = (REFRESHED_CATALOG, OPPORTUNITY_CHANGES)

# Each full build writes one metadata row with its settings, table versions and observed metrics.
BUILD_INFO = "build_info"
BUILD_INFO_SCHEMA = (
    "profile struct<floor double, medium double, high double, cap long, recall double, cells long>, "
    "own_models boolean, versions map<string, string>, figures map<string, map<string, long>>"
)

# Merge keys of the tables that support upserts.
UPSERT_KEYS = {
    CURRENT_CATALOG: PRODUCT_KEY,
    CURRENT_POSITIONS: PAIR_KEY,
    DAILY_RANGES: [*PRODUCT_KEY, "price_date"],
    BEST_OWN_MATCHES: ["right_id"],
}

# These tables are bucketed and sorted by key, so key lookups scan a single bucket and joins on the key do not
# shuffle them. The product lookup tables joined to pairs are not bucketed, because adaptive query execution (AQE)
# can split a skewed product key only in a join that shuffles both sides.
BUCKETED_BY = {EMBEDDINGS: PRODUCT_KEY, **UPSERT_KEYS}
BUCKETED_BY |= dict.fromkeys((MATCHES, CAPPED_MATCHES, COMPETITOR_MATCHES), ["left_id"])
# Enables partition pruning by confidence tier. In SQL, the partition column comes last.
PARTITIONED_BY = {MATCHES: "match_confidence"}
# Every pair repeats the text of both products. Once these values exceed Parquet's dictionary page size (1 MB by
# default), they fall back to plain encoding, and the default codec compresses the repeated values poorly.
FILE_OPTIONS = {
    PAIR_FEATURES: {"compression": "zstd", "parquet.dictionary.page.size": 8 << 20}
}
