"""Merge listing updates into the catalogs and track price history.

Updates are ordered by event time, so late, out-of-order and duplicate deliveries do not affect the results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.functions.prices import parse_price
from twinshelf.functions.ratios import GAP_PERCENT_TYPE
from twinshelf.functions.text import normalize_text, has_text, distinct_space_tokens
from twinshelf.operators.evaluation import deduplicate_pairs
from twinshelf.operators.frames import get_max_row_per_key, union_by_name
from twinshelf.operators.ordered_groups import ROWS_PER_SLICE, OrderedGroups
from twinshelf.operators.pairs import is_left, select_pair_side
from twinshelf.operators.pricing import compare_prices
from twinshelf.operators.staging import cleaned_listing_columns
from twinshelf.session import checkpoint
from twinshelf.settings import PAIR_KEY, PRICE_POSITIONS, PRODUCT_KEY, RETAILERS, RIGHT

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

PAIRS_PER_SLICE = 10_000

LISTING_COLUMNS = ["product_name", "description", "manufacturer", "price_numeric"]


def build_initial_catalog(products: DataFrame) -> DataFrame:
    """Build the initial catalog from staged products, before any updates are applied."""
    return products.select(
        *PRODUCT_KEY,
        *LISTING_COLUMNS,
        F.col("loaded_timestamp").alias("valid_since"),
        F.lit(None).cast("long").alias("update_id"),
        F.lit(KEPT).alias("merge_action"),
    )


def get_catalog_upserts(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert: each product's latest update, if its catalog row is missing or older."""
    order_columns = [
        "changed_at",
        "update_id",
        "name",
        "description",
        "manufacturer",
        "price",
    ]
    latest_updates = (
        get_max_row_per_key(_filter_valid_updates(updates), PRODUCT_KEY, order_columns)
        .withColumn("manufacturer", F.when(~is_left(), F.col("manufacturer")))
        .select(
            *PRODUCT_KEY,
            *cleaned_listing_columns(),
            F.col("changed_at").alias("valid_since"),
            "update_id",
        )
    )
    stored_versions = catalog.select(
        *PRODUCT_KEY,
        F.struct("valid_since", "update_id", "merge_action").alias("stored"),
    )
    update_ts = F.col("valid_since")
    stored_ts = F.col("stored.valid_since")
    # A staged row has a null `update_id`, so an update with the same timestamp does not replace it.
    is_newer = (update_ts > stored_ts) | (
        (update_ts == stored_ts) & (F.col("update_id") > F.col("stored.update_id"))
    )
    merge_action = F.when(
        F.col("stored.merge_action").isin(KEPT, UPDATED), UPDATED
    ).otherwise(INSERTED)
    return (
        latest_updates.join(stored_versions, PRODUCT_KEY, "left")
        .filter(F.isnull("stored") | is_newer)
        .select(*latest_updates.columns, merge_action.alias("merge_action"))
    )


def merge_catalog_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the full catalog after applying the upserts from `get_catalog_upserts`."""
    return apply_catalog_upserts(
        catalog, checkpoint(get_catalog_upserts(catalog, updates))
    )


def apply_catalog_upserts(catalog: DataFrame, upserts: DataFrame) -> DataFrame:
    """Upsert the output of `get_catalog_upserts` into the given catalog rows."""
    return catalog.join(upserts, PRODUCT_KEY, "left_anti").unionByName(upserts)


def to_staged_schema(catalog: DataFrame) -> DataFrame:
    """Convert the current catalog to the staged product schema expected by matching and reports."""
    tokens = distinct_space_tokens("product_name").alias("name_tokens")
    return catalog.select(
        *PRODUCT_KEY,
        *LISTING_COLUMNS,
        tokens,
        F.col("valid_since").alias("loaded_timestamp"),
    )


def parse_update_prices(updates: DataFrame) -> DataFrame:
    """Select each update's product key, event time, ID and parsed price (`price_numeric`)."""
    return updates.select(
        *PRODUCT_KEY,
        "changed_at",
        "update_id",
        parse_price("price").alias("price_numeric"),
    )


def build_price_change_history(
    updates: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Build an SCD Type 2 history with one version per product and period of constant price, including null prices."""
    prices = checkpoint(parse_update_prices(updates).distinct())
    ordered_prices = OrderedGroups.measure(
        prices, PRODUCT_KEY, [F.col("changed_at"), F.col("update_id")], rows_per_slice
    )
    # Wrapping the price in a struct distinguishes a previous update with a null price from no previous update.
    is_new_version = F.isnull("earlier") | ~F.col("price_numeric").eqNullSafe(
        F.col("earlier.price_numeric")
    )
    versioned = ordered_prices.scan(before={"earlier": F.struct("price_numeric")}).scan(
        totals={"version_no": is_new_version.cast("int")},
        after={"valid_to": F.when(is_new_version, F.col("changed_at"))},
    )
    return versioned.rows.groupBy(*PRODUCT_KEY, "version_no", "price_numeric").agg(
        F.max(F.when(is_new_version, F.col("earlier.price_numeric"))).alias(
            "previous_price"
        ),
        F.min("changed_at").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.count("*").alias("update_count"),
    )


def compute_daily_price_positions(
    products: DataFrame, updates: DataFrame, true_pairs: DataFrame
) -> DataFrame:
    """Compute the confirmed pair count and mean price gap by price position for each day with an update.

    To avoid exploding pairs by day, each pair emits a +1 delta on the day it enters a position and a -1 delta on the
    day it leaves. Running sums of these deltas by date give the daily totals.
    """
    periods = _build_position_periods(
        compute_closing_prices(products, updates, _change_date()),
        checkpoint(deduplicate_pairs(true_pairs)),
    )
    boundary_events = F.array(
        F.struct(F.col("since").alias("price_date"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("price_date"), F.lit(-1).alias("sign")),
    )
    sign = F.col("sign")
    gap_pct = F.col("price_diff_pct")
    deltas = {
        "pair_count": sign,
        "pct_count": F.when(gap_pct.isNotNull(), sign),
        "pct_sum": (sign * gap_pct).cast(GAP_PERCENT_TYPE),
    }
    daily_deltas = (
        periods.select("price_position", gap_pct, F.inline(boundary_events))
        .dropna(subset="price_date")
        .groupBy("price_date", "price_position")
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
    )
    date_spine = (
        updates.select(
            F.col("changed_at").cast("date").alias("price_date"),
            F.lit(True).alias("reported"),
        )
        .distinct()
        .withColumn("price_position", F.explode(F.lit(list(PRICE_POSITIONS))))
    )
    cumulative_window = Window.partitionBy("price_position").orderBy("price_date")
    mean_pct = F.try_divide(F.col("pct_sum").cast("decimal(24,2)"), "pct_count").cast(
        GAP_PERCENT_TYPE
    )
    return (
        union_by_name([daily_deltas, date_spine])
        .withColumns({name: F.sum(name).over(cumulative_window) for name in deltas})
        .filter(F.col("reported") & (F.col("pair_count") > 0))
        .select(
            "price_date",
            "price_position",
            "pair_count",
            mean_pct.alias("avg_price_diff_pct"),
        )
    )


def category_price_trends(
    categorized_products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute a price index by retailer and category for each day with an update, relative to the loaded catalog.

    The index is 100 times the geometric mean of each product's closing price divided by its loaded (base) price; both
    must be positive. To avoid exploding products by day, each contributes only deltas to its category's running sums.
    Log ratios are summed as decimals, so the deltas cancel exactly when a price returns to its base.
    """
    group_keys = ["source_retailer", "category"]
    price = F.col("closing.price_numeric")
    base_price = F.col("base_price")
    priced_products = checkpoint(
        categorized_products.filter(F.col("price_numeric") > 0).drop(
            "description", "name_tokens"
        )
    )
    base_prices = priced_products.select(
        *PRODUCT_KEY, "category", F.col("price_numeric").alias("base_price")
    )
    measures = {
        "product_count": F.lit(1),
        "log_ratios": F.log(price.cast("double") / base_price.cast("double")).cast(
            "decimal(20,16)"
        ),
        "above_base_count": (price > base_price).cast("int"),
        "below_base_count": (price < base_price).cast("int"),
    }
    # Each product, and each category after aggregation, has at most one row per day, so window partition sizes are
    # bounded by the number of days.
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("since")
    category_window = Window.partitionBy(*group_keys).orderBy("since")
    running_totals = (
        compute_closing_prices(priced_products, updates, _change_date())
        .join(base_prices, PRODUCT_KEY)
        .withColumns(
            {
                name: F.when(price > 0, measure).otherwise(0)
                for name, measure in measures.items()
            }
        )
        .withColumns(
            {
                name: F.col(name)
                - F.coalesce(F.lag(name).over(product_window), F.lit(0))
                for name in measures
            }
        )
        .groupBy(*group_keys, "since")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns(
            {name: F.sum(name).over(category_window) for name in measures}
            | {"until": F.lead("since").over(category_window)}
        )
    )
    update_dates = updates.agg(F.collect_set(F.col("changed_at").cast("date"))).scalar()
    dates_in_period = F.filter(
        "days",
        lambda day: (day >= F.col("since"))
        & F.coalesce(day < F.col("until"), F.lit(True)),
    )
    price_index = (
        100 * F.exp(F.col("log_ratios").cast("double") / F.col("product_count"))
    ).alias("price_index")
    return (
        running_totals.filter(F.col("product_count") > 0)
        .withColumn("days", update_dates)
        .withColumn("price_date", F.explode(dates_in_period))
        .select(
            "price_date",
            *group_keys,
            "product_count",
            price_index,
            "above_base_count",
            "below_base_count",
        )
    )


def profile_manufacturer_prices(updates: DataFrame) -> DataFrame:
    """Profile the competitor's updates by manufacturer.

    Distinct product counts and price percentiles are approximated with fixed-size sketches.
    """
    competitor_updates = updates.filter(F.col("source_retailer") == RIGHT).select(
        normalize_text("manufacturer").alias("manufacturer"),
        "product_id",
        parse_price("price").alias("price"),
    )
    percentiles = F.percentile_approx("price", [0.5, 0.9], accuracy=1_000)
    return competitor_updates.groupBy("manufacturer").agg(
        F.count("*").alias("row_count"),
        F.count("price").alias("priced_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", 14)).alias(
            "approx_products"
        ),
        F.get(percentiles, 0).alias("median_price"),
        F.get(percentiles, 1).alias("p90_price"),
    )


def compute_closing_prices(
    products: DataFrame, updates: DataFrame, period_start: Column
) -> DataFrame:
    """Return each product's `closing` price per `period_start`, a date or timestamp derived from `changed_at`.

    A catalog load takes precedence over an update with the same timestamp.
    """
    load_events = products.select(
        *PRODUCT_KEY, F.col("loaded_timestamp").alias("changed_at"), "price_numeric"
    )
    events = union_by_name(
        [load_events, parse_update_prices(_filter_valid_updates(updates))]
    )
    events = events.withColumns(
        {"since": period_start, "is_load": F.isnull("update_id")}
    )
    latest_events = get_max_row_per_key(
        events,
        [*PRODUCT_KEY, "since"],
        ["changed_at", "is_load", "update_id", "price_numeric"],
    )
    return checkpoint(
        latest_events.select(
            *PRODUCT_KEY, "since", F.struct("price_numeric").alias("closing")
        )
    )


def join_pair_closing_prices(closing_prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each side of the pairs to the output of `compute_closing_prices` and union the results.

    Each output row has either `left_closing` or `right_closing` set.
    """
    return union_by_name(
        _salted_join(
            pairs,
            select_pair_side(closing_prices, retailer, shared=("since",)),
            join_key,
        )
        for retailer, join_key in zip(RETAILERS, PAIR_KEY)
    )


def _change_date() -> Column:
    return F.col("changed_at").cast("date")


def _filter_valid_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(has_text("name") & F.col("source_retailer").isin(*RETAILERS))


def _build_position_periods(daily_prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare each pair's prices for every date interval [`since`, `until`) between changes to either product."""
    price_changes = join_pair_closing_prices(daily_prices, pairs)
    # Each pair has at most two rows per day, so the number of days bounds the window partition size.
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("since")
    closing_columns = ["left_closing", "right_closing"]
    forward_filled = price_changes.select(
        "since",
        F.lead("since").over(pair_window).alias("until"),
        *(
            F.last(name, ignorenulls=True).over(pair_window).alias(name)
            for name in closing_columns
        ),
    )
    price_columns = {
        f"{side}_price": F.col(f"{side}_closing.price_numeric")
        for side in ("left", "right")
    }
    return compare_prices(
        forward_filled.dropna(subset=closing_columns).withColumns(price_columns)
    )


def _salted_join(pairs: DataFrame, prices: DataFrame, join_key: str) -> DataFrame:
    """Join pairs to one side's prices on `join_key`, salting products with many pairs to reduce skew."""
    salt_counts = checkpoint(
        pairs.groupBy(join_key).agg(
            F.ceil(F.count("*") / PAIRS_PER_SLICE).alias("slices")
        )
    )
    salted_pairs = pairs.join(salt_counts, join_key).withColumn(
        "slice", F.pmod(F.xxhash64(*PAIR_KEY), "slices")
    )
    replicated_prices = prices.join(salt_counts, join_key).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    return salted_pairs.join(replicated_prices, [join_key, "slice"]).drop(
        "slice", "slices"
    )
