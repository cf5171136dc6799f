"""Detection of competitor undercut episodes from both retailers' price histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.prices import price_position, rounded_gap_pct
from twinshelf.operators.evaluation import deduplicate_pairs
from twinshelf.operators.ordered_groups import ROWS_PER_SLICE, OrderedGroups
from twinshelf.operators.updates import compute_closing_prices, join_pair_closing_prices
from twinshelf.session import checkpoint
from twinshelf.settings import LEFT, PAIR_KEY, PRODUCT_KEY, RIGHT, RIGHT_CHEAPER

SIDES = ("left", "right")


def find_undercut_episodes(
    products: DataFrame,
    updates: DataFrame,
    true_pairs: DataFrame,
    min_pct: float = 10,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return one row per confirmed pair and contiguous period where the competitor was over `min_pct` percent cheaper.

    Each row includes the starting prices and the largest price gap. `ended_by` identifies whose price changed at
    `ended_at`: LEFT, RIGHT or BOTH, or NO_PRICE if a price became null. Both columns are null for ongoing episodes.
    Simultaneous updates to a product are deduplicated to the one that takes precedence, so no episode has zero length.
    Timelines too large for one task are processed in slices.
    """
    price_changes = _detect_price_changes(products, updates, rows_per_slice)
    pair_events = checkpoint(
        join_pair_closing_prices(
            price_changes, checkpoint(deduplicate_pairs(true_pairs))
        )
        .groupBy(*PAIR_KEY, "since")
        .agg(*(F.max(f"{side}_closing").alias(f"{side}_now") for side in SIDES))
    )
    previous_prices = [F.col(f"{side}_before.price_numeric") for side in SIDES]
    left_price, right_price = (
        F.coalesce(f"{side}_now", f"{side}_before")["price_numeric"] for side in SIDES
    )
    was_undercut = _is_undercut(*previous_prices, min_pct)
    is_undercut = _is_undercut(left_price, right_price, min_pct)
    is_start = is_undercut & ~was_undercut
    is_end = was_undercut & ~is_undercut
    timelines = (
        OrderedGroups.measure(pair_events, PAIR_KEY, [F.col("since")], rows_per_slice)
        .scan(before={f"{side}_before": F.col(f"{side}_now") for side in SIDES})
        .scan(totals={"episode": is_start.cast("int")})
    )
    end_reason = (
        F.when(F.isnull(left_price + right_price), "NO_PRICE")
        .when(right_price == previous_prices[1], LEFT)
        .when(left_price == previous_prices[0], RIGHT)
    )
    return (
        timelines.rows.filter(is_undercut | is_end)
        .groupBy(*PAIR_KEY, "episode")
        .agg(
            F.min("since").alias("started_at"),
            F.max(F.when(is_end, F.col("since"))).alias("ended_at"),
            F.max(F.when(is_start, left_price)).alias("start_left_price"),
            F.max(F.when(is_start, right_price)).alias("start_right_price"),
            F.max(
                F.when(is_undercut, F.abs(rounded_gap_pct(left_price, right_price)))
            ).alias("deepest_pct"),
            F.max(F.when(is_end, end_reason.otherwise("BOTH"))).alias("ended_by"),
        )
        .drop("episode")
    )


def _detect_price_changes(
    products: DataFrame, updates: DataFrame, rows_per_slice: int
) -> DataFrame:
    """Return each product's price change events, filtering out the many no-op updates before the join to pairs."""
    prices = compute_closing_prices(products, updates, F.col("changed_at"))
    timelines = OrderedGroups.measure(
        prices, PRODUCT_KEY, [F.col("since")], rows_per_slice
    )
    prices_with_previous = timelines.scan(before={"earlier": F.col("closing")}).rows
    is_price_change = ~F.col("closing.price_numeric").eqNullSafe(
        F.col("earlier.price_numeric")
    )
    return checkpoint(
        prices_with_previous.filter(is_price_change).select(*prices.columns)
    )


def _is_undercut(left_price: Column, right_price: Column, min_pct: float) -> Column:
    is_undercut = (price_position(left_price, right_price) == RIGHT_CHEAPER) & (
        F.abs(rounded_gap_pct(left_price, right_price)) > min_pct
    )
    return F.coalesce(is_undercut, F.lit(False))
