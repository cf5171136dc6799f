"""Price positions, undercut alerts and daily price ranges computed from a stream of listing updates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinshelf.functions.prices import rounded_gap_pct
from twinshelf.operators.evaluation import deduplicate_pairs
from twinshelf.operators.frames import MAX_BROADCAST_KEYS, broadcast_if_small
from twinshelf.operators.pairs import (
    is_left,
    select_pair_side,
    explode_pair_members,
    select_details,
    with_details,
)
from twinshelf.operators.pricing import GAP_COLUMNS, compare_prices
from twinshelf.operators.updates import (
    get_catalog_upserts,
    build_initial_catalog,
    parse_update_prices,
    apply_catalog_upserts,
)
from twinshelf.session import checkpoint
from twinshelf.settings import LEFT, PAIR_KEY, PRODUCT_KEY, RIGHT
from twinshelf.sources import layout
from twinshelf.sources.warehouse import Warehouse
from twinshelf.streaming.runner import start

NUM_SALTS = 32


def track_price_positions(
    updates: DataFrame,
    products: DataFrame,
    true_pairs: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Merge updates into the current catalog and recompute price positions for the affected confirmed pairs.

    Both steps depend only on which products are in a micro-batch, so a partially applied batch is safe to retry.
    """
    pairs = checkpoint(deduplicate_pairs(true_pairs))
    pair_members = explode_pair_members(pairs, *PAIR_KEY)
    if not warehouse.has(layout.CURRENT_CATALOG):
        warehouse.publish(layout.CURRENT_CATALOG, build_initial_catalog(products))
    # Recompute all positions, since confirmed pairs may have been added or removed since the last run.
    warehouse.publish(
        layout.CURRENT_POSITIONS,
        _compute_price_positions(pairs, warehouse.read(layout.CURRENT_CATALOG)),
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        updated_keys = broadcast_if_small(batch_df.select(*PRODUCT_KEY).distinct())
        affected_pairs = checkpoint(
            pair_members.join(updated_keys, PRODUCT_KEY, "left_semi")
            .select(*PAIR_KEY)
            .distinct()
        )
        lookup_keys = broadcast_if_small(
            explode_pair_members(affected_pairs)
            .union(batch_df.select(*PRODUCT_KEY))
            .distinct()
        )
        listings = checkpoint(
            warehouse.read(layout.CURRENT_CATALOG).join(
                lookup_keys, PRODUCT_KEY, "left_semi"
            )
        )
        upserts = checkpoint(get_catalog_upserts(listings, batch_df))
        if not upserts.isEmpty():
            warehouse.upsert(layout.CURRENT_CATALOG, upserts)
        if not affected_pairs.isEmpty():
            warehouse.upsert(
                layout.CURRENT_POSITIONS,
                _compute_price_positions(
                    affected_pairs, apply_catalog_upserts(listings, upserts)
                ),
            )

    return start(
        updates.writeStream.foreachBatch(apply_batch),
        warehouse,
        "price_positions",
        every,
    )


def detect_undercuts(
    updates: DataFrame,
    products: DataFrame,
    true_pairs: DataFrame,
    min_pct: float = 10,
    max_broadcast_pairs: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return one row per competitor update and own product that it undercuts by more than `min_pct` percent.

    Deduplication runs after the filter, so streaming state holds only the updates that raised an alert.
    """
    own_prices = select_pair_side(select_details(products, "price"), LEFT).filter(
        F.col("left_price") > 0
    )
    priced_pairs = checkpoint(deduplicate_pairs(true_pairs).join(own_prices, "left_id"))
    parsed_updates = _deduplicate_within_batches(
        parse_update_prices(updates.filter(~is_left()))
    ).withColumnRenamed("price_numeric", "price")
    competitor_prices = select_pair_side(
        parsed_updates, RIGHT, shared=("update_id", "changed_at")
    )
    # Stateful streams run without AQE, so skew from frequently repriced products must be handled manually.
    if priced_pairs.count() <= max_broadcast_pairs:
        joined_df = competitor_prices.join(F.broadcast(priced_pairs), "right_id")
    else:
        salted_pairs = priced_pairs.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        )
        joined_df = competitor_prices.withColumn(
            "salt", F.pmod(F.hash("update_id"), NUM_SALTS)
        ).join(salted_pairs.hint("merge"), ["right_id", "salt"])
    price_diff_pct = rounded_gap_pct(F.col("left_price"), F.col("right_price")).alias(
        "price_diff_pct"
    )
    return (
        joined_df.select(
            "update_id",
            *PAIR_KEY,
            "changed_at",
            "left_price",
            "right_price",
            price_diff_pct
        )
        .filter(F.col("price_diff_pct") < -min_pct)
        .dropDuplicates(["update_id", "left_id"])
    )


def write_alerts(
    alerts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each streamed alert to the alert table exactly once."""
    writer = alerts.writeStream.foreachBatch(
        lambda batch_df, batch_id: warehouse.append(layout.ALERTS, batch_df, batch_id)
    )
    return start(writer, warehouse, "undercut_alerts", every)


def compute_daily_price_ranges(updates: DataFrame) -> DataFrame:
    """Compute each product's daily low, high and closing price. Late updates are applied to their event date."""
    prices = (
        _deduplicate_within_batches(parse_update_prices(updates))
        .dropna(subset="price_numeric")
        .dropDuplicates(["update_id"])
    )
    return prices.groupBy(
        *PRODUCT_KEY, F.col("changed_at").cast("date").alias("price_date")
    ).agg(
        F.count("*").alias("update_count"),
        F.min("price_numeric").alias("low_price"),
        F.max("price_numeric").alias("high_price"),
        F.max_by("price_numeric", F.struct("changed_at", "update_id")).alias(
            "close_price"
        ),
    )


def upsert_daily_ranges(
    ranges: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the daily price ranges changed by each micro-batch, keyed by product and date."""
    writer = ranges.writeStream.foreachBatch(
        lambda batch_df, _: warehouse.upsert(layout.DAILY_RANGES, batch_df)
    )
    return start(writer.outputMode("update"), warehouse, "daily_price_ranges", every)


def _deduplicate_within_batches(updates: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by `update_id`. Streaming `dropDuplicates` would shuffle every copy to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["update_id"], return_index=True)[1])

    return updates.mapInArrow(deduplicate_batches, updates.schema)


def _compute_price_positions(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    return compare_prices(with_details(pairs, catalog, "price")).select(
        *PAIR_KEY, *GAP_COLUMNS, "price_position"
    )
