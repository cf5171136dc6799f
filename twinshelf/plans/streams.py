"""Streaming jobs. Each processes the files that are new to its warehouse, then returns its output table.

If `every` is set to a trigger interval such as "5 minutes", the job keeps running and polls for new files.
"""

from pyspark.sql import DataFrame, SparkSession

from twinshelf.plans.relations import Relations, build_staged_catalog
from twinshelf.settings import LEFT
from twinshelf.sources import layout
from twinshelf.sources.csv_files import FileNames
from twinshelf.sources.tables import read_table, stream_table
from twinshelf.sources.warehouse import Location, Warehouse
from twinshelf.streaming import ingest, matches, prices


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str | None = None,
    warehouse: Location = None,
    every: str | None = None,
    file_kinds: FileNames | None = None,
) -> DataFrame:
    """Incrementally ingest the CSV files in `upload_dir`, or else `upload_records`, and return a per-file report."""
    target = Warehouse.at(spark, warehouse)
    if upload_dir:
        query = ingest.ingest_folder(upload_dir, target, every, file_kinds)
    else:
        query = ingest.ingest_records(
            stream_table(spark, data_dir, "upload_records"), target, every
        )
    query.awaitTermination()
    return ingest.aggregate_report_by_file(target.read(layout.LOAD_REPORT))


def stream_price_positions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the current price positions of the confirmed pairs from both retailers' updates."""
    source = Relations(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    updates = stream_table(spark, data_dir, "listing_updates")
    prices.track_price_positions(
        updates, source.products, source.true_pairs, target, every
    ).awaitTermination()
    return target.read(layout.CURRENT_POSITIONS)


def stream_undercut_alerts(
    spark: SparkSession,
    data_dir: str,
    min_pct: float = 10,
    warehouse: Location = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert whenever a competitor update undercuts our catalog price by more than `min_pct` percent."""
    source = Relations(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    updates = stream_table(spark, data_dir, "listing_updates")
    alerts = prices.detect_undercuts(
        updates, build_staged_catalog(source, LEFT), source.true_pairs, min_pct
    )
    prices.write_alerts(alerts, target, every).awaitTermination()
    return target.read(layout.ALERTS)


def stream_daily_price_ranges(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    every: str | None = None,
) -> DataFrame:
    """Track each product's daily low, high and closing price from the update stream."""
    target = Warehouse.at(spark, warehouse)
    ranges = prices.compute_daily_price_ranges(
        stream_table(spark, data_dir, "listing_updates")
    )
    prices.upsert_daily_ranges(ranges, target, every).awaitTermination()
    return target.read(layout.DAILY_RANGES)


def stream_best_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    every: str | None = None,
) -> DataFrame:
    """Match competitor products against our catalog as their vectors arrive."""
    target = Warehouse.at(spark, warehouse)
    vector_stream, static_vectors = (
        read(spark, data_dir, "product_vectors") for read in (stream_table, read_table)
    )
    matches.track_best_matches(
        vector_stream, static_vectors, target, every=every
    ).awaitTermination()
    return target.read(layout.BEST_OWN_MATCHES)
