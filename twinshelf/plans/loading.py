"""Jobs that ingest CSV uploads and stage the raw catalogs.

Load jobs read the plain and gzipped files in `upload_dir`, or the `upload_records` table if no directory is given.
`file_kinds` maps each kind to file name patterns, e.g. {"LEFT": "ours.csv", "RIGHT": ["rival-*", "extra.csv.gz"]}.
By default, files are identified by the prefixes "left", "right" and "truth".
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.operators import staging
from twinshelf.operators.differences import diff_catalogs
from twinshelf.operators.frames import union_by_name
from twinshelf.plans.relations import open_relations, build_staged_catalog
from twinshelf.plans.steps import read_upload_records, load_records
from twinshelf.session import cached, checkpoint
from twinshelf.settings import LEFT, PRODUCT_KEY, RIGHT
from twinshelf.sources import layout
from twinshelf.sources.csv_files import FileNames
from twinshelf.sources.csv_records import (
    LEFT_FILE,
    RIGHT_FILE,
    TRUTH_FILE,
    check_records,
    loaded_rows,
    rejected_records,
)
from twinshelf.sources.warehouse import Location, Warehouse


def load_catalog_files(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str | None = None,
    warehouse: Location = None,
    file_kinds: FileNames | None = None,
) -> DataFrame:
    """Load both retailers' catalog files into their raw tables, quarantining invalid records."""
    kinds = (LEFT_FILE, RIGHT_FILE)
    records = read_upload_records(spark, data_dir, upload_dir, file_kinds)
    raw_tables = load_records(records, Warehouse.at(spark, warehouse), kinds)
    listings = union_by_name(
        raw_tables[kind.table].withColumn("source_retailer", F.lit(kind.name))
        for kind in kinds
    )
    return listings.select(
        "source_retailer", "file_name", *RIGHT_FILE.columns, "loaded_at"
    )


def load_truth_files(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str | None = None,
    warehouse: Location = None,
    file_kinds: FileNames | None = None,
) -> DataFrame:
    """Load the ground-truth files into their raw table, quarantining invalid records."""
    records = read_upload_records(spark, data_dir, upload_dir, file_kinds)
    raw_tables = load_records(records, Warehouse.at(spark, warehouse), (TRUTH_FILE,))
    return raw_tables[TRUTH_FILE.table].select("file_name", *TRUTH_FILE.columns)


def quarantine_bad_records(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str | None = None,
    warehouse: Location = None,
    file_kinds: FileNames | None = None,
) -> DataFrame:
    """Quarantine every rejected record with its source location and rejection reason so that it can be fixed."""
    with cached(
        check_records(read_upload_records(spark, data_dir, upload_dir, file_kinds))
    ) as checked_records:
        return Warehouse.at(spark, warehouse).publish(
            layout.QUARANTINE, rejected_records(checked_records)
        )


def diff_catalog_delivery(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str | None = None,
    file_kinds: FileNames | None = None,
) -> DataFrame:
    """Diff an uploaded full export against the loaded catalogs to find new or missing products and price or text changes.

    Nothing is published. Both sides are staged first, so differences in name casing or price formatting are ignored.
    A product whose uploaded records are all rejected is reported as missing.
    """
    kinds = (LEFT_FILE, RIGHT_FILE)
    with cached(
        check_records(
            read_upload_records(spark, data_dir, upload_dir, file_kinds), kinds
        )
    ) as checked_records:
        listings = union_by_name(
            staging.standardize_listings(loaded_rows(checked_records, kind), kind.name)
            for kind in kinds
        )
        incoming_products = checkpoint(staging.stage_products(listings))
    return diff_catalogs(
        staging.stage_products(open_relations(spark, data_dir).listings),
        incoming_products,
    )


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parsed value of every price string in the raw catalogs, and which strings cannot be parsed."""
    return staging.summarize_parsed_prices(open_relations(spark, data_dir).listings)


def stage_left_catalog(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Publish our staged catalog: one row per product, with its name, parsed price and tokens."""
    staged = build_staged_catalog(open_relations(spark, data_dir), LEFT)
    return Warehouse.at(spark, warehouse).publish(layout.STAGED_CATALOGS[LEFT], staged)


def stage_right_catalog(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Publish the competitor's staged catalog: one row per product, with a normalized manufacturer."""
    staged = build_staged_catalog(open_relations(spark, data_dir), RIGHT)
    return Warehouse.at(spark, warehouse).publish(layout.STAGED_CATALOGS[RIGHT], staged)


def catalog_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both retailers' staged products with their text columns, as input for an external encoder or model."""
    return open_relations(spark, data_dir).products.select(
        *PRODUCT_KEY, "product_name", "description"
    )
