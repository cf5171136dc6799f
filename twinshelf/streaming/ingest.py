"""Streaming ingestion of CSV records into the raw tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinshelf.session import cached, run_concurrently
from twinshelf.sources import layout
from twinshelf.sources.csv_files import FileNames, read_csv_records, stream_csv_paths
from twinshelf.sources.csv_records import check_records, load_report, raw_tables
from twinshelf.sources.warehouse import Warehouse
from twinshelf.streaming.runner import start

# Appends are deduplicated by batch ID, so a warehouse has a single ingest stream regardless of the source.
STREAM_NAME = "ingest"


def ingest_records(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append streamed records to the raw tables or the quarantine, and their counts to the load report."""
    writer = records.writeStream.foreachBatch(partial(_load_batch, warehouse))
    return start(writer, warehouse, STREAM_NAME, every)


def ingest_folder(
    folder: str,
    warehouse: Warehouse,
    every: str | None = None,
    file_kinds: FileNames | None = None,
) -> StreamingQuery:
    """Like `ingest_records`, for the plain and gzipped CSV files that arrive in a folder."""

    def load_files(files: DataFrame, batch_id: int) -> None:
        # Safe to collect because the source limits the number of files per micro-batch.
        paths = [file.path for file in files.collect()]
        _load_batch(
            warehouse,
            read_csv_records(warehouse.spark, *paths, file_kinds=file_kinds),
            batch_id,
        )

    writer = stream_csv_paths(warehouse.spark, folder).writeStream.foreachBatch(
        load_files
    )
    return start(writer, warehouse, STREAM_NAME, every)


def aggregate_report_by_file(report: DataFrame) -> DataFrame:
    """Sum the load report's counts by file. The input has one row per file and micro-batch."""
    group_keys = ["file_name", "file_kind"]
    return report.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in report.columns if name not in group_keys)
    )


def _load_batch(warehouse: Warehouse, records: DataFrame, batch_id: int) -> None:
    with cached(check_records(records)) as checked_records:
        tables = raw_tables(checked_records) | {
            layout.LOAD_REPORT: load_report(checked_records)
        }
        run_concurrently(
            warehouse.spark,
            (partial(warehouse.append, *item, batch_id) for item in tables.items()),
        )
