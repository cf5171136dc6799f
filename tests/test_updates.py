"""Tests that batch and streaming listing updates are unaffected by order, batching, redelivery and interruptions."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import make_edge_case_tables
from tests.support import write_rows, write_tables
from twinshelf.operators.ordered_groups import SLICE_COLUMN, OrderedGroups
from twinshelf.operators.updates import build_price_change_history
from twinshelf.plans import streams, updates
from twinshelf.sources.tables import read_table
from twinshelf.sources.warehouse import Warehouse
from twinshelf.streaming import prices


class FailAfterWriteWarehouse(Warehouse):
    """Warehouse that simulates a job failure immediately after the first append or upsert completes."""

    def append(self, *args) -> None:
        super().append(*args)
        raise RuntimeError("stopped on purpose")

    def upsert(self, *args) -> None:
        super().upsert(*args)
        raise RuntimeError("stopped on purpose")


def write_incremental_batches(data_dir: Path, table: str, num_batches: int):
    """Write the edge-case tables, splitting one table's shuffled rows into batches. Yield after each batch."""
    tables = make_edge_case_tables()
    initial_rows = [
        row for row in tables[table] if table == "product_vectors" and row[1] == "LEFT"
    ]
    new_rows = [row for row in tables[table] if row not in initial_rows]
    random.Random(7).shuffle(new_rows)
    write_tables(data_dir, **tables | {table: initial_rows})
    for batch_id in range(num_batches):
        write_rows(
            data_dir / f"{table}.parquet" / f"later-{batch_id}.parquet",
            table,
            new_rows[batch_id::num_batches],
        )
        yield batch_id


def test_slices_only_when_a_group_exceeds_row_limit(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    assert not OrderedGroups.measure(
        skewed_df, ["key"], [F.col("id")], rows_per_slice=1000
    ).sliced

    sliced_groups = OrderedGroups.measure(
        skewed_df, ["key"], [F.col("id")], rows_per_slice=200
    )
    assert (
        sliced_groups.rows.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 300
    )
