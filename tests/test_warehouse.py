"""Tests for writing, updating and reading warehouse tables."""

import re
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    configured,
    get_executed_plan,
    collect_stage_metrics,
)
from twinshelf.session import CHECKPOINT_SETTING, shared_folder
from twinshelf.sources import layout
from twinshelf.sources.warehouse import Warehouse

KEYED_TABLE = layout.BEST_OWN_MATCHES


def create_matches_df(spark, num_rows, left_id="id DIV 3", rank="1 + id % 3"):
    tier = "IF(id % 2 = 0, 'HIGH', 'LOW') AS match_confidence"
    return spark.range(num_rows).selectExpr(
        f"{left_id} AS left_id", "id AS right_id", tier, f"{rank} AS match_rank"
    )


def test_publish_replaces_table_without_affecting_existing_readers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's {odd}"), prefix="test_")
    previous_df = warehouse.publish("mart.numbers", spark.range(3))
    warehouse.publish("mart.numbers", spark.range(1).withColumn("word", F.lit("new")))

    assert spark.table("test_mart.numbers").collect() == [(0, "new")]
    assert previous_df.count() == 3

    previous_df = warehouse.publish(layout.MATCHES, create_matches_df(spark, 30))
    warehouse.publish(layout.MATCHES, create_matches_df(spark, 0))
    assert (previous_df.count(), spark.table(f"test_{layout.MATCHES}").count()) == (
        30,
        0,
    )


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.publish("mart.numbers", spark.range(3))
    failing_df = spark.range(100).select(
        F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(1).alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish("mart.numbers", failing_df)
    assert (
        warehouse.read("mart.numbers").count()
        == spark.table("mart.numbers").count()
        == 3
    )

    assert warehouse.publish("mart.numbers", spark.range(5)).count() == 5
    superseded_dirs = warehouse.superseded("mart.numbers")
    assert [Path(version_dir).name[:9] for version_dir in superseded_dirs] == [
        "000000001",
        "000000002",
    ]


def test_table_groups_are_built_concurrently_and_published_all_or_nothing(
    spark, warehouse
):
    start_barrier = Barrier(2, timeout=60)

    def build_group(table, num_rows):
        start_barrier.wait()
        if num_rows is None:
            raise RuntimeError("stopped")
        return {table: spark.range(num_rows)}

    published = warehouse.publish_groups(
        partial(build_group, "mart.one", 1), partial(build_group, "mart.two", 2)
    )
    assert {table: df.count() for table, df in published.items()} == {
        "mart.one": 1,
        "mart.two": 2,
    }

    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.publish_groups(
            partial(build_group, "mart.one", 5), partial(build_group, "mart.two", None)
        )
    assert warehouse.read("mart.one").count() == spark.table("mart.one").count() == 1


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    for batch_id in (0, 1, 1, 11):
        warehouse.append("raw.numbers", spark.range(2), batch_id)
    assert (
        warehouse.read("raw.numbers").count() == spark.table("raw.numbers").count() == 6
    )


def test_compaction_leaves_one_directory_and_replay_adds_no_duplicates(
    spark, warehouse
):
    initial_files = warehouse.publish(
        "raw.numbers", spark.range(-100_000, 0).coalesce(1)
    ).inputFiles()
    for batch_id in range(12):
        warehouse.append(
            "raw.numbers",
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            batch_id,
        )
    assert set(initial_files) < set(warehouse.read("raw.numbers").inputFiles())

    warehouse.compact("raw.numbers")
    restarted = Warehouse(spark, warehouse.root)
    restarted.append("raw.numbers", spark.range(11, 12), 11)
    assert_same_rows(
        spark.table("raw.numbers").filter("id >= 0"), [(i,) for i in range(12)]
    )
    assert (
        len({Path(file).parent for file in restarted.read("raw.numbers").inputFiles()})
        == 1
    )


def test_upserts_replace_rows_by_key(spark, warehouse):
    for rows in ([(1, "a"), (2, "a")], [(2, "b")], [], [(3, "c"), (1, None)]):
        warehouse.upsert(
            KEYED_TABLE, spark.createDataFrame(rows, "right_id long, note string")
        )

    for stored_df in (warehouse.read(KEYED_TABLE), spark.table(KEYED_TABLE)):
        assert_same_rows(stored_df, [(1, None), (2, "b"), (3, "c")])
    assert len(warehouse.superseded(KEYED_TABLE)) == 3


def test_upsert_shuffles_only_incoming_rows_and_keeps_one_file_per_bucket(
    spark, warehouse
):
    Warehouse(spark, warehouse.root, buckets=3).publish(
        KEYED_TABLE, spark.range(5_000).selectExpr("id AS right_id", "id")
    )
    updates_df = spark.range(4_995, 5_005).selectExpr("id AS right_id", "-id AS id")
    assert (
        collect_stage_metrics(spark, lambda: warehouse.upsert(KEYED_TABLE, updates_df))[
            "shuffleWriteRecords"
        ]
        == 10
    )
    assert len(warehouse.read(KEYED_TABLE).inputFiles()) == 3
    assert spark.table(KEYED_TABLE).filter("right_id = 4999").collect() == [
        (4_999, -4_999)
    ]


def test_stored_matches_use_bucket_pruning_and_are_not_shuffled_in_joins(
    spark, warehouse
):
    Warehouse(spark, warehouse.root, buckets=16).publish(
        layout.MATCHES, create_matches_df(spark, 3_000)
    )
    Warehouse(spark, warehouse.root, prefix="attached_").attach()
    catalog_dfs = (spark.table(prefix + layout.MATCHES) for prefix in ("", "attached_"))
    for matches_df in (warehouse.read(layout.MATCHES), *catalog_dfs):
        counts_df = matches_df.filter("left_id = 123").groupBy("left_id").count()
        assert counts_df.collect() == [(123, 3)]
        assert "SelectedBucketsCount: 1 out of 16" in get_executed_plan(counts_df)
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            joined_df = matches_df.join(spark.range(40).toDF("left_id"), "left_id")
            assert get_executed_plan(joined_df).count("Exchange") == 1
            assert (
                collect_stage_metrics(spark, joined_df.collect)["shuffleWriteRecords"]
                == 40
                and joined_df.count() == 120
            )
    stats_row = (
        spark.sql(f"DESCRIBE EXTENDED {layout.MATCHES}")
        .filter("col_name = 'Statistics'")
        .first()
    )
    assert re.match(r"[1-9]\d* bytes", stats_row.data_type)


def test_skewed_product_matches_are_written_by_multiple_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("twinshelf.sources.warehouse.ROWS_PER_SLICE", 100)
    stored_df = warehouse.publish(
        layout.MATCHES, create_matches_df(spark, 450, left_id="7L", rank="1 + id")
    )
    assert len({Path(file).name[:10] for file in stored_df.inputFiles()}) == 5
    assert stored_df.filter("left_id = 7").count() == 450


def test_publish_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.sql("CREATE DATABASE theirs_mart")
    spark.range(3).write.saveAsTable("theirs_mart.numbers")
    with pytest.raises(ValueError, match="managed"):
        Warehouse(spark, warehouse.root, prefix="theirs_").publish(
            "mart.numbers", spark.range(1)
        )
    assert spark.table("theirs_mart.numbers").count() == 3


def test_write_metrics_are_collected_in_a_single_pass(spark, warehouse):
    df = spark.range(100).selectExpr(
        "IF(id < 7, NULL, 'x') AS name", "IF(id < 9, NULL, '1') AS price"
    )
    assert (
        collect_stage_metrics(
            spark, lambda: warehouse.publish("raw.left_products", df)
        )["inputRecords"]
        == 100
    )
    assert warehouse.figures["raw.left_products"] == {
        "rows": 100,
        "null_names": 7,
        "null_prices": 9,
    }


def test_attach_registers_existing_tables(spark, warehouse):
    warehouse.publish("staging.numbers", spark.range(3))
    Warehouse(spark, warehouse.root, prefix="later_").attach()
    assert spark.table("later_staging.numbers").count() == 3


def test_rejects_invalid_table_names(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("mart.nothing")
    with pytest.raises(ValueError, match="layers"):
        warehouse.publish("attic.numbers", spark.range(1))
    with pytest.raises(ValueError, match="key"):
        warehouse.upsert("mart.numbers", spark.range(1))


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
