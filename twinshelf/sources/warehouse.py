"""Versioned Parquet tables in four layers, registered in the Spark catalog as `<layer>.<name>`.

A table is replaced by writing a new version folder and then updating its catalog entry, so a failed job leaves the
previous version readable. Nothing is ever deleted: `superseded` lists the folders that a retention policy may remove.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import lru_cache, partial
from itertools import chain
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from twinshelf.operators.ordered_groups import ROWS_PER_SLICE
from twinshelf.session import run_concurrently, new_scratch_path, get_task_count
from twinshelf.sources.catalog import StoredTable, create_database, unregister
from twinshelf.sources.figures import get_observed_metrics
from twinshelf.sources.files import create_marker, glob_paths, rename
from twinshelf.sources.layout import (
    BUCKETED_BY,
    BUILD_INFO,
    BUILD_INFO_SCHEMA,
    LAYERS,
    UPSERT_KEYS,
)

log = logging.getLogger(__name__)

PUBLISHED = "_PUBLISHED"


class Warehouse:
    """Manages the tables under a root folder, named like "mart.top_matches". Each table allows one writer at a time.

    `prefix` is prepended to the layer in SQL names, so that several warehouses can share a catalog. `buckets` is the
    bucket count for large tables and defaults to the number of shuffle partitions. `figures` holds the metrics
    observed while writing tables through this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.prefix = prefix
        self.buckets = buckets
        self.figures: dict[str, dict[str, int]] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: "Location") -> Self:
        """Resolve an instance or root path to a warehouse, defaulting to a scratch warehouse with a unique prefix."""
        if location:
            return location if isinstance(location, cls) else cls(spark, location)
        folder = new_scratch_path(spark)
        return cls(spark, folder, prefix=f"scratch_{folder[-8:]}_")

    def has(self, table: str) -> bool:
        """Return whether the table has a readable version."""
        return self._current(table) is not None

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later writes."""
        return self._existing(table).read()

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table with `df` and return a DataFrame backed by the written files."""
        return self.publish_all({table: df})[table]

    def publish_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently, then publish the new versions together."""
        return self.publish_groups(lambda: tables)

    def publish_groups(
        self, *builders: Callable[[], dict[str, DataFrame]]
    ) -> dict[str, DataFrame]:
        """Like `publish_all`, for tables that are slow to prepare. Builders run concurrently and each returns a group."""

        def write_table(table: str, df: DataFrame) -> tuple[StoredTable, DataFrame]:
            stored = self._write(table, df)
            return stored, stored.read().select(*df.columns)

        def write_group(
            builder: Callable[[], dict[str, DataFrame]],
        ) -> list[tuple[StoredTable, DataFrame]]:
            return run_concurrently(
                self.spark, (partial(write_table, *item) for item in builder().items())
            )

        written = list(
            chain.from_iterable(
                run_concurrently(
                    self.spark, (partial(write_group, builder) for builder in builders)
                )
            )
        )
        self._make_current({stored.name: stored for stored, _ in written})
        return {stored.name: df for stored, df in written}

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch as a subfolder, skipping the write if an earlier attempt completed it."""
        if table in BUCKETED_BY:
            raise ValueError(f"{table} is bucketed, so it can only be replaced")
        if not self.has(table):
            self.publish(table, self.spark.createDataFrame([], df.schema).limit(0))
        stored = self._existing(table)
        if glob_paths(self.spark, self._home(table), f"*/batch-{batch_id}"):
            # A stateful stream commits its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            temp_path = f"{stored.folder}/_{uuid.uuid4().hex}"
            df.write.parquet(temp_path)
            rename(self.spark, temp_path, f"{stored.folder}/batch-{batch_id}")
        self._point({table: stored})

    def upsert(self, table: str, df: DataFrame) -> None:
        """Insert or replace one row per key. The table is rewritten bucket by bucket; only `df` is shuffled."""
        if table not in UPSERT_KEYS:
            raise ValueError(f"{table} has no declared key")
        if stored := self._current(table):
            target_df = stored.read()
            keys = UPSERT_KEYS[table]
            joined_df = target_df.join(
                df.select(*keys, F.struct(*target_df.columns).alias("new")),
                keys,
                "full",
            )
            df = joined_df.select(
                F.coalesce("new", F.struct(*target_df.columns)).alias("newest")
            ).select("newest.*")
        self._make_current(
            {table: self._write(table, df, in_buckets=stored.buckets if stored else 0)}
        )

    def replace_keys(self, table: str, keys_df: DataFrame, df: DataFrame) -> None:
        """In a bucketed table, delete all rows whose bucket key is in `keys_df` and insert the rows of `df`.

        Only `df` is shuffled, which adds one file per affected bucket until the table is next published. Unchanged
        rows are copied by the task that reads them. This is a no-op if `keys_df` is empty.
        """
        if table not in BUCKETED_BY:
            raise ValueError(f"{table} has no bucket key")
        stored = self._existing(table)
        bucket_key = BUCKETED_BY[table]
        if not keys_df.isEmpty():
            unchanged_df = stored.read().join(keys_df, bucket_key, "left_anti")
            merged_df = _repartition_by_bucket(
                df, bucket_key, stored.buckets
            ).unionByName(unchanged_df)
            self._make_current(
                {table: self._write(table, merged_df, in_buckets=stored.buckets)}
            )

    def compact(self, table: str) -> None:
        """Compact a table's small files to speed up reads after many appends."""
        self.publish(table, self.read(table).hint("rebalance"))

    def attach(self) -> None:
        """Register every stored table in the catalog, for sessions that lack the entries or after a failed job."""
        tables = (
            (layer, posixpath.basename(path))
            for layer in LAYERS
            for path in glob_paths(self.spark, self._home(layer))
        )
        self._point(
            {
                f"{layer}.{name}": self._current(f"{layer}.{name}")
                for layer, name in tables
            }
        )

    def superseded(self, table: str) -> list[str]:
        """List older version folders that neither the table nor the last build uses, including incomplete writes."""
        current = posixpath.basename(self._existing(table).folder)
        build_version = self._built_versions().get(table)
        versions = map(posixpath.basename, glob_paths(self.spark, self._home(table)))
        return [
            f"{self._home(table)}/{version}"
            for version in versions
            if build_version != version < current
        ]

    def build_info(self) -> Row | None:
        """Return the metadata row of the last full build, or None if there is no build yet."""
        version = self._last_published(BUILD_INFO)
        return (
            _read_build_info(self.spark, f"{self._home(BUILD_INFO)}/{version}")
            if version
            else None
        )

    def new_folder(self, name: str) -> str:
        """Return the path of the next version of a table or other artifact, such as "models.prices"."""
        version_paths = glob_paths(self.spark, self._home(name), "[0-9]*-*")
        next_version = (
            int(posixpath.basename(version_paths[-1]).partition("-")[0]) + 1
            if version_paths
            else 1
        )
        return f"{self._home(name)}/{next_version:09d}-{uuid.uuid4().hex[:8]}"

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a trained model as the latest version of `name`."""
        folder = self.new_folder(f"models.{name}")
        model.save(folder)
        create_marker(self.spark, f"{folder}/{PUBLISHED}")

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest successfully saved version of a model."""
        version = self._last_published(f"models.{name}")
        if not version:
            raise FileNotFoundError(f"no model {name} has been saved to {self.root}")
        return PipelineModel.load(f"{self._home(f'models.{name}')}/{version}")

    def stream_folder(self, name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its output tables."""
        return self._home(f"streams.{name}")

    def _write(self, table: str, df: DataFrame, in_buckets: int = 0) -> StoredTable:
        """Write an unpublished version. For pre-bucketed data, pass the bucket count as `in_buckets` to skip the shuffle."""
        if table.partition(".")[0] not in LAYERS:
            raise ValueError(f"{table} is in none of the layers {LAYERS}")
        buckets = in_buckets
        if table in BUCKETED_BY and not in_buckets:
            buckets = self.buckets or get_task_count(self.spark)
            df = _repartition_by_bucket(df, BUCKETED_BY[table], buckets)
        # Observe in the write stage so that the metrics stay exact when upstream stages are retried.
        metrics = get_observed_metrics(table)
        observation = Observation()
        df = df.observe(observation, *metrics) if metrics else df
        stored = StoredTable.write(table, df, self.new_folder(table), buckets)
        if metrics:
            self.figures[table] = observation.get
            log.info(
                "%s: %s",
                table,
                ", ".join(
                    f"{name}={count}" for name, count in self.figures[table].items()
                ),
            )
        # A micro-batch DataFrame has its own SparkSession, so rebind the table to the warehouse's session.
        return replace(stored, spark=self.spark)

    def _make_current(self, tables: dict[str, StoredTable]) -> None:
        for stored in tables.values():
            create_marker(self.spark, f"{stored.folder}/{PUBLISHED}")
        self._point(tables)

    def _point(self, tables: dict[str, StoredTable | None]) -> None:
        """Register these versions. Multiple tables are unregistered first, so queries fail rather than mix versions."""
        sql_names = {
            table: "`{}{}`.`{}`".format(self.prefix, *table.split("."))
            for table in tables
        }
        for layer in {table.partition(".")[0] for table in tables}:
            create_database(self.spark, self.prefix + layer, self._home(layer))
        to_unregister = (
            sql_names[table]
            for table, stored in tables.items()
            if len(tables) > 1 or not stored
        )
        run_concurrently(
            self.spark,
            (partial(unregister, self.spark, name) for name in to_unregister),
        )
        run_concurrently(
            self.spark,
            (
                partial(stored.register, sql_names[table])
                for table, stored in tables.items()
                if stored
            ),
        )

    def _current(self, table: str) -> StoredTable | None:
        return self._newest(table, self._built_versions())

    def _existing(self, table: str) -> StoredTable:
        stored = self._current(table)
        if not stored:
            raise FileNotFoundError(f"{table} has not been written to {self.root}")
        return stored

    def _newest(self, table: str, built_versions: dict[str, str]) -> StoredTable | None:
        """Return the newer of the build's version of the table and its latest individually published version."""
        return self._open(
            table, max(built_versions.get(table, ""), self._last_published(table))
        )

    def _open(self, table: str, version: str) -> StoredTable | None:
        return (
            StoredTable.open(self.spark, table, f"{self._home(table)}/{version}")
            if version
            else None
        )

    def _built_versions(self) -> dict[str, str]:
        info = self.build_info()
        return info.versions if info else {}

    def _last_published(self, name: str) -> str:
        markers = glob_paths(self.spark, self._home(name), f"*/{PUBLISHED}")
        return markers[-1].split("/")[-2] if markers else ""

    def _home(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"


Location = Warehouse | str | None


def _repartition_by_bucket(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Repartition to write one file per bucket. A skewed product's matches are spread over subsequent partitions."""
    partition_offset = (
        F.expr(f"match_rank DIV {ROWS_PER_SLICE}") if "match_rank" in df.columns else 0
    )
    return df.repartitionById(
        buckets, F.pmod(F.hash(*keys) + partition_offset, buckets).cast("int")
    )


@lru_cache
def _read_build_info(spark: SparkSession, folder: str) -> Row:
    return (
        StoredTable(spark, BUILD_INFO, folder, BUILD_INFO_SCHEMA, buckets=0)
        .read()
        .first()
    )
