"""Warehouse builds: sets of tables that are committed together and read as a consistent snapshot."""

import posixpath
from dataclasses import asdict
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinshelf.settings import MatchProfile
from twinshelf.sources.catalog import StoredTable
from twinshelf.sources.files import create_marker
from twinshelf.sources.layout import BUILD_INFO, BUILD_INFO_SCHEMA, REFRESH_TABLES
from twinshelf.sources.warehouse import PUBLISHED, Warehouse


class Build(Warehouse):
    """A consistent snapshot of a warehouse: one version of each table, built with a single match `profile`.

    Published tables are not visible to other readers until `commit`. Reports read the latest committed build, so they
    never see mixed versions, even if a build fails or a later job overwrites a single table. `own_models` indicates
    that vectors or categories came from user-supplied models rather than the input tables.
    """

    def __init__(
        self, warehouse: Warehouse, profile: MatchProfile, own_models: bool = False
    ) -> None:
        super().__init__(
            warehouse.spark, warehouse.root, warehouse.prefix, warehouse.buckets
        )
        self.profile = profile
        self.own_models = own_models
        self.versions: dict[str, str] = {}

    @classmethod
    def latest(cls, warehouse: Warehouse) -> Self | None:
        """Return the warehouse's latest committed build, or None if there is none."""
        metadata = warehouse.build_info()
        if not metadata:
            return None
        build = cls(
            warehouse, MatchProfile(**metadata.profile.asDict()), metadata.own_models
        )
        build.versions, build.figures = dict(metadata.versions), dict(metadata.figures)
        return build

    def successor(self) -> Self:
        """Create a new build that inherits this build's settings and table versions."""
        next_build = type(self)(self, self.profile, self.own_models)
        next_build.versions, next_build.figures = dict(self.versions), dict(
            self.figures
        )
        return next_build

    def read(self, table: str) -> DataFrame:
        """Read this build's version of a table, excluding rows appended later by streaming jobs."""
        return self._existing(table).read(appended=False)

    def commit(self) -> None:
        """Register these tables in the Spark catalog, then make this the current build for reports and refreshes.

        The build metadata row is written last, so a failure at any point leaves the previous build current, and
        rerunning the job does the same work and reports the same changes.
        """
        self._point(
            {
                table: self._newest(table, self.versions)
                for table in (*self.versions, *REFRESH_TABLES)
            }
        )
        metadata = {"profile": asdict(self.profile), "own_models": self.own_models}
        metadata |= {"versions": self.versions, "figures": self.figures}
        row = pa.Table.from_pylist(
            [metadata], to_arrow_schema(StructType.fromDDL(BUILD_INFO_SCHEMA))
        )
        folder = self.new_folder(BUILD_INFO)
        self.spark.createDataFrame(row).write.parquet(folder)
        create_marker(self.spark, f"{folder}/{PUBLISHED}")

    def _make_current(self, tables: dict[str, StoredTable]) -> None:
        self.versions.update(
            {name: posixpath.basename(table.folder) for name, table in tables.items()}
        )

    def _current(self, table: str) -> StoredTable | None:
        return self._open(table, self.versions.get(table, ""))
