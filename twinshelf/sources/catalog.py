"""Parquet folders registered as external tables in the Spark catalog."""

from dataclasses import dataclass
from hashlib import sha256
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from twinshelf.session import new_scratch_path
from twinshelf.sources.files import escape_glob, read_text, write_text
from twinshelf.sources.layout import BUCKETED_BY, FILE_OPTIONS, PARTITIONED_BY

# Sidecar file with a table's bucket count and schema, for sessions without a metastore.
DEFINITION = "_definition"
# Spark reads bucketing metadata only from its catalog. A table's name is repointed to each new version, so every
# bucketed version is also registered under a stable name in this database.
VERSIONS = "twinshelf_versions"
# Makes Spark treat a table's location as a literal path rather than a glob pattern.
NO_GLOB_OPTIONS = {"__globPaths__": "false"}


@dataclass(frozen=True)
class StoredTable:
    """One version of the table `name`: its folder, its schema as DDL, and its bucket count (0 if unbucketed)."""

    spark: SparkSession
    name: str
    folder: str
    columns: str
    buckets: int

    @classmethod
    def write(cls, name: str, df: DataFrame, folder: str, num_buckets: int) -> Self:
        """Write `df` to a new folder with the bucketing, sorting and partitioning that the layout defines for `name`."""
        table = cls(
            df.sparkSession, name, folder, df.schema.toNullable().toDDL(), num_buckets
        )
        writer = df.write.options(**FILE_OPTIONS.get(name, {}))
        if num_buckets:
            writer = writer.bucketBy(num_buckets, *BUCKETED_BY[name]).sortBy(
                *BUCKETED_BY[name]
            )
            partition_col = PARTITIONED_BY.get(name)
            writer.saveAsTable(
                table._version_name(),
                "parquet",
                partitionBy=partition_col,
                path=folder,
                **NO_GLOB_OPTIONS,
            )
        else:
            writer.parquet(folder)
        write_text(
            table.spark, f"{folder}/{DEFINITION}", f"{num_buckets}\n{table.columns}"
        )
        return table

    @classmethod
    def open(cls, spark: SparkSession, name: str, folder: str) -> Self:
        """Open the table that `write` saved to `folder`."""
        num_buckets, _, schema_ddl = read_text(
            spark, f"{folder}/{DEFINITION}"
        ).partition("\n")
        return cls(spark, name, folder, schema_ddl, int(num_buckets))

    def read(self, appended: bool = True) -> DataFrame:
        """Read this version, even if superseded. `appended` controls whether rows appended in subfolders are included."""
        if not self.buckets:
            return self.spark.read.schema(self.columns).parquet(
                escape_glob(self.folder), recursiveFileLookup=appended
            )
        name = self._version_name()
        if not self.spark.catalog.tableExists(name):
            self._create(name)
        return self.spark.table(name)

    def register(self, sql_name: str) -> None:
        """Register this version as `sql_name` and compute its size statistics for the planner."""
        existing = (
            self.spark.catalog.getTable(sql_name)
            if self.spark.catalog.tableExists(sql_name)
            else None
        )
        if (
            existing
            and existing.description == self._comment
            and self.name not in PARTITIONED_BY
        ):
            self.spark.sql(
                f"ALTER TABLE {sql_name} SET LOCATION :folder", {"folder": self.folder}
            )
        else:
            unregister(self.spark, sql_name)
            self._create(sql_name)
        self.spark.sql(f"ANALYZE TABLE {sql_name} COMPUTE STATISTICS NOSCAN")

    @property
    def _clauses(self) -> str:
        options = (
            NO_GLOB_OPTIONS
            if self.buckets
            else NO_GLOB_OPTIONS | {"recursiveFileLookup": "true"}
        )
        options_sql = ", ".join(f"'{key}' '{value}'" for key, value in options.items())
        clauses = f"({self.columns}) USING parquet OPTIONS ({options_sql})"
        if self.name in PARTITIONED_BY:
            clauses += f" PARTITIONED BY ({PARTITIONED_BY[self.name]})"
        if self.buckets:
            bucket_cols = ", ".join(BUCKETED_BY[self.name])
            clauses += f" CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS"
        return clauses

    @property
    def _comment(self) -> str:
        """A table comment with a hash of the definition, identical for versions that differ only in location."""
        return f"twinshelf table of shape {_digest(self._clauses)}"

    def _create(self, sql_name: str) -> None:
        statement = f"CREATE TABLE IF NOT EXISTS {sql_name} {self._clauses} COMMENT '{self._comment}' LOCATION :folder"
        self.spark.sql(statement, {"folder": self.folder})
        if self.name in PARTITIONED_BY:
            self.spark.catalog.recoverPartitions(sql_name)

    def _version_name(self) -> str:
        if not self.spark.catalog.databaseExists(VERSIONS):
            create_database(self.spark, VERSIONS, new_scratch_path(self.spark))
        return f"{VERSIONS}.{self.name.partition('.')[2]}_{_digest(self.folder)}"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION :location",
        {"location": location},
    )


def unregister(spark: SparkSession, sql_name: str) -> None:
    """Drop a table or view from the catalog. Raise for a managed table, as dropping it would delete its files."""
    if spark.catalog.tableExists(sql_name):
        table_type = spark.catalog.getTable(sql_name).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{sql_name} is a managed table; drop it yourself or give the warehouse a prefix"
            )
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IF EXISTS {sql_name}"
        )


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:16]
