"""Row, null and vector counts observed during table writes, so that data quality checks need no extra scan."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.functions.ratios import percentage
from twinshelf.functions.vectors import is_valid_vector
from twinshelf.settings import RETAILERS
from twinshelf.sources import layout


def get_observed_metrics(table: str) -> list[Column]:
    """Return the aggregates to observe while writing a table. The list is empty for most tables."""

    def expand_by_retailer(**conditions: Column) -> dict[str, Column]:
        return {
            f"{retailer.lower()}_{name}": (F.col("source_retailer") == retailer)
            & condition
            for retailer in RETAILERS
            for name, condition in conditions.items()
        }

    if table in layout.RAW_CATALOGS.values():
        filters = {"null_names": F.isnull("name"), "null_prices": F.isnull("price")}
    elif table in (*layout.STAGED_CATALOGS.values(), layout.REFRESHED_CATALOG):
        filters = expand_by_retailer(
            products=F.lit(True), prices=F.isnotnull("price_numeric")
        )
    elif table == layout.EMBEDDINGS:
        vector = F.col("product_embedding")
        filters = expand_by_retailer(
            products=F.lit(True),
            vectors=vector.isNotNull(),
            usable_vectors=is_valid_vector(vector),
        )
    elif table in (layout.TRUE_PAIRS, layout.QUARANTINE, layout.PAIR_FEATURES):
        filters = {}
    else:
        return []
    return [
        F.count("*").alias("rows"),
        *(
            F.count(F.when(condition, 1)).alias(name)
            for name, condition in filters.items()
        ),
    ]


@dataclass(frozen=True)
class ObservedChecks:
    """Checks from `operators.quality`, computed from a full build's metrics (`figures`), with the same columns."""

    spark: SparkSession
    figures: dict[str, dict[str, int]]

    def null_profile(self) -> DataFrame:
        """Return the row, null name and null price counts for each raw catalog."""
        raw_metrics = (
            (retailer, self.figures[table])
            for retailer, table in layout.RAW_CATALOGS.items()
        )
        rows = [
            (f"{retailer}_PRODUCTS", m["rows"], m["null_names"], m["null_prices"])
            for retailer, m in raw_metrics
        ]
        return self._table(
            rows, "table_name", "total_rows", "null_names", "null_prices"
        )

    def price_conversion_audit(self) -> DataFrame:
        """Return the number of staged products with and without a numeric price for each retailer."""
        rows = [
            (
                retailer,
                self._staged(retailer, "products"),
                self._staged(retailer, "prices"),
            )
            for retailer in RETAILERS
        ]
        audit = self._table(rows, "source_retailer", "total_products", "valid_prices")
        return audit.withColumn(
            "failed_conversions", F.col("total_products") - F.col("valid_prices")
        )

    def embedding_coverage(self) -> DataFrame:
        """Return the percentage of each retailer's staged products that have a valid embedding."""
        metrics = self.figures[layout.EMBEDDINGS]
        metric_names = ("products", "usable_vectors")
        rows = [
            (
                retailer,
                *(metrics[f"{retailer.lower()}_{name}"] for name in metric_names),
            )
            for retailer in RETAILERS
        ]
        coverage = self._table(
            rows, "source_retailer", "total_products", "embeddings_created"
        )
        success_rate = percentage(F.col("embeddings_created"), F.col("total_products"))
        return coverage.filter(F.col("total_products") > 0).withColumn(
            "success_rate", success_rate
        )

    def layer_row_counts(self) -> DataFrame:
        """Return the row count of each raw table and staged catalog."""
        counts = {
            table: self.figures[table]["rows"]
            for table in (*layout.RAW_CATALOGS.values(), layout.TRUE_PAIRS)
        }
        counts |= {
            table: self._staged(retailer, "products")
            for retailer, table in layout.STAGED_CATALOGS.items()
        }
        rows = [(table.partition(".")[2], count) for table, count in counts.items()]
        return self._table(rows, "relation_name", "record_count")

    def _staged(self, retailer: str, metric_name: str) -> int:
        metrics = (
            self.figures.get(layout.REFRESHED_CATALOG)
            or self.figures[layout.STAGED_CATALOGS[retailer]]
        )
        return metrics[f"{retailer.lower()}_{metric_name}"]

    def _table(self, rows: list[tuple], *columns: str) -> DataFrame:
        return self.spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))
