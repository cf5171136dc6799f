"""Shared helpers for aggregating, sampling and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.session import checkpoint

MAX_BROADCAST_KEYS = 2_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it has at most `max_rows` rows. Assumes narrow rows."""
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def get_max_row_per_key(
    df: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Return the maximum row per key, comparing `columns` lexicographically with nulls sorted lowest.

    Partial aggregation reduces the rows of a hot key before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*columns)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def get_top_n_per_key(
    df: DataFrame, keys: list[str], order_by: list[Column], limit: int, rank_column: str
) -> DataFrame:
    """Return the top `limit` rows per key, with a 1-based row number in `rank_column`.

    Spark also applies the limit before the shuffle if it is at most `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= limit)


def sample_by_hash(
    df: DataFrame, keys: list[str], total_rows: int, limit: int
) -> pa.Table:
    """Sample approximately `limit` of `total_rows` rows, never more, in a deterministic pseudorandom order."""
    key_hash = F.xxhash64(*keys)
    return (
        df.filter(F.pmod(key_hash, max(total_rows, 1)) < limit)
        .orderBy(key_hash, *df.columns)
        .limit(limit)
        .toArrow()
    )


def count_relation_rows(relations: dict[str, DataFrame]) -> DataFrame:
    """Return the `relation_name` and `row_count` of each relation."""
    return union_by_name(
        df.agg(F.lit(name).alias("relation_name"), F.count("*").alias("row_count"))
        for name, df in relations.items()
    )
