"""Means and percentages computed with decimal arithmetic.

Doubles round ties inconsistently and their sums vary between runs. With decimals, ties round away from zero
(HALF_UP) and results are deterministic regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinshelf.settings import SIMILARITY_DECIMALS

MONEY_TYPE = "decimal(10,2)"
GAP_PERCENT_TYPE = "decimal(16,2)"
SHARE_PERCENT_TYPE = "decimal(5,2)"

SIMILARITY_SCALE_FACTOR = 10**SIMILARITY_DECIMALS


def percentage(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded to 2 decimal places, or null if `total` is 0."""
    return F.try_divide(count.cast("decimal(20,0)") * 100, total).cast(
        SHARE_PERCENT_TYPE
    )


def exact_mean(column: Column | str) -> Column:
    """Return the mean of a decimal column. Unlike `avg`, this keeps enough precision to be rounded again safely."""
    return F.try_divide(F.sum(column), F.count(column))


def to_similarity_units(similarity: Column) -> Column:
    """Convert a similarity to a fixed-point integer scaled by `SIMILARITY_SCALE_FACTOR`."""
    return F.rint(similarity * SIMILARITY_SCALE_FACTOR).cast("long")


def summable_similarity() -> Column:
    """Return `semantic_similarity` in fixed-point units, cast to decimal so that its sum cannot overflow."""
    return to_similarity_units(F.col("semantic_similarity")).cast("decimal(10,0)")


def from_similarity_units(mean_units: Column, decimals: int) -> Column:
    """Convert a mean of `summable_similarity` values back to a rounded similarity."""
    return F.round(mean_units / SIMILARITY_SCALE_FACTOR, decimals).cast("double")


def mean_similarity(decimals: int, where: Column | None = None) -> Column:
    """Return the rounded mean of `semantic_similarity`, optionally restricted to rows matching `where`."""
    units = summable_similarity()
    return from_similarity_units(
        exact_mean(units if where is None else F.when(where, units)), decimals
    )
