"""Skew-tolerant window functions for groups that may be too large for a single task.

A window function processes each group in one task. When a group is too large, the rows are range-partitioned into
slices and windowed per slice. One summary row per slice propagates running totals and boundary values across slices.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.session import checkpoint

ROWS_PER_SLICE = 250_000
MAX_SLICES = 100_000
SLICE_COLUMN = "slice"

NamedColumns = dict[str, Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys` and sorted ascending by `order`, which must have no ties.

    If `sliced` is true, the rows have a `slice` column that is non-decreasing in that order.
    """

    rows: DataFrame
    keys: list[str]
    order: list[Column]
    sliced: bool = False

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: list[str],
        order: list[Column],
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> Self:
        """Compute group sizes and range-partition the rows if any group exceeds `rows_per_slice`."""
        max_group_size, total_rows = (
            df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
        )
        if not total_rows or max_group_size <= rows_per_slice:
            return cls(df, keys, order)
        partitioned = df.repartitionByRange(
            min(math.ceil(total_rows / rows_per_slice), MAX_SLICES), *keys, *order
        )
        return cls(
            partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()),
            keys,
            order,
            sliced=True,
        )

    def scan(
        self,
        totals: NamedColumns | None = None,
        before: NamedColumns | None = None,
        after: NamedColumns | None = None,
    ) -> Self:
        """Add named window columns computed over each group.

        `totals` are running sums that include the current row. `before` and `after` are the nearest non-null values
        in the preceding and following rows, respectively.
        """
        totals, before, after = totals or {}, before or {}, after or {}
        if not self.sliced:
            return replace(
                self,
                rows=self.rows.withColumns(
                    _build_window_columns(
                        self.keys, self.order, totals, before, after, 0
                    )
                ),
            )

        # Checkpoint so both consumers see the same slice assignments, even if an executor is lost between reads.
        df = checkpoint(self.rows)
        slice_key = [*self.keys, SLICE_COLUMN]
        windowed = df.withColumns(
            _build_window_columns(slice_key, self.order, totals, before, after, 0)
        )
        carryover = F.col("carried")
        merged_columns = {
            name: F.col(name) + F.coalesce(carryover[name], F.lit(0)) for name in totals
        }
        merged_columns |= {
            name: F.coalesce(name, carryover[name]) for name in before | after
        }
        joined = windowed.join(
            self._carry_across_slices(df, totals, before, after), slice_key, "left"
        )
        return replace(self, rows=joined.withColumns(merged_columns).drop("carried"))

    def _carry_across_slices(
        self,
        df: DataFrame,
        totals: NamedColumns,
        before: NamedColumns,
        after: NamedColumns,
    ) -> DataFrame:
        """Compute the running-total offsets and boundary values for each slice of a multi-slice group."""
        sort_key = F.struct(*self.order)
        summaries = df.groupBy(*self.keys, SLICE_COLUMN).agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in before.items()
            ),
            *(
                F.min_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in after.items()
            ),
        )
        summary_columns = (
            {name: F.col(name) for name in columns}
            for columns in (totals, before, after)
        )
        carryover = _build_window_columns(
            self.keys, [F.col(SLICE_COLUMN)], *summary_columns, -1
        )
        return (
            summaries.withColumn(
                "carried",
                F.struct(*(value.alias(name) for name, value in carryover.items())),
            )
            .withColumn("slices", F.count("*").over(Window.partitionBy(*self.keys)))
            .filter(F.col("slices") > 1)
            .select(*self.keys, SLICE_COLUMN, "carried")
        )


def _build_window_columns(
    keys: list[str],
    order: list[Column],
    totals: NamedColumns,
    before: NamedColumns,
    after: NamedColumns,
    sum_frame_end: int,
) -> NamedColumns:
    asc_window = Window.partitionBy(*keys).orderBy(*order)
    desc_window = Window.partitionBy(*keys).orderBy(
        *(column.desc() for column in order)
    )
    start = Window.unboundedPreceding
    return {
        **{
            name: F.sum(value).over(asc_window.rowsBetween(start, sum_frame_end))
            for name, value in totals.items()
        },
        **{
            name: F.last(value, True).over(asc_window.rowsBetween(start, -1))
            for name, value in before.items()
        },
        **{
            name: F.last(value, True).over(desc_window.rowsBetween(start, -1))
            for name, value in after.items()
        },
    }
