"""Diffs between two versions of the catalogs or the repricing opportunities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinshelf.operators.updates import LISTING_COLUMNS
from twinshelf.settings import PAIR_KEY, PRODUCT_KEY

VERSION_LABELS = ("old", "new")


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, missing and changed staged products with the fields that differ. Comparisons are null-safe."""
    field_diffs = (
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in LISTING_COLUMNS
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "missing")
        .otherwise("changed")
    )
    changed_fields = F.when(
        change_type == "changed", F.array_compact(F.array(*field_diffs))
    ).otherwise(F.array())
    return (
        _join_versions(old, new, PRODUCT_KEY, LISTING_COLUMNS)
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *PRODUCT_KEY,
            change_type.alias("change_type"),
            changed_fields.alias("changed_fields"),
            *(
                F.col(f"{version}.product_name").alias(f"{version}_name")
                for version in VERSION_LABELS
            ),
            *(
                F.col(f"{version}.price_numeric").alias(f"{version}_price")
                for version in VERSION_LABELS
            ),
            (F.col("new.price_numeric") - F.col("old.price_numeric")).alias(
                "price_change"
            ),
        )
    )


def diff_opportunities(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each opportunity in either version as opened, closed, repriced or unchanged."""
    price_columns = ["left_price", "right_price", "price_diff_pct"]
    change_type = (
        F.when(F.isnull("old"), "opened")
        .when(F.isnull("new"), "closed")
        .when(F.col("old") != F.col("new"), "repriced")
        .otherwise("unchanged")
    )
    output_columns = (
        F.col(f"{version}.{name}").alias(f"{version}_{name}")
        for version in VERSION_LABELS
        for name in price_columns
    )
    return _join_versions(old, new, PAIR_KEY, price_columns).select(
        *PAIR_KEY, change_type.alias("change_type"), *output_columns
    )


def _join_versions(
    old: DataFrame, new: DataFrame, join_key: list[str], columns: list[str]
) -> DataFrame:
    """Full outer join the versions into `old` and `new` structs. A struct is null if that version lacks the key."""
    old_structs, new_structs = (
        df.select(*join_key, F.struct(*columns).alias(version))
        for version, df in zip(VERSION_LABELS, (old, new))
    )
    return old_structs.join(new_structs, join_key, "full")
