"""Deterministic train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out(product_id_col: str) -> Column:
    """Return whether a product is in the holdout set. Depends only on the id, so it is stable as catalogs grow."""
    return F.col(product_id_col) % HOLDOUT_MODULUS == 0
