"""Validation and similarity functions for embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinshelf.settings import (
    HIGH,
    LOW,
    MEDIUM,
    SIMILARITY_DECIMALS,
    EMBEDDING_DIM,
    VERY_LOW,
    MatchProfile,
)


def is_valid_vector(vector: Column | str, dim: int = EMBEDDING_DIM) -> Column:
    """Return true for a nonzero vector of `dim` finite elements, and false or null otherwise."""
    infinity = F.lit(float("inf")).cast("float")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # Avoid higher-order functions so the check stays in codegen. `array_contains` returns null if there is no match
    # and an element is null, log(0) is null, and NaN sorts above infinity.
    return (
        (F.size(vector) == dim)
        & ~F.array_contains(vector, infinity)
        & (F.log(max_abs) < infinity)
    )


def confidence_tier(score: Column, profile: MatchProfile) -> Column:
    """Return the highest confidence tier whose threshold the score meets."""
    return (
        F.when(score >= profile.high, HIGH)
        .when(score >= profile.medium, MEDIUM)
        .when(score >= profile.floor, LOW)
        .otherwise(VERY_LOW)
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """View a non-empty Arrow array of equal-length vectors as a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_cosines(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity in double precision, rounded so that equally similar pairs tie."""
    first = first.astype(np.float64)
    second = second.astype(np.float64)
    norm_products = np.sqrt(np.vecdot(first, first) * np.vecdot(second, second))
    return np.round(np.vecdot(first, second) / norm_products, SIMILARITY_DECIMALS)


def cosine_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the cosine similarity of two valid vectors, or null if either is null."""

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        non_null = np.asarray(a.is_valid()) & np.asarray(b.is_valid())
        scores = np.zeros(len(a))
        if non_null.any():
            scores[non_null] = row_cosines(
                to_matrix(a.filter(non_null)), to_matrix(b.filter(non_null))
            )
        return pa.array(scores, mask=~non_null)

    return similarity(first, second)
