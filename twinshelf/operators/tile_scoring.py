"""Blocked matrix multiplication that each task of a cosine similarity join uses to score its tile."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinshelf.functions.vectors import row_cosines, to_matrix
from twinshelf.settings import LEFT

# Optional column that raises the join's similarity threshold for individual left (own) products.
OWN_FLOOR_COLUMN = "own_floor"

# These limits bound per-task memory, even if every pair in the tile meets the threshold.
BLOCK_EDGE = 1_024
RESCORE_BATCH_SIZE = 64
PAIRS_PER_BATCH = 10_000

# Performance tuning only. The prefix is sized so that the upper bound prunes pairs up to UNRELATED_COSINE. If more
# than LOOSE_BOUND_SHARE of a block's pairs pass the bound, full dot products are computed for the block. If the
# false positives also exceed that share, its prefix grows by PREFIX_DIMS_STEP.
UNRELATED_COSINE = 0.28
LOOSE_BOUND_SHARE = 0.003
MIN_PREFIX_DIMS = 64
PREFIX_DIMS_STEP = 64

ScoredRows = tuple[np.ndarray, np.ndarray, np.ndarray]


class OwnBlock:
    """A block of left products with similar thresholds.

    Holds their row indices (`rows`), unit vectors (`units`) and the prefix length used for pruning (`head`).
    """

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, floor: float) -> None:
        self.rows = rows
        self.units = _normalize_vectors(vectors[rows])
        self.head = 0
        self.widen(choose_prefix_dims(vectors.shape[1], floor))

    def widen(self, extra_dims: int) -> None:
        """Extend the prefix by `extra_dims` dimensions to tighten the upper bound."""
        self.head = min(self.head + extra_dims, self.units.shape[1] - 1)
        _fill_suffix_norms(self.units, self.head)


class TileScorer:
    """Score batches of right (competitor) products against a tile's left (own) products, which are preprocessed once.

    If `best` is set, most pairs outside the top `best` for their left product are pruned.
    """

    def __init__(
        self, own: pa.RecordBatch, min_similarity: float, best: int | None
    ) -> None:
        self._vectors = to_matrix(own["embedding"])
        self._best = best
        self._original = find_canonical_rows(self._vectors)
        self._floors = np.full(len(own), min_similarity, np.float64)
        if OWN_FLOOR_COLUMN in own.schema.names:
            self._floors = np.fmax(
                self._floors, own[OWN_FLOOR_COLUMN].to_numpy(zero_copy_only=False)
            )
        rows_by_threshold = np.argsort(self._floors, kind="stable")
        row_blocks = (
            rows_by_threshold[chunk] for chunk in _iter_slices(len(own), BLOCK_EDGE)
        )
        self._blocks = [
            OwnBlock(self._vectors, rows, self._floors[rows[0]]) for rows in row_blocks
        ]
        self._last_ids = np.full(len(own), np.iinfo(np.int64).max)

    def pairs(self, right_batch: pa.RecordBatch) -> Iterator[ScoredRows]:
        """Yield qualifying pairs as arrays of left row indices, `right_batch` row indices and similarities."""
        vectors = to_matrix(right_batch["embedding"])
        ids = right_batch["product_id"].to_numpy()
        top_n = self._best
        canonical_rows = find_canonical_rows(vectors)
        # Duplicate vectors tie and ties are broken by lowest ID, so only the first N duplicates can rank in the top N.
        candidate_rows = (
            _top_n_indices_per_group(canonical_rows, top_n, ids)
            if top_n
            else np.arange(len(right_batch))
        )

        for left_rows, candidate_indices in self._screen(
            _normalize_vectors(vectors[candidate_rows])
        ):
            right_rows = candidate_rows[candidate_indices]
            similarities = _rescore(
                self._vectors,
                self._original[left_rows],
                vectors,
                canonical_rows[right_rows],
            )
            thresholds = self._floors[left_rows]
            wins_tie = ids[right_rows] <= self._last_ids[left_rows]
            selected = np.flatnonzero(
                (similarities > thresholds) | (similarities == thresholds) & wins_tie
            )
            if top_n:
                selected = selected[
                    _top_n_indices_per_group(
                        left_rows[selected],
                        top_n,
                        -similarities[selected],
                        ids[right_rows[selected]],
                    )
                ]
                self._raise_floors(
                    left_rows[selected],
                    similarities[selected],
                    ids[right_rows[selected]],
                )
            for chunk in _iter_slices(len(selected), PAIRS_PER_BATCH):
                yield left_rows[selected[chunk]], right_rows[
                    selected[chunk]
                ], similarities[selected[chunk]]

    def _raise_floors(
        self, left_rows: np.ndarray, similarities: np.ndarray, ids: np.ndarray
    ) -> None:
        """Update the threshold and tie-break ID of each left product with `best` pairs from its lowest-ranked pair.

        The pairs must be sorted by left row, then by rank.
        """
        is_cutoff = (
            np.arange(len(left_rows)) - np.searchsorted(left_rows, left_rows)
            == self._best - 1
        )
        self._floors[left_rows[is_cutoff]], self._last_ids[left_rows[is_cutoff]] = (
            similarities[is_cutoff],
            ids[is_cutoff],
        )

    def _screen(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs, using single precision with a tolerance larger than its rounding error.

        The cosine of two unit vectors is at most the dot product of their prefixes plus the product of their suffix
        norms (Cauchy-Schwarz). This bound prunes unrelated pairs at a fraction of the cost, with no false negatives.
        """
        for chunk in _iter_slices(len(unit_vectors), BLOCK_EDGE):
            right_vectors = unit_vectors[chunk]
            prefix_dims = None
            for block in self._blocks:
                if block.head != prefix_dims:
                    prefix_dims = block.head
                    _fill_suffix_norms(right_vectors, prefix_dims)
                rows, columns = np.divmod(
                    np.flatnonzero(self._passing(block, right_vectors.T)),
                    len(right_vectors),
                )
                yield block.rows[rows], chunk.start + columns

    def _passing(self, block: OwnBlock, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of candidate pairs between `block` and the unit vectors in the columns of `right`."""
        left = block.units
        prefix_dims = block.head
        top_n = self._best
        tolerance = 2 * (self._vectors.shape[1] + 8) * np.finfo(np.float32).eps
        thresholds = self._floors[block.rows, None].astype(np.float32) - tolerance
        scores = left[:, : prefix_dims + 1] @ right[: prefix_dims + 1]
        mask = scores >= thresholds
        if (candidate_count := np.count_nonzero(mask)) > LOOSE_BOUND_SHARE * mask.size:
            scores += left[:, prefix_dims + 1 :] @ right[prefix_dims + 1 :] - np.outer(
                left[:, 0], right[0]
            )
            mask = scores >= thresholds
            if candidate_count - np.count_nonzero(mask) > LOOSE_BOUND_SHARE * mask.size:
                block.widen(PREFIX_DIMS_STEP)
            if (
                top_n
                and (exceeds_limit := np.count_nonzero(mask, axis=1) > top_n).any()
            ):
                mask[exceeds_limit] &= (
                    scores[exceeds_limit]
                    >= np.partition(scores[exceeds_limit], -top_n)[:, [-top_n]]
                    - tolerance
                )
        return mask


def score_tile(
    tile: pa.RecordBatch, min_similarity: float, best: int | None
) -> Iterator[ScoredRows]:
    """Run `TileScorer.pairs` on a single-batch tile with rows in any order. The yielded row indices refer to `tile`."""
    left_mask = np.asarray(pc.equal(tile["source_retailer"], LEFT))
    left_rows = np.flatnonzero(left_mask)
    right_rows = np.flatnonzero(~left_mask)
    if len(left_rows) and len(right_rows):
        for rows, columns, similarities in TileScorer(
            tile.take(left_rows), min_similarity, best
        ).pairs(tile.take(right_rows)):
            yield left_rows[rows], right_rows[columns], similarities


def choose_prefix_dims(width: int, min_similarity: float) -> int:
    """Return the number of leading dimensions used to check whether a pair can reach `min_similarity`."""
    return min(
        max(
            math.ceil(width * (1 - min_similarity) / (1 - UNRELATED_COSINE)),
            MIN_PREFIX_DIMS,
        ),
        width,
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors, prepending an uninitialized column for the suffix norm."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
    unit_vectors = np.empty((len(vectors), vectors.shape[1] + 1), np.float32)
    np.multiply(vectors, 1 / norms[:, None], out=unit_vectors[:, 1:])
    return unit_vectors


def _fill_suffix_norms(unit_vectors: np.ndarray, prefix_dims: int) -> None:
    """Write the norm of the dimensions after the first `prefix_dims` to column 0 of a `_normalize_vectors` result."""
    suffixes = unit_vectors[:, prefix_dims + 1 :]
    unit_vectors[:, 0] = np.sqrt(np.vecdot(suffixes, suffixes))


def _rescore(
    own: np.ndarray,
    left_rows: np.ndarray,
    competitor: np.ndarray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Compute double-precision similarities for the given row pairs, scoring duplicate pairs only once."""
    unique_pairs, inverse_indices = np.unique(
        left_rows * len(competitor) + right_rows, return_inverse=True
    )
    left_rows, right_rows = np.divmod(unique_pairs, len(competitor))
    similarities = np.empty(len(unique_pairs))
    for chunk in _iter_slices(len(unique_pairs), RESCORE_BATCH_SIZE):
        similarities[chunk] = row_cosines(
            own[left_rows[chunk]], competitor[right_rows[chunk]]
        )
    return similarities[inverse_indices]


def find_canonical_rows(vectors: np.ndarray) -> np.ndarray:
    """Map each row to the first row with the same checksum if their vectors are identical, otherwise to itself."""
    multipliers = np.random.default_rng(0).integers(
        2**32, size=vectors.shape[1], dtype=np.uint64
    )
    checksums = np.einsum("ij,j->i", vectors.view(np.uint32), multipliers)
    _, first_rows, inverse_indices = np.unique(
        checksums, return_index=True, return_inverse=True
    )
    canonical_rows = first_rows[inverse_indices]
    duplicates = np.flatnonzero(canonical_rows != np.arange(len(vectors)))
    collisions = duplicates[
        (vectors[duplicates] != vectors[canonical_rows[duplicates]]).any(axis=1)
    ]
    canonical_rows[collisions] = collisions
    return canonical_rows


def _top_n_indices_per_group(
    group_ids: np.ndarray, limit: int, *order: np.ndarray
) -> np.ndarray:
    """Return the indices of the first `limit` elements of each group, sorted by `order`."""
    sorted_indices = np.lexsort((*reversed(order), group_ids))
    rank = np.arange(len(sorted_indices)) - np.searchsorted(
        group_ids[sorted_indices], group_ids[sorted_indices]
    )
    return sorted_indices[rank < limit]


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))
