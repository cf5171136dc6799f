"""Exact top-k search within score windows over one shard of an inverted multi-index.

Each row is split into two subvectors and assigned to the cell of their nearest codewords. A subvector lies within its
codeword's radius, so its dot product with a query subvector differs from the codeword's by at most that radius times
the norm of the query subvector. Summing the two bounds gives a bound on every score in the cell. Each query probes
cells in descending order of upper bound, and stops as soon as the bound is too low to affect any of its windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import islice

import numpy as np

from twinshelf.llm.arrays import lengths_to_bounds, mark_run_starts

# These limits bound memory usage during a search, even if one cell holds the whole shard and all its scores tie.
ROWS_AT_ONCE = 256
MAX_PENDING = 500_000


@dataclass(frozen=True)
class VectorBatch:
    """Integer vectors stored as doubles, with their ids and integer-encoded labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    """Split vectors into the first and second half of their dimensions."""
    return np.array_split(vectors, 2, axis=1)


def multi_sequence(
    first: list[float], second: list[float]
) -> Iterator[tuple[float, int]]:
    """Yield (sum of codeword bounds, cell) for every cell, highest sum first. The heap holds only the frontier."""
    rows, columns = (
        sorted(range(len(bounds)), key=bounds.__getitem__, reverse=True)
        for bounds in (first, second)
    )
    heap = [(-first[rows[0]] - second[columns[0]], 0, 0)]
    while heap:
        neg_bound, row, column = heappop(heap)
        yield -neg_bound, rows[row] * len(second) + columns[column]
        if column + 1 < len(columns):
            heappush(
                heap, (-first[rows[row]] - second[columns[column + 1]], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heappush(heap, (-first[rows[row + 1]] - second[columns[0]], row + 1, 0))


class TopKTracker:
    """Tracks the top `limit` rows in each score window, ordered by descending score and then ascending id.

    `lows` and `highs` have one row per query and one column per window. `cuts` holds each window's cutoff, the minimum
    score that can still qualify: initially its lower bound, then the k-th best score once the window is full.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, limit: int) -> None:
        self.cuts = np.where(lows <= highs, lows, np.inf)
        self.highs = highs
        self._limit = limit
        self._entries = [np.empty((3, 0), dtype=np.int64)]
        self._pending = 0

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Buffer each scored row as a candidate for every window of its query that it qualifies for."""
        row_idx, window_idx = np.nonzero(
            (scores[:, None] >= self.cuts[queries])
            & (scores[:, None] <= self.highs[queries])
        )
        slots = queries[row_idx] * self.cuts.shape[1] + window_idx
        self._entries.append(
            np.stack([slots, scores[row_idx].astype(np.int64), ids[row_idx]])
        )
        self._pending += len(row_idx)
        if self._pending > MAX_PENDING:
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        """Prune each window to its top k and raise the cutoffs. Return each entry's query, window, score and id."""
        entries = np.concatenate(self._entries, axis=1)
        entries = entries[:, np.lexsort((entries[2], -entries[1], entries[0]))]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        full_slots, kth_scores, _ = entries[:, ranks == self._limit - 1]
        self.cuts.flat[full_slots] = kth_scores
        slots, scores, ids = top_entries = entries[:, ranks < self._limit]
        self._entries, self._pending = [top_entries], 0
        return *np.divmod(slots, self.cuts.shape[1]), scores, ids


class Shard:
    """An index shard with rows grouped by cell, built from their subvector `codes` and codeword `distances`."""

    def __init__(
        self,
        rows: VectorBatch,
        codebooks: list[np.ndarray],
        codes: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        self._rows, self._codebooks = rows, codebooks
        self._shape = tuple(map(len, codebooks))
        cells = np.ravel_multi_index(codes, self._shape)
        self._by_cell = np.argsort(cells)
        self._bounds = lengths_to_bounds(
            np.bincount(cells, minlength=np.prod(self._shape))
        )
        self._radii = [np.zeros(size) for size in self._shape]
        for radii, half_codes, half_distances in zip(self._radii, codes, distances):
            np.maximum.at(radii, half_codes, half_distances)

    def search(self, queries: VectorBatch, top_k: TopKTracker, same_label: bool) -> int:
        """Update `top_k` with this shard's matches and return the number of scores computed.

        Self-matches are excluded, and `same_label` selects rows with either the query's label or a different one.
        Queries advance in lockstep, probing twice as many cells each round, so that all queries probing a cell share
        one matrix multiplication.
        """
        lowers, uppers = zip(
            *map(
                _half_score_bounds,
                split_halves(queries.vectors),
                self._codebooks,
                self._radii,
            )
        )
        cell_iters = dict(
            enumerate(map(multi_sequence, uppers[0].tolist(), uppers[1].tolist()))
        )
        num_probes, num_scored = 1, 0
        while cell_iters:
            min_cutoffs, query_indices, cells = top_k.cuts.min(axis=1).tolist(), [], []
            for query, cell_iter in list(cell_iters.items()):
                candidate_cells = [
                    cell
                    for bound, cell in islice(cell_iter, num_probes)
                    if bound >= min_cutoffs[query]
                ]
                query_indices += [query] * len(candidate_cells)
                cells += candidate_cells
                if len(candidate_cells) < num_probes:
                    del cell_iters[query]

            query_indices, cells = np.array([query_indices, cells], dtype=np.int64)
            first, second = np.unravel_index(cells, self._shape)
            lower, upper = (
                (bounds[0][query_indices, first] + bounds[1][query_indices, second])[
                    :, None
                ]
                for bounds in (lowers, uppers)
            )
            overlaps = (
                (upper >= top_k.cuts[query_indices])
                & (lower <= top_k.highs[query_indices])
            ).any(axis=1)
            probes = np.flatnonzero(overlaps)[np.argsort(cells[overlaps])]
            for cell_probes in np.split(
                probes, np.flatnonzero(mark_run_starts(cells[probes]))
            )[1:]:
                num_scored += self._visit(
                    cells[cell_probes[0]],
                    query_indices[cell_probes],
                    queries,
                    top_k,
                    same_label,
                )
            top_k.settle()
            num_probes *= 2
        return num_scored

    def _visit(
        self,
        cell: int,
        query_indices: np.ndarray,
        queries: VectorBatch,
        top_k: TopKTracker,
        same_label: bool,
    ) -> int:
        cell_rows = self._by_cell[self._bounds[cell] : self._bounds[cell + 1]]
        for start in range(0, len(cell_rows), ROWS_AT_ONCE):
            chunk = cell_rows[start : start + ROWS_AT_ONCE]
            scores = queries.vectors[query_indices] @ self._rows.vectors[chunk].T
            candidates = np.nonzero(
                scores >= top_k.cuts[query_indices].min(axis=1, keepdims=True)
            )
            query = query_indices[candidates[0]]
            row = chunk[candidates[1]]
            ids = self._rows.ids[row]
            is_eligible = (
                (queries.labels[query] == self._rows.labels[row]) == same_label
            ) & (queries.ids[query] != ids)
            top_k.offer(
                query[is_eligible], scores[candidates][is_eligible], ids[is_eligible]
            )
        return len(query_indices) * len(cell_rows)


def _half_score_bounds(
    queries: np.ndarray, codebook: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper subvector score bounds per query and codeword, widened to cover any rounding error."""
    codeword_scores = queries @ codebook.T
    margin = np.outer(
        np.linalg.norm(queries, axis=1),
        radii + 1e-9 * (radii + np.linalg.norm(codebook, axis=1)),
    )
    return codeword_scores - margin, codeword_scores + margin
