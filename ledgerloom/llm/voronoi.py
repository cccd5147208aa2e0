"""Voronoi partitioning for the Jaccard join: pivot distances, cells and their windows, and the per-region join.

Jaccard distance is a metric. If ``x`` lies in the cell of pivot ``p`` and ``y`` is within ``radius`` of ``x``, the
triangle inequality puts ``y`` at most ``2 * radius`` farther from ``p`` than from its own nearest pivot, and at most
``radius`` farther from ``p`` than ``x`` is. Sets within both bounds form the cell's window and are replicated to it.
Each set has one *home* cell and is a replica in any other, so every link (matching pair) has exactly one cell that is
the home of its first endpoint. That cell *owns* the link.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd

from ledgerloom.llm.words import sizes_to_offsets, concat_ranges

MIN_PIVOTS, MAX_PIVOTS = 2, 8
ROUNDING_MARGIN = 1e-9


class Links(NamedTuple):
    """Sets that match a pivot, with their similarities and whether the cell that found each link owns it."""

    pivot: int
    others: np.ndarray
    similarities: np.ndarray
    owned: np.ndarray


class SetSpace:
    """Non-empty sets of hashes, dictionary-encoded so that a pivot can be compared with many sets in one pass."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self.threshold = threshold
        self.radius = float(1 - threshold) + ROUNDING_MARGIN
        self._sizes = np.array([len(hashes) for hashes in sets])
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        self._codes, unique_hashes = pd.factorize(np.concatenate(sets))
        self._in_pivot = np.zeros(len(unique_hashes), bool)

    def elements(self, members: np.ndarray) -> np.ndarray:
        """Return the encoded elements of the given sets as one flat array."""
        return self._codes[concat_ranges(self._starts[members], self._sizes[members])]

    def compare(
        self, pivot: int, members: np.ndarray, elements: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members' Jaccard distances to a pivot and a match mask computed in exact integer arithmetic."""
        pivot_elements = self.elements(np.array([pivot]))
        sizes = self._sizes[members]
        self._in_pivot[pivot_elements] = True
        intersection = np.add.reduceat(
            self._in_pivot[elements], sizes_to_offsets(sizes)[:-1]
        )
        self._in_pivot[pivot_elements] = False
        union = sizes + len(pivot_elements) - intersection
        return (
            1 - intersection / union,
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator,
        )


def in_windows(distances: np.ndarray, radius: float) -> np.ndarray:
    """Given a pivot-by-set distance matrix, return a mask of the sets that could match a set in each pivot's cell."""
    return distances <= distances.min(axis=0) + 2 * radius


def select_separated_pivots(distances: np.ndarray, radius: float) -> list[int]:
    """Greedily select pivots from a pairwise distance matrix so that none lies in another's window."""
    selected: list[int] = []
    for candidate, row in enumerate(distances):
        if (row[selected] > 2 * radius).all():
            selected.append(candidate)
    return selected


def _cells(
    members: np.ndarray, home: np.ndarray, distances: np.ndarray, radius: float
) -> list[tuple]:
    """Return each cell's members and home mask, or the unsplit region if replication would outweigh the savings."""
    nearest_pivot = distances.argmin(axis=0)
    cells = []
    for cell, (pivot_distances, in_window) in enumerate(
        zip(distances, in_windows(distances, radius))
    ):
        is_home = home & (nearest_pivot == cell)
        if is_home.any():
            in_cell = in_window & (
                pivot_distances <= pivot_distances[is_home].max() + radius
            )
            cells.append((members[in_cell], is_home[in_cell]))
    if sum(len(cell_members) ** 2 for cell_members, _ in cells) > len(members) ** 2:
        return [(members, home)]
    return cells


def join_region(
    space: SetSpace, home: np.ndarray, groups: np.ndarray, every_link: bool = False
) -> Iterator[Links]:
    """Yield links from home sets to other ``groups``: all if ``every_link``, otherwise enough to preserve connectivity.

    Pivots are selected farthest-first from outside the largest group. Each pivot is compared with the whole region
    and then removed from it. The remaining sets are recursively partitioned until each cell holds a single group.
    """
    groups = pd.factorize(groups)[0]
    regions = [(np.arange(len(home)), home)]
    while regions:
        members, home = regions.pop()
        elements = space.elements(members)
        n_pivots = np.clip(isqrt(len(members)), MIN_PIVOTS, MAX_PIVOTS)
        is_pending = np.ones(len(members), bool)
        min_distances = np.ones(len(members))
        distances = []
        while len(distances) < n_pivots and home[is_pending].any():
            is_candidate = is_pending & (
                groups[members] != np.bincount(groups[members[is_pending]]).argmax()
            )
            if not is_candidate.any():
                break
            pivot_index = np.where(is_candidate, min_distances, -1).argmax()
            pivot, is_pending[pivot_index] = members[pivot_index], False
            pivot_distances, is_match = space.compare(pivot, members, elements)
            matches = np.flatnonzero(
                is_match & is_pending & (groups[members] != groups[pivot])
            )
            if len(matches):
                yield Links(
                    pivot,
                    members[matches],
                    1 - pivot_distances[matches],
                    home[np.minimum(matches, pivot_index)],
                )
            if not every_link:
                groups[np.isin(groups, groups[members[matches]])] = groups[pivot]
            distances.append(pivot_distances)
            min_distances = np.minimum(min_distances, pivot_distances)
        if len(distances) == n_pivots:
            regions += _cells(
                members[is_pending],
                home[is_pending],
                np.array(distances)[:, is_pending],
                space.radius,
            )
