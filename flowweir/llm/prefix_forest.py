"""An LSH forest index over one bounded segment of vectors (Bawa, Condie and Ganesan, 2005)."""

import math

import numpy as np

from flowweir.llm.texts import concat_ranges

HASH_BITS = 32


class PrefixForest:
    """An LSH forest whose trees hash a point to one bit per random hyperplane through the segment's centroid.

    Each tree is a sorted array of hashes, so points that share a prefix form a contiguous range. All trees are
    stored in one array, with each hash prefixed by its tree index, so one vectorised binary search covers them all.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, trees: int, seed: int):
        self.ids = ids
        self.points = points
        self.centre = points.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, points.shape[1], HASH_BITS)
        )
        radii = np.linalg.norm(points - self.centre, axis=1)
        self.inner_radius = float(radii.min())
        self.outer_radius = float(radii.max())
        hashes = self.hash_strings(points)
        order = hashes.argsort(axis=1)
        self.strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self.rows = order.ravel().astype(np.int32)

    def hash_strings(self, points: np.ndarray) -> np.ndarray:
        """Return hashes prefixed by tree index, with one row per tree and one column per point."""
        centred = points - self.centre
        bits = [
            np.packbits(centred @ planes > 0, axis=1).view(">u4")[:, 0]
            for planes in self.planes
        ]
        return (
            np.array(bits, np.int64) | np.arange(len(self.planes))[:, None] << HASH_BITS
        )

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        query_hashes: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of up to ``k`` approximate nearest neighbours, excluding ``query_id``.

        The search starts at the longest prefix of ``query_hashes`` shared by any point. It then shortens the prefix
        one bit at a time across all trees, until a point as close as the current k-th neighbour would have been
        visited with probability ``recall`` (Aumüller et al., 2019). At the roots, the search is exhaustive.
        """
        shifts = np.arange(HASH_BITS + 1)[:, None]
        prefixes = query_hashes >> shifts
        starts, ends = (
            self.strings.searchsorted(bound << shifts)
            for bound in (prefixes, prefixes + 1)
        )
        sizes = ends - starts
        seen = self.ids == query_id
        ids, distances = self.ids[:0], np.empty(0)
        for level in np.flatnonzero(np.diff(sizes.sum(axis=1), prepend=0)):
            is_candidate = np.zeros(len(seen), bool)
            is_candidate[self.rows[concat_ranges(starts[level], sizes[level])]] = True
            new_rows = np.flatnonzero(is_candidate & ~seen)
            seen |= is_candidate
            ids = np.append(ids, self.ids[new_rows])
            distances = np.append(
                distances, np.sqrt(np.square(self.points[new_rows] - query).sum(axis=1))
            )
            nearest = np.lexsort((ids, distances))[:k]
            ids, distances = ids[nearest], distances[nearest]
            if seen.all():
                break
            if len(ids) == k and recall < 1:
                collision_probability = self._bit_agreement(
                    query, float(distances[-1])
                ) ** (HASH_BITS - level)
                if (1 - collision_probability) ** len(self.planes) <= 1 - recall:
                    break
        return ids, distances

    def _bit_agreement(self, query: np.ndarray, distance: float) -> float:
        """Return a lower bound on the per-bit collision probability of the query and any point within ``distance``."""
        query_radius = float(np.linalg.norm(query - self.centre))
        # Choose the radius, within the segment's range, that maximises the angle between such a point and the query.
        point_radius = min(
            max(
                math.sqrt(max(query_radius * query_radius - distance * distance, 0)),
                self.inner_radius,
            ),
            self.outer_radius,
        )
        if not query_radius * point_radius > 0:
            return 0.0
        cosine = (
            query_radius * query_radius
            + point_radius * point_radius
            - distance * distance
        ) / (2 * query_radius * point_radius)
        return 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
