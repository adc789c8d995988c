"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, so sizes are bucketed into bands, and two similar sets in a band
differ in at most k features. The feature domain is partitioned into groups, and each group into
``parts`` parts. With enough groups, at least one contains no more than ``omitted`` differences. Each
group emits a signature for every way of omitting that many parts, so similar sets always share one.

Signatures of empty or boilerplate-only parts also match unrelated sets. To limit these false
positives, extra groups are used and prefix filtering is applied: each set probes only with its
rarest signatures, just enough that k differences cannot invalidate them all. All sets rank
signatures in the same order, so the rarest one that two similar sets share is a probe for both.
There are no false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np

from forgelens.llm.arrays import (
    parent_indices,
    concat_ranges,
    splitmix64,
    start_offsets,
)


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets, each of which has an entry in one or two size bands.

    ``values`` has one row per group. Entry i spans ``groups[i]`` consecutive rows, belongs to set
    ``owners[i]``, and differs from any similar set in its band in at most ``distances[i]`` features.
    """

    values: np.ndarray
    groups: np.ndarray
    owners: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """PartEnum signature scheme. ``surplus`` is a multiplier on the minimum number of groups."""

    threshold: Fraction
    parts: int = 3
    omitted: int = 1
    surplus: float = 1.5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.omitted < self.parts
            and self.surplus >= 1
        ):
            raise ValueError(
                "0 < threshold <= 1, 0 <= omitted < parts and surplus >= 1 must hold"
            )

    def sign(self, features: np.ndarray, sizes: np.ndarray) -> Signatures:
        """Compute signatures for concatenated sets of uniformly hashed uint64 features.

        A pair is matched in the band of its larger set, so each set gets an entry in its own band,
        and in the next band if a similar set could fall there. Empty sets get no signatures.
        """
        max_match_sizes = self._largest_partner(sizes)
        band_bounds = self._band_tops(max_match_sizes.max(initial=1))
        own_band = np.searchsorted(band_bounds, sizes)
        max_band = np.searchsorted(band_bounds, max_match_sizes)
        own_band_sets = np.flatnonzero(sizes)
        next_band_sets = np.flatnonzero(max_band > own_band)
        set_indices = np.concatenate([own_band_sets, next_band_sets])
        upper_bounds = band_bounds[
            np.concatenate([own_band[own_band_sets], max_band[next_band_sets]])
        ]
        min_groups = (self._max_distance(upper_bounds, upper_bounds) + 1) / (
            self.omitted + 1
        )
        num_groups = np.ceil(self.surplus * min_groups).astype(np.int64)

        entry_features = features[
            concat_ranges(start_offsets(sizes)[set_indices], sizes[set_indices])
        ]
        part_hashes = self._part_sums(
            entry_features, sizes[set_indices], num_groups * self.parts
        )
        subsets = list(combinations(range(self.parts), self.parts - self.omitted))
        salts = splitmix64(
            (
                np.repeat(upper_bounds << 32, num_groups) + concat_ranges(0, num_groups)
            ).view(np.uint64)
        )
        values = np.empty((len(part_hashes), len(subsets)), np.uint64)
        for i, subset in enumerate(subsets):
            values[:, i] = splitmix64(
                sum(part_hashes[:, part] for part in subset) + salts + i
            )
        distances = self._max_distance(
            sizes[set_indices], np.minimum(upper_bounds, max_match_sizes[set_indices])
        )
        return Signatures(values, num_groups, set_indices, distances)

    def probes(
        self, signatures: Signatures, get_counts: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted set indices and the corresponding signatures used to probe for matches.

        ``get_counts`` returns an upper bound on the number of sets with each signature. A signature
        unique to one set can never match, and a set with enough of those needs no probes at all.
        """
        counts, min_differences = (
            get_counts(signatures.values),
            self._differences_to_spoil(),
        )
        entries = parent_indices(signatures.groups)
        min_distances = np.bincount(
            entries, min_differences[(counts == 1).sum(axis=1)], len(signatures.groups)
        )
        can_match = (min_distances <= signatures.distances)[entries]
        values, counts = signatures.values[can_match], counts[can_match]

        # Marginal cost: extra differences needed to invalidate a signature after its group's rarer ones.
        costs = np.diff(min_differences)[
            np.lexsort((values, counts), axis=1).argsort(axis=1)
        ]
        entries = np.repeat(entries[can_match], values.shape[1])
        order = np.lexsort((values.ravel(), counts.ravel(), entries))
        values, counts, costs = (
            array.ravel()[order] for array in (values, counts, costs)
        )
        prefix_costs = start_offsets(costs)
        prefix_costs -= prefix_costs[np.searchsorted(entries, entries)]
        is_probe = (prefix_costs <= signatures.distances[entries]) & (counts > 1)
        set_indices = signatures.owners[entries[is_probe]]
        set_order = np.argsort(set_indices, kind="stable")
        return set_indices[set_order], values[is_probe][set_order]

    def _largest_partner(self, size: np.ndarray | int) -> np.ndarray | int:
        return size * self.threshold.denominator // self.threshold.numerator

    def _max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (size + other_size) * ratio.numerator // ratio.denominator

    def _band_tops(self, max_size: int) -> np.ndarray:
        upper_bounds = [0]
        while upper_bounds[-1] < max_size:
            upper_bounds.append(self._largest_partner(upper_bounds[-1] + 1))
        return np.array(upper_bounds)

    def _part_sums(
        self, features: np.ndarray, sizes: np.ndarray, num_parts: np.ndarray
    ) -> np.ndarray:
        """Hash the features in each part, returning one row per group. Each part is a hash range."""
        part_indices = (features >> 33).view(np.int64) * np.repeat(
            num_parts, sizes
        ) >> 31
        sums = np.zeros(num_parts.sum(), np.uint64)
        np.add.at(
            sums, np.repeat(start_offsets(num_parts), sizes) + part_indices, features
        )
        return sums.reshape(-1, self.parts)

    def _differences_to_spoil(self) -> np.ndarray:
        """Return, at index n, the fewest differences in a group that change n of its signatures."""
        subset_size = self.parts - self.omitted
        num_signatures = comb(self.parts, self.omitted)
        num_invalidated = [
            num_signatures - comb(self.parts - n, subset_size)
            for n in range(self.omitted + 2)
        ]
        return np.searchsorted(num_invalidated, np.arange(num_signatures + 1))
