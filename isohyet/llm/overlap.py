"""The size-aware overlap join (Deng, Tao and Li, 2018), applied to the sets within one tile.

Under any global item ordering, two sets with a high Jaccard similarity share two items in their
prefixes. Candidate pairs are generated by enumerating the two-item subsets of short prefixes and
by scanning posting lists for long ones, and are then verified against the full sets.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from isohyet.llm.batches import offsets, concat_ranges

SUBSET_SIZE = 2


class _InvertedIndex:
    """An index from each key to the sets that contain it."""

    def __init__(self, keys_by_set: Sequence[np.ndarray]) -> None:
        keys = np.concatenate(keys_by_set)
        order = np.argsort(keys)
        set_indices = np.repeat(
            np.arange(len(keys_by_set)), [len(set_keys) for set_keys in keys_by_set]
        )
        self._keys = keys[order]
        self._owners = set_indices[order]

    def sharing(self, keys: np.ndarray, min_overlap: int) -> np.ndarray:
        """Return the indices of the sets that contain at least ``min_overlap`` of the keys."""
        starts = self._keys.searchsorted(keys, "left")
        entries = concat_ranges(starts, self._keys.searchsorted(keys, "right") - starts)
        return np.flatnonzero(np.bincount(self._owners[entries]) >= min_overlap)


def choose_size_boundary(sets: Sequence[np.ndarray]) -> int:
    """Return how many sets to treat as small to minimise the estimated cost.

    ``sets`` must be sorted by ascending size. A large set costs the total length of its items'
    posting lists. A small set costs one step per subset, plus the number of sets expected to share
    that subset, assuming items are independent.
    """
    items = np.concatenate(sets)
    sizes = np.array([len(item_set) for item_set in sets])
    posting_lengths = np.bincount(items)[items].astype(float)
    starts = offsets(sizes)[:-1]
    scan_costs = np.add.reduceat(posting_lengths, starts)
    expected_matches = (
        scan_costs**2 - np.add.reduceat(posting_lengths**2, starts)
    ) / (2 * len(sets))
    enumeration_costs = sizes * (sizes - 1) / 2 + expected_matches
    return int(np.argmin(np.append(0, np.cumsum(enumeration_costs - scan_costs))))


def find_overlapping_sets(
    sets: Sequence[np.ndarray], boundary: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with the indices of earlier sets sharing at least two items with it.

    The first ``boundary`` sets are treated as small.
    """
    if boundary:
        subsets = [_encode_item_pairs(item_set) for item_set in sets[:boundary]]
        sets_by_subset = _InvertedIndex(subsets)
        for index, item_pairs in enumerate(subsets):
            matches = sets_by_subset.sharing(item_pairs, 1)
            yield index, matches[matches < index]
    sets_by_item = _InvertedIndex(sets)
    for index in range(boundary, len(sets)):
        matches = sets_by_item.sharing(sets[index], SUBSET_SIZE)
        yield index, matches[matches < index]


def find_similar_sets(
    shared_items: Sequence[np.ndarray],
    sizes: np.ndarray,
    percent: int,
    join_sides: np.ndarray,
    components: np.ndarray | None = None,
) -> Iterator[tuple[int, int, float]]:
    """Yield the index pairs of sets at least ``percent`` similar, with their Jaccard similarity.

    Only sets from different ``join_sides`` are compared. ``shared_items`` lists the items that each
    set may share, as zero-based ids in a global order; ``sizes`` also counts its unshared items. If
    ``components`` labels the sets already known to be connected, only pairs that merge two
    components are verified and returned.
    """
    n_items = max(int(items.max()) for items in shared_items) + 1
    min_overlap = -(-sizes * percent // 100)
    # Append a sentinel item to every set to complete the subset when an overlap of one is enough.
    prefixes = [
        np.append(items, n_items)[: len(items) - required_overlap + SUBSET_SIZE]
        for items, required_overlap in zip(shared_items, min_overlap)
    ]
    order = np.argsort([len(prefix) for prefix in prefixes], kind="stable")
    prefixes = [prefixes[index] for index in order]
    labels = np.arange(len(shared_items)) if components is None else components.copy()

    for position, matches in find_overlapping_sets(
        prefixes, choose_size_boundary(prefixes)
    ):
        probe, candidates = order[position], order[matches]
        candidates = candidates[
            (join_sides[candidates] != join_sides[probe])
            & (labels[candidates] != labels[probe])
        ]
        required_overlap = np.maximum(min_overlap[probe], min_overlap[candidates])
        candidates = candidates[
            np.minimum(sizes[probe], sizes[candidates]) >= required_overlap
        ]
        if not len(candidates):
            continue
        overlaps = _intersection_sizes(
            shared_items[probe], [shared_items[index] for index in candidates], n_items
        )
        union_sizes = sizes[probe] + sizes[candidates] - overlaps
        for hit in np.flatnonzero(100 * overlaps >= percent * union_sizes):
            if labels[candidates[hit]] != labels[probe]:
                yield probe, candidates[hit], overlaps[hit] / union_sizes[hit]
                if components is not None:
                    labels[labels == labels[probe]] = labels[candidates[hit]]


def _encode_item_pairs(items: np.ndarray) -> np.ndarray:
    first, second = np.triu_indices(len(items), 1)
    return items[first].astype(np.int64) << 32 | items[second]


def _intersection_sizes(
    probe: np.ndarray, candidates: Sequence[np.ndarray], n_items: int
) -> np.ndarray:
    probe_mask = np.zeros(n_items, np.int32)
    probe_mask[probe] = 1
    starts = offsets([len(candidate) for candidate in candidates])[:-1]
    return np.add.reduceat(
        probe_mask[np.concatenate(candidates)], starts, dtype=np.int32
    ).astype(np.int64)
