"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np


def bucket_pointers(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the suffix array index at which each suffix's bucket starts.

    A bucket contains the suffixes that share their first ``depth`` symbols. If ``depth`` is None,
    every suffix has its own bucket and the result is the inverse suffix array.

    The first pass buckets suffixes by the longest q-gram that fits in a sort key. Each subsequent
    pass sorts the non-singleton buckets by the pointers of the suffixes at later offsets. Pointers
    are updated in place, so each pass reuses all previous refinement and multiplies the sorted
    depth.
    """
    size = len(symbols)
    depth = size if depth is None else depth
    # Pointers are 1-based here because 0 is the sentinel for positions past the end.
    pointers = np.append(symbols.astype(np.uint64) + np.uint64(1), np.uint64(0))
    suffixes = np.arange(size)
    ranks = np.arange(1, size + 1, dtype=np.uint64)
    suffix_bits = size.bit_length()
    pointer_bits = int(pointers.max()).bit_length()
    sorted_depth = 1
    while len(suffixes):
        next_depth = min(
            depth, sorted_depth * max(2, (64 - suffix_bits) // pointer_bits)
        )
        key_offsets = [
            *range(0, next_depth - sorted_depth, sorted_depth),
            next_depth - sorted_depth,
        ]
        keys = np.zeros(len(suffixes), np.uint64)
        for offset in key_offsets:
            keys <<= np.uint64(pointer_bits)
            keys |= pointers[min(offset, size) :].take(suffixes, mode="clip")
        keys, suffixes = _sort(
            keys, len(key_offsets) * pointer_bits, suffixes, suffix_bits
        )

        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        pointers[suffixes] = np.maximum.accumulate(ranks * is_boundary[:-1])
        if next_depth == depth:
            break
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes = suffixes[unresolved]
        ranks = ranks[unresolved]
        sorted_depth = next_depth
        pointer_bits = suffix_bits
    return pointers[:size].view(np.int64) - 1


def _sort(
    keys: np.ndarray, key_bits: int, suffixes: np.ndarray, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if key_bits + suffix_bits > 64:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    # Sorting packed 64-bit integers is several times faster than argsort.
    packed = keys << np.uint64(suffix_bits) | suffixes.view(np.uint64)
    packed.sort()
    return packed >> np.uint64(suffix_bits), packed.view(np.int64) & (
        2**suffix_bits - 1
    )
