"""An FM-index (Ferragina and Manzini, 2000) with vectorized multi-pattern search."""

import numpy as np

from isohyet.llm.batches import concat_ranges
from isohyet.llm.bit_vector import BitVector
from isohyet.llm.suffixes import bucket_pointers

SAMPLE_STEP = 16
NO_SYMBOL = -1


class WaveletTree:
    """A wavelet tree stored level by level, branching on the least significant bit first.

    This puts the leaves in symbol order. Following a position down to a symbol's leaf gives the
    number of smaller symbols plus the symbol's rank there, which is the last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & 1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Follow each position to its symbol's leaf, defaulting to the symbol at that position."""
        for level, bit_vector in enumerate(self._levels):
            bits = (
                bit_vector.get(positions) if symbols is None else symbols >> level & 1
            )
            ranks = bit_vector.rank(positions)
            positions = np.where(bits, bit_vector.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of a text of positive symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        self._size = len(text)
        suffix_array = np.empty(self._size, np.int32)
        suffix_array[bucket_pointers(text)] = np.arange(self._size, dtype=np.int32)
        self._transform = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every match, using backward search.

        Each row must use only symbols from the text; short rows are padded with ``NO_SYMBOL``.
        """
        active = np.arange(len(patterns))
        intervals = np.tile([[0], [self._size]], len(patterns))
        for column in patterns.T[::-1]:
            symbols = column[active]
            next_intervals = self._transform.descend(intervals, symbols)
            intervals = np.where(symbols == NO_SYMBOL, intervals, next_intervals)
            has_match = intervals[0] < intervals[1]
            active = active[has_match]
            intervals = intervals[:, has_match]
        counts = intervals[1] - intervals[0]
        return np.repeat(active, counts), self._locate(
            concat_ranges(intervals[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by applying the LF mapping until a sample is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            resolved = self._sampled.get(rows)
            positions[pending[resolved]] = (
                self._samples[self._sampled.rank(rows[resolved])] + steps
            )
            pending = pending[~resolved]
            rows = self._transform.descend(rows[~resolved])
        return positions
