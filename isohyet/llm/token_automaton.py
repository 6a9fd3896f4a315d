"""A deterministic automaton that accepts exactly the token sequences that BPE can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state
with an arc for every byte and applies a gadget per merge ``(u, v)``, in priority order:

- wherever an arc ``u`` is followed by an arc ``v``, add an arc ``uv`` that bypasses both;
- redirect the ``u`` arcs to a copy of their target state that has no arc ``v``.

All arcs with the same label lead to the same state, so the transition table only stores a target
per token and the missing labels per state. Each word matches exactly one path: its tokenization.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

from isohyet.llm.batches import offsets, concat_ranges
from isohyet.llm.bit_vector import BitVector

# Token-indexed tables have an extra sentinel entry at the end, which this index selects.
_NO_TOKEN = -1


class TokenAutomaton:
    """Compiled transition tables for a vocabulary that maps token bytes to token ids."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        byte_tokens = [vocabulary[bytes([byte])] for byte in range(256)]
        rules = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
        size = max(vocabulary.values()) + 2
        columns, widths = _assign_token_columns(size, byte_tokens, rules)
        rows = _apply_gadgets(byte_tokens, rules, columns, widths)

        # Identical rows share a state, and the row without gaps is the start state. A state is
        # identified by its row's offset in the flattened transition table.
        states = {b"": 0}
        self._column = np.array(columns)
        self._target = np.zeros(size, np.int64)
        for token, row in rows.items():
            self._target[token] = states.setdefault(row.tobytes(), len(states) * size)
        self._gaps = np.concatenate(
            [
                np.int64(state) + np.frombuffer(row, np.intc)
                for row, state in states.items()
            ]
        )
        self._labels = _LabelTrie(
            {k: v for k, v in vocabulary.items() if v in rows}, size
        )

    def has_arc(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token has an arc from the previous token's target state."""
        cells = self._target[previous] + self._column[tokens]
        return self._gaps.searchsorted(cells, "right") % 2 == 0

    def encode(self, words: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each word, vectorizing every step across the batch.

        Tries the longest match first and backtracks to the next shorter one at a dead end. Only
        one path leads to each position, so none is entered twice and the running time is linear.
        """
        bounds = offsets([len(word) + 1 for word in words])
        position, end = bounds[:-1], bounds[1:] - 1
        longest = self._labels.longest(b" ".join([*words, b""]), position, end)
        length = self._labels.length
        shorter = self._labels.shorter

        token_ending_at = np.full(bounds[-1], _NO_TOKEN, np.int32)
        token = longest[position]
        while len(active := np.flatnonzero(position < end)):
            position = position[active]
            end = end[active]
            token = token[active]
            previous = token_ending_at[position]
            backtrack = token == _NO_TOKEN
            advance = self.has_arc(previous, token) & ~backtrack
            token_ending_at[position[backtrack]] = _NO_TOKEN
            position += length[token] * advance - length[previous] * backtrack
            token_ending_at[position[advance]] = token[advance]
            token = np.where(
                advance,
                longest[position],
                shorter[np.where(backtrack, previous, token)],
            )
        token_ends = np.flatnonzero(token_ending_at != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            token_ends.searchsorted(bounds), token_ending_at[token_ends]
        )


class _LabelTrie:
    """A byte trie of arc labels, with each label's ``length`` and next ``shorter`` prefix label.

    Nodes are numbered in level order, so an edge's rank among all edges identifies its child node.
    """

    def __init__(self, labels: Mapping[bytes, int], size: int) -> None:
        prefixes = {label[:end] for label in labels for end in range(1, len(label) + 1)}
        edges = np.zeros((len(prefixes) + 1) * 256, bool)
        self.length = np.zeros(size, np.int32)
        self.shorter = np.full(size, _NO_TOKEN, np.int32)
        nodes, longest = {b"": 0}, [_NO_TOKEN]
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            parent, nodes[prefix] = nodes[prefix[:-1]], len(nodes)
            edges[parent << 8 | prefix[-1]] = True
            longest.append(labels.get(prefix, longest[parent]))
            if prefix in labels:
                self.length[longest[-1]], self.shorter[longest[-1]] = (
                    len(prefix),
                    longest[parent],
                )
        self._edges = BitVector(edges)
        self._longest = np.array(longest, np.int32)

    def longest(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the longest label matching at each position without crossing a word boundary."""
        data = np.frombuffer(text, np.uint8)
        deepest = np.zeros(len(text), np.int64)
        positions = concat_ranges(starts, ends - starts)
        remaining = np.repeat(ends, ends - starts) - positions
        nodes = np.zeros_like(positions)
        depth = 0
        while len(positions):
            edges = nodes << 8 | data[positions + depth]
            active = np.flatnonzero(self._edges.get(edges) & (depth < remaining))
            positions = positions[active]
            remaining = remaining[active]
            nodes = self._edges.rank(edges[active]) + 1
            deepest[positions] = nodes
            depth += 1
        return self._longest[deepest]


def _assign_token_columns(
    n_tokens: int, byte_tokens: Sequence[int], rules: Sequence[tuple[int, int, int]]
) -> tuple[array, list[int]]:
    """Assign each token a table column, followed by the columns of the tokens that extend it.

    A state without an arc ``v`` cannot gain an arc ``vw`` from a later merge. Placing the latest
    merges next to ``v`` means that each gadget removes one contiguous column range from a state.
    """
    widths = [1] * n_tokens
    for left, _, merged in reversed(rules):
        widths[left] += widths[merged]
    columns, free_end = array("i", [0]) * n_tokens, {}
    for token, end in zip(
        byte_tokens, accumulate(widths[token] for token in byte_tokens)
    ):
        columns[token], free_end[token] = end - widths[token], end
    for left, right, merged in rules:
        if merged in free_end or left not in free_end or right not in free_end:
            raise ValueError(
                "each token must come from one merge of tokens that exist by then"
            )
        free_end[merged] = free_end[left]
        columns[merged] = free_end[left] = free_end[left] - widths[merged]
    return columns, widths


def _apply_gadgets(
    byte_tokens: Sequence[int],
    rules: Sequence[tuple[int, int, int]],
    columns: array,
    widths: list[int],
) -> dict[int, array]:
    """Return each reachable token's target state as the sorted bounds of its missing columns."""
    targets = dict.fromkeys(byte_tokens, array("i"))
    future_end = [start + width for start, width in zip(columns, widths)]
    for left, right, merged in rules:
        # When merging two identical tokens, this range includes the merged token, because BPE
        # merges pairs from left to right.
        start, end = columns[right], future_end[right]
        future_end[left] = columns[merged]
        if (
            left not in targets
            or right not in targets
            or bisect_right(targets[left], start) & 1
        ):
            continue
        targets[merged] = targets[right]
        targets[left] = _insert_gap(targets[left], start, end)
    return targets


def _insert_gap(bounds: array, start: int, end: int) -> array:
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if not index & 1]
    return bounds[:lo] + array("i", new_bounds) + bounds[hi:]
