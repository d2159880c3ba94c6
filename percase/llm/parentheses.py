"""Ordered trees as balanced parentheses with a range min-max tree (Navarro and Sadakane, 2014).

A node is encoded as an opening parenthesis, its descendants, and a closing one. The *excess* after
a position is the number of nodes still open there. All queries are vectorized over positions.
"""

from __future__ import annotations

import numpy as np

from percase.llm import arrays

# A block is one byte of parentheses, lowest bit first. These lookup tables cover all 256 values.
_BLOCK = 8
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_ONES_BEFORE = np.pad(_BITS.cumsum(axis=1, dtype=np.int8), [(0, 0), (1, 0)])
_EXCESS_AFTER = 2 * _ONES_BEFORE[:, 1:] - np.arange(1, _BLOCK + 1, dtype=np.int8)


class RankBitVector:
    """A packed bit vector that stores the number of set bits before each block for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self.blocks = np.packbits(np.append(bits, False), bitorder="little")
        self._before = arrays.counts_to_offsets(_ONES_BEFORE[self.blocks, _BLOCK])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit = np.divmod(positions, _BLOCK)
        return self._before[block] + _ONES_BEFORE[self.blocks[block], bit]


class BalancedParentheses:
    """A forest encoded as a bit vector in which set bits are opening parentheses.

    Attributes:
        opens: Marks opening parentheses, so its rank is a node's preorder index.
        leaves: Marks where ``()`` begins, so its rank counts leaf nodes.
    """

    def __init__(self, bits: np.ndarray) -> None:
        self.opens = RankBitVector(bits)
        self.leaves = RankBitVector(bits & ~np.append(bits[1:], True))
        local_excess = _EXCESS_AFTER[self.opens.blocks]
        self._entering = self.excess_before(_BLOCK * np.arange(len(local_excess)))
        # A complete binary tree in heap order. Its leaves are the blocks, padded with empty ranges.
        self._first_leaf = width = 1 << len(local_excess).bit_length()
        self._least = np.full(2 * width, len(bits) + 1)
        self._most = np.full(2 * width, -1)
        self._least[width : width + len(local_excess)] = (
            self._entering + local_excess.min(axis=1)
        )
        self._most[width : width + len(local_excess)] = (
            self._entering + local_excess.max(axis=1)
        )
        while width := width // 2:
            children = slice(2 * width, 4 * width)
            self._least[width : 2 * width] = (
                self._least[children].reshape(-1, 2).min(axis=1)
            )
            self._most[width : 2 * width] = (
                self._most[children].reshape(-1, 2).max(axis=1)
            )

    def excess_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the excess before each position, which is the depth of a node that opens there."""
        return 2 * self.opens.rank(positions) - positions

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Find each matching closing parenthesis, where the excess first returns to its prior value."""
        excess, (block, bit) = self.excess_before(positions), np.divmod(
            positions, _BLOCK
        )
        closes = self._find_in_block(block, bit, excess)
        unmatched = np.flatnonzero(closes < 0)
        next_block = self._next_block_with(block[unmatched], excess[unmatched])
        closes[unmatched] = self._find_in_block(
            next_block, np.zeros_like(unmatched), excess[unmatched]
        )
        return closes

    def _find_in_block(
        self, block: np.ndarray, bit: np.ndarray, excess: np.ndarray
    ) -> np.ndarray:
        """Return each block's first position from ``bit`` on that results in ``excess``, or -1."""
        matches = (
            _EXCESS_AFTER[self.opens.blocks[block]]
            == (excess - self._entering[block])[:, None]
        )
        matches &= np.arange(_BLOCK) >= bit[:, None]
        return np.where(
            matches.any(axis=1), _BLOCK * block + matches.argmax(axis=1), -1
        )

    def _next_block_with(self, block: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Return the next block whose min-max range contains ``excess``.

        Traverses the tree up and to the right, then descends to the leaf.
        """
        node = self._first_leaf + block + 1

        def select_out_of_range(indices: np.ndarray) -> np.ndarray:
            target, current = excess[indices], node[indices]
            return indices[
                (target < self._least[current]) | (target > self._most[current])
            ]

        ascending = np.arange(len(node))
        while len(ascending := select_out_of_range(ascending)):
            node[ascending] = (
                np.where(node[ascending] % 2, node[ascending] // 2, node[ascending]) + 1
            )
        descending = np.arange(len(node))
        while len(descending := descending[node[descending] < self._first_leaf]):
            node[descending] *= 2
            node[select_out_of_range(descending)] += 1
        return node - self._first_leaf
