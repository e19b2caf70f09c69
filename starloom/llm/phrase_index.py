"""An FM-index over the words of a shard of texts: which phrases occur there, and where.

The words before each suffix, in the order of the suffixes, are kept bit by bit in a wavelet matrix. Its ranks
answer both questions: a phrase is narrowed down word by word from its end, and an occurrence is walked back
to the nearest suffix whose position is stored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: The position of every suffix that begins this many words after another stored one, or at a text's start, is stored.
SAMPLE = 16


def _order(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Positions in the order of ``high``, then ``low``; both from 0."""
    position, second = len(high).bit_length(), int(low.max(initial=0)).bit_length()
    if position + second + int(high.max(initial=0)).bit_length() > 63:
        return np.lexsort((low, high))
    # Numpy sorts numbers faster than it orders positions, so these go into the last bits.
    packed = (high << (position + second)) | (low << position) | np.arange(len(high))
    return np.sort(packed) & ((1 << position) - 1)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes of ``symbols``, in order. The last symbol must occur only once.

    Each round doubles the number of symbols compared and leaves out suffixes whose place is settled.
    """
    following = np.append(symbols[1:] + 1, 0)
    order = _order(symbols, following)
    high, low = symbols[order], following[order]
    rank, places, width = np.empty(len(symbols), np.int64), np.arange(len(symbols)), 2
    while len(places):
        first = np.ones(len(places), bool)
        first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        rank[order[places]] = np.maximum.accumulate(np.where(first, places, 0))
        places = places[~(first & np.append(first[1:], True))]
        suffixes = order[places]
        high, low = rank[suffixes], rank[suffixes + width]
        by = _order(high, low)
        order[places], high, low = suffixes[by], high[by], low[by]
        width *= 2
    return order


class Bits(NamedTuple):
    """Rows of bits that tell how many are set before any place."""

    blocks: np.ndarray
    before: np.ndarray

    @classmethod
    def load(cls, data: bytes, rows: int) -> Bits:
        blocks = np.frombuffer(data, np.uint64).reshape(rows, -1)
        counts = np.bitwise_count(blocks).astype(np.int64)
        return cls(blocks, np.cumsum(counts, axis=1) - counts)

    def rank(self, row: int, at: np.ndarray) -> np.ndarray:
        block, rest = at >> 6, (at & 63).astype(np.uint64)
        return self.before[row, block] + np.bitwise_count(self.blocks[row, block] & ((np.uint64(1) << rest) - np.uint64(1)))

    def at(self, row: int, at: np.ndarray) -> np.ndarray:
        return (self.blocks[row, at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


def pack_bits(bits: np.ndarray) -> bytes:
    """``bits`` in whole blocks of 64, with room for a rank at the very end."""
    return np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").tobytes()


def build(bounds: np.ndarray, codes: np.ndarray, distinct: int) -> dict[str, bytes]:
    """The parts of an index over texts: text i holds the words ``codes[bounds[i]:bounds[i + 1]]``, each below ``distinct``."""
    texts = len(bounds) - 1
    ends = bounds[1:] + np.arange(texts)
    symbols = np.empty(len(codes) + texts, np.int64)
    word = np.ones(len(symbols), bool)
    word[ends] = False
    symbols[ends], symbols[word] = np.arange(texts), codes + texts  # every text has an end of its own
    order = suffix_order(symbols)
    places = np.arange(len(symbols)) - np.repeat(bounds[:-1] + np.arange(texts), np.diff(bounds) + 1)
    sampled = places[order] % SAMPLE == 0
    before = np.maximum(symbols[order - 1] - texts + 1, 0).astype(np.int32)  # 0: none, the text begins here
    rows, levels = np.bincount(before, minlength=distinct + 1), []
    for shift in reversed(range(distinct.bit_length())):
        bits = before >> shift & 1 == 1
        levels.append(pack_bits(bits))
        before = np.concatenate([before[~bits], before[bits]])
    # By word: row of its first suffix, less where its own bits begin below the last level.
    first, begins = np.cumsum(rows) - rows, np.flatnonzero(np.diff(before, prepend=-1))
    first[before[begins]] -= begins
    return {
        "levels": b"".join(levels),
        "first": first.astype(np.int32).tobytes(),
        "sampled": pack_bits(sampled),
        "positions": order[sampled].astype(np.int32).tobytes(),
    }


class PhraseIndex:
    """Searches what ``build`` made of ``size`` words and ends of texts, for many phrases at a time."""

    def __init__(self, levels: bytes, first: bytes, sampled: bytes, positions: bytes, size: int):
        self.size, self.first = size, np.frombuffer(first, np.int32).astype(np.int64)
        self.depth = (len(self.first) - 1).bit_length()
        self.levels, self.sampled = Bits.load(levels, self.depth), Bits.load(sampled, 1)
        self.positions = np.frombuffer(positions, np.int32).astype(np.int64)
        self.zeros = [size - self.levels.rank(level, np.array([size]))[0] for level in range(self.depth)]

    def _down(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where rows ``at`` lead when only the rows with ``words`` before them are followed."""
        for level, zeros in enumerate(self.zeros):
            ones = self.levels.rank(level, at)
            at = np.where(words >> (self.depth - 1 - level) & 1 == 1, zeros + ones, at - ones)
        return at

    def find(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of the suffixes that begin with each phrase ``words[start:start + length]``.

        Words are codes as in ``build``, or -1 if its texts lack them.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        alive = np.arange(len(starts))
        for step in range(int(lengths.max(initial=0))):
            alive = alive[(lengths[alive] > step) & (low[alive] < high[alive])]
            word = words[starts[alive] + lengths[alive] - 1 - step] + 1
            low[alive] = self.first[word] + self._down(word, low[alive])
            high[alive] = np.where(word > 0, self.first[word] + self._down(word, high[alive]), 0)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in ``rows``, counting an end after each text's words."""
        found, steps, left = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            known = self.sampled.at(0, rows)
            found[left[known]] = self.positions[self.sampled.rank(0, rows[known])] + steps
            left, rows, steps = left[~known], rows[~known], steps + 1
            word, at = np.zeros(len(rows), np.int64), rows
            for level, zeros in enumerate(self.zeros):
                one, ones = self.levels.at(level, at), self.levels.rank(level, at)
                word, at = word * 2 + one, np.where(one, zeros + ones, at - ones)
            rows = self.first[word] + at
        return found
