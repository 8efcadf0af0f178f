"""A compressed full-text index over sequences of words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by doubling the length they are compared on."""
    _, rank = np.unique(symbols, return_inverse=True)
    size, length = len(symbols), 1
    while size and rank.max() < size - 1:
        after = np.zeros(size, dtype=np.int64)
        after[:-length] = rank[length:] + 1
        _, rank = np.unique(rank * (size + 1) + after, return_inverse=True)
        length *= 2
    order = np.empty(size, dtype=np.int64)
    order[rank] = np.arange(size)
    return order


class WaveletMatrix:
    """Counts of any symbol before any position, from one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self._blocks, self._before, self._zeros = [], [], []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            padded = np.zeros((len(bit) // 64 + 1) * 64, dtype=np.uint8)
            padded[: len(bit)] = bit
            blocks = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(blocks).astype(np.int64)
            self._blocks.append(blocks)
            self._before.append((np.cumsum(counts) - counts).astype(np.int32))
            self._zeros.append(int(len(bit) - bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where each position ends up on the lowest level when its symbol's bits are followed."""
        for level, (blocks, before, zeros) in enumerate(zip(self._blocks, self._before, self._zeros, strict=True)):
            block = positions >> 6
            ones = before[block] + np.bitwise_count(blocks[block] & ((_ONE << (positions & 63).astype(np.uint64)) - _ONE))
            positions = np.where((symbols >> (self.bits - 1 - level)) & 1, zeros + ones, positions - ones)
        return positions


class WordIndex:
    """Full-text index of passages, each with an owner number.

    ``words`` are numbered from 0 without gaps; ``sizes`` are the passages' lengths.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> None:
        count = len(sizes)
        ends = np.cumsum(sizes)
        # A symbol of its own ends each passage, so that no match runs on into the next.
        text = np.insert(words + count, ends, np.arange(count))
        order = sorted_suffixes(text)
        last_words = np.where(text[order - 1] >= count, text[order - 1] - count + 1, 0)
        self._matrix = WaveletMatrix(last_words)
        distinct = int(words.max(initial=-1)) + 1
        self._first = count + np.concatenate(([0], np.cumsum(np.bincount(words, minlength=distinct))))[:-1]
        self._base = self._matrix.descend(np.arange(1, distinct + 1), np.zeros(distinct, dtype=np.int64))
        self.size = len(text)
        # Smallest owner in every range of suffixes whose length is a power of two.
        self._least = [np.repeat(owners, sizes + 1)[order]]
        while 2 ** len(self._least) <= self.size:
            half, row = 2 ** (len(self._least) - 1), self._least[-1]
            self._least.append(np.minimum(row[:-half], row[half:]))

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the suffix ranges of the patterns with ``words`` put before them."""
        at = self._matrix.descend(np.concatenate([words, words]) + 1, np.concatenate([low, high]))
        shift = self._first[words] - self._base[words]
        return at[: len(words)] + shift, at[len(words) :] + shift

    def least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest owner among the suffixes of each non-empty range."""
        level = np.log2(high - low).astype(np.int64)
        found = np.empty(len(low), dtype=self._least[0].dtype)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self._least[k][low[own]], self._least[k][high[own] - (1 << k)])
        return found


def repeated_intervals(words: np.ndarray, sizes: np.ndarray, owners: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intervals of at least ``threshold`` words that also occur in a passage of a smaller owner.

    Every passage is streamed from its end through an index of all of them. A
    match grows to the left as long as a smaller owner has it; its length there is
    the matching statistic, and if that reaches the threshold the interval is
    reported. Where a match ends, no window that covers the mismatch can match,
    so the search goes on with the next window to the left of it.
    Returns the passage, start and end (exclusive) of each interval.
    """
    index = WordIndex(words, sizes, owners)
    offset = np.cumsum(sizes) - sizes
    passage = np.flatnonzero(sizes >= threshold)
    end = sizes[passage]  # exclusive
    start = end.copy()
    low, high = np.zeros(len(passage), dtype=np.int64), np.full(len(passage), index.size)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(passage):
        new_low, new_high = index.extend(words[offset[passage] + start - 1], low, high)
        longer = new_high > new_low
        longer[longer] = index.least_owner(new_low[longer], new_high[longer]) < owners[passage[longer]]
        low, high = np.where(longer, new_low, 0), np.where(longer, new_high, index.size)
        start = start - longer
        over = ~longer | (start == 0)
        report = over & (end - start >= threshold)
        found.append((passage[report], start[report], end[report]))
        # The word before ``start`` broke the match: the next window ends before ``end`` and starts at that word or earlier.
        next_end = np.minimum(start - 1 + threshold, end - 1)
        end = np.where(over, next_end, end)
        low, high = np.where(over, 0, low), np.where(over, index.size, high)
        going = ~over | ((start > 0) & (next_end >= threshold))
        start = np.where(over, next_end, start)
        passage, start, end, low, high = passage[going], start[going], end[going], low[going], high[going]
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (passage, start, end)
