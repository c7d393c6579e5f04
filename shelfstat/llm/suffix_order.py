"""The suffix order of a collection of short strings, built column by column.

In every round each string gives one more symbol, from its end to its
beginning, and its new suffix is put in its place among all suffixes so far.
That place follows from the suffix before it: suffixes with one first symbol
are in the order of what comes after it. So the Burrows-Wheeler transform is
all that is needed to go on. It is kept by symbol: for each symbol, in order,
the places in the transform where it stands. The common prefixes of neighbours
are updated with it. Each round reads and writes these columns in order.
"""

from __future__ import annotations

import numpy as np

class SuffixOrder:
    """All suffixes of some strings in order, after `insert` had every column.

    `transform` has a number for each suffix but the empty ones: its first
    symbol, and in the lower bits where the suffix after that symbol is. It is
    sorted, so it lists the suffixes behind the empty ones in order.
    `common[i]` is how many symbols suffix i shares with the one before.
    `first[r]` is the place of the longest suffix of string r so far.
    """

    def __init__(self, strings: int, size: int):
        """`size` is the number of symbols that will come, or more."""
        self.strings = strings
        self.kind, self.shift = (np.uint32, 24) if strings + size < 1 << 24 else (np.uint64, 48)
        self.places = self.kind((1 << self.shift) - 1)
        self.transform = np.zeros(0, self.kind)
        self.common = np.zeros(strings + 1, np.uint8)  # one more, so that ranges may end behind the last
        self.first = np.arange(strings, dtype=self.kind)

    def _shared(self, start: np.ndarray, end: np.ndarray, some: np.ndarray) -> np.ndarray:
        """1 + the least common prefix in each range that is among `some`, and 0 for the others."""
        out, some = np.zeros(len(start), np.uint8), np.flatnonzero(some)
        if len(some):
            some = some[np.argsort(start[some])[::-1]]  # descending, so that nothing between two ranges is read
            ranges = np.empty(2 * len(some), np.int64)
            ranges[::2], ranges[1::2] = start[some], end[some]
            out[some] = np.minimum.reduceat(self.common, ranges)[::2] + 1
        return out

    def insert(self, symbols: np.ndarray) -> None:
        """Put a symbol (from 1) before each string's longest suffix; 0 leaves the string as it is."""
        growing = np.flatnonzero(symbols)
        keys = symbols[growing].astype(self.kind) << self.kind(self.shift) | self.first[growing]
        order = np.argsort(keys)
        growing, keys = growing[order], keys[order]
        at = np.searchsorted(self.transform, keys) + np.arange(len(keys))
        old = np.ones(len(self.transform) + len(keys), bool)
        old[at] = False
        transform = np.empty(len(old), self.kind)
        transform[old], transform[at] = self.transform, keys

        # Neighbours with the same first symbol share it and what the suffixes behind it share.
        before, after = transform[np.maximum(at - 1, 0)], transform[np.minimum(at + 1, len(transform) - 1)]
        place, symbol = keys & self.places, keys >> self.kind(self.shift)
        has_before = (at > 0) & (before >> self.kind(self.shift) == symbol)
        has_after = (at + 1 < len(transform)) & (after >> self.kind(self.shift) == symbol)
        start = np.concatenate([(before & self.places) + 1, place + 1])
        end = np.concatenate([place + 1, (after & self.places) + 1])
        with_before, with_after = np.split(self._shared(start, end, np.concatenate([has_before, has_after])), 2)

        kept = np.concatenate([np.ones(self.strings, bool), old, [True]])
        common = np.empty(len(kept), np.uint8)
        common[kept] = self.common
        common[self.strings + at + 1] = with_after
        common[self.strings + at] = with_before
        moved = np.flatnonzero(kept).astype(self.kind)  # where each suffix, by its old place, is now
        behind = np.take(moved, transform & self.places, mode="clip")  # no place is out of range, and clipping is the fastest
        self.transform = transform & ~self.places | behind
        self.common = common
        self.first = moved[self.first]
        self.first[growing] = self.strings + at


def sort_suffixes(strings: list[bytes]) -> SuffixOrder:
    """The suffix order of UTF-8 strings or parts of them."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    data = np.frombuffer(b"".join(strings), np.uint8)
    row = np.repeat(np.arange(len(strings)), lengths)
    from_end = np.repeat(np.cumsum(lengths), lengths) - 1 - np.arange(len(data))
    columns = np.zeros((int(lengths.max(initial=0)), len(strings)), np.uint8)
    columns[from_end, row] = data + 1  # UTF-8 has no byte 255
    found = SuffixOrder(len(strings), len(data))
    for symbols in columns:
        found.insert(symbols)
    return found


def first_owners(strings: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place where `length` bytes follow: the smallest owner of a string that has these bytes too.

    Returns the owners for all places of the first string, of the second and
    so on, and where each string's begin.
    """
    order = sort_suffixes(strings)
    counts = np.fromiter((max(0, len(s) - length + 1) for s in strings), np.int64, len(strings))
    begin = np.cumsum(counts) - counts
    place = np.empty(int(counts.sum()), np.int64)
    at, live = order.first.astype(np.int64), np.flatnonzero(counts)
    for step in range(int(counts.max(initial=0))):
        place[begin[live] + step] = at[live]
        live = live[counts[live] > step + 1]
        at[live] = order.transform[at[live] - order.strings] & order.places
    # suffixes that share `length` bytes are neighbours
    group = np.cumsum(order.common[:-1] < length)[place]
    least = np.full(len(order.common) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, np.repeat(owners, counts))
    return least[group], begin
