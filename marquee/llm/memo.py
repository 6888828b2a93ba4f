"""Results that are computed once for each different key, and looked up for many keys at a time."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from itertools import repeat

import numpy as np


def ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``begin, begin + 1, ...`` of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Memo:
    """A row of numbers for every key seen, and a note beside it.

    ``compute`` gets new keys and returns their rows end to end, the rows'
    lengths, and the notes.
    With over ``most`` keys in memory the next block starts afresh.
    """

    def __init__(self, compute: Callable[[list], tuple[Sequence[int], Sequence[int], list]], most: int = 300_000):
        self.compute, self.most = compute, most
        self._clear()

    def _clear(self) -> None:
        self.place: dict[Hashable, int] = {}
        self.notes: list = []
        self.values, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def places(self, keys: list) -> np.ndarray:
        """Where each key's row is, until the next call."""
        if len(self.place) > self.most:
            self._clear()
        at = np.fromiter(map(self.place.get, keys, repeat(-1)), np.int64, len(keys))
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            missing = [keys[k] for k in unknown.tolist()]
            new = list(dict.fromkeys(missing))
            values, lengths, notes = self.compute(new)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.notes += notes
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.values = np.concatenate([self.values, values])
            at[unknown] = np.fromiter(map(self.place.__getitem__, missing), np.int64, len(missing))
        return at

    def rows(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows at ``places`` end to end, and their lengths."""
        begins = self.ends[places]
        lengths = self.ends[places + 1] - begins
        return self.values[ranges(begins, lengths)], lengths


def totals(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; runs may be empty."""
    sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return sums[ends] - sums[ends - lengths]
