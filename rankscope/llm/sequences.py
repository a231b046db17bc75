"""Step through many sequences of different lengths at once, with numpy.

Sequences lie one after another in flat arrays. Sorted by falling length, the
ones that still run at step t are the first few, so each step works on a
shrinking prefix and needs no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def slices(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive ranges of items whose lengths sum to about ``most``; an item is never cut."""
    ends, start = np.cumsum(lengths), 0
    while start < len(lengths):
        reached = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right"))
        stop = max(start + 1, reached)
        yield slice(start, stop)
        start = stop


class Lanes:
    """The order in which sequences of the given lengths are stepped through.

    ``order`` sorts the sequences by falling length. ``steps`` yields, for each
    step, the flat positions of the items that all running sequences have there.
    """

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, dtype=np.int64)
        self.order = np.argsort(-self.lengths, kind="stable")
        starts = np.cumsum(self.lengths) - self.lengths
        self.starts = starts[self.order]
        longest = int(self.lengths.max(initial=0))
        self.running = np.searchsorted(-self.lengths[self.order], -np.arange(longest), side="left")

    def steps(self) -> Iterator[np.ndarray]:
        for at, running in enumerate(self.running):
            yield self.starts[:running] + at

    def steps_back(self) -> Iterator[np.ndarray]:
        for at in range(len(self.running) - 1, -1, -1):
            yield self.starts[: self.running[at]] + at
