"""Misra-Gries summaries, merged as in "Mergeable Summaries" (Agarwal et al., 2012)."""

from typing import NamedTuple

import numpy as np

from cartwheel.llm.arrays import run_offsets


class Summary(NamedTuple):
    """A heavy-hitters sketch of at most ``capacity`` counters, sorted by key.

    Missing keys count as 0. A counter never overestimates its key's true count, and underestimates
    it by at most ``error``. Each unit of error decrements more than ``capacity`` counters, so the
    error never exceeds the total count / (capacity + 1), regardless of merge order.
    """

    capacity: int
    keys: np.ndarray = np.empty(0, np.int64)
    counters: np.ndarray = np.empty(0, np.int64)
    error: int = 0

    @classmethod
    def keeping(cls, threshold: int, total_count: int) -> "Summary":
        """Create an empty summary sized to retain every frequent key.

        A key is frequent if it occurs at least ``threshold`` times in ``total_count`` items.
        """
        return cls(total_count // threshold + 1)

    def merged(
        self, keys: np.ndarray, counters: np.ndarray, error: int = 0
    ) -> "Summary":
        """Merge in exact counts or another summary, then decrement all counters to fit capacity."""
        keys = np.append(self.keys, keys)
        counters = np.append(self.counters, counters)
        order = np.argsort(keys, kind="stable")
        group_starts = run_offsets(keys[order])[:-1]
        keys = keys[order[group_starts]]
        counters = np.add.reduceat(counters[order], group_starts)
        n_excess = len(keys) - self.capacity
        decrement = (
            int(np.partition(counters, n_excess - 1)[n_excess - 1])
            if n_excess > 0
            else 0
        )
        keep_mask = counters > decrement
        return Summary(
            self.capacity,
            keys[keep_mask],
            counters[keep_mask] - decrement,
            self.error + error + decrement,
        )

    def reaching(self, threshold: int) -> np.ndarray:
        """Return the sorted keys whose true count may be at least ``threshold``."""
        return self.keys[self.counters + self.error >= threshold]
