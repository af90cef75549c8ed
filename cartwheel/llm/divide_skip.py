"""T-occurrence search over inverted lists with DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
from collections.abc import Sequence
from itertools import groupby

import numpy as np

from cartwheel.llm.arrays import search_sorted, run_offsets

_PROBES_AT_ONCE = 2**14


class InvertedLists:
    """An inverted index mapping each token to the sorted IDs of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self._members = np.repeat(
            np.arange(len(sets)), [len(tokens) for tokens in sets]
        )[order]
        self._bounds = run_offsets(tokens[order])
        self._tokens = tokens[order[self._bounds[:-1]]]
        self._lengths = np.diff(self._bounds)
        self._sets = len(sets)
        # Flatten all posting lists into one sorted array so a single call can probe many of them.
        self._entries = np.repeat(np.arange(len(self._tokens)), self._lengths) * len(
            sets
        )
        self._entries += self._members

    def search(
        self, query: np.ndarray, min_overlap: np.ndarray, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return the IDs of eligible sets sharing at least their ``min_overlap`` query tokens.

        A set that appears in T posting lists must appear in one outside the T - 1 longest. Only
        those shorter lists are heap-merged to generate candidates. Each candidate is then looked up
        in the long lists by binary search until it meets its threshold or can no longer reach it.
        """
        positions, is_indexed = search_sorted(self._tokens, query)
        list_ids = positions[is_indexed]
        is_eligible = is_eligible & (min_overlap <= len(list_ids))
        if not is_eligible.any():
            return np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        short_lists, long_ids = self._divide(
            list_ids, int(min_overlap[is_eligible].min()), is_eligible
        )

        merged = [
            (set_id, sum(1 for _ in run))
            for set_id, run in groupby(heapq.merge(*short_lists))
        ]
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T
        hits_needed = min_overlap[candidates] - counts
        matches = []
        while True:
            matches.append(candidates[hits_needed <= 0])
            is_pending = (hits_needed > 0) & (hits_needed <= len(long_ids))
            candidates = candidates[is_pending]
            hits_needed = hits_needed[is_pending]
            if not len(candidates):
                return np.concatenate(matches)
            probe_ids, long_ids = np.split(
                long_ids, [_PROBES_AT_ONCE // len(candidates) + 1]
            )
            probe_keys = np.sort(probe_ids)[:, None] * self._sets + candidates
            hits_needed -= search_sorted(self._entries, probe_keys)[1].sum(axis=0)

    def _divide(
        self, list_ids: np.ndarray, min_overlap: int, is_eligible: np.ndarray
    ) -> tuple[list[list[int]], np.ndarray]:
        """Return the eligible set IDs in each short list, and the IDs of the long lists.

        Near-duplicates yield almost identical lists, so a list that adds no candidate counts as long.
        """
        unseen = is_eligible.copy()
        n_unseen = int(is_eligible.sum())
        short_lists = []
        is_long = np.ones(len(list_ids), bool)
        for i, list_id in enumerate(
            list_ids[: len(list_ids) - min_overlap + 1].tolist()
        ):
            set_ids = self._members[self._bounds[list_id] : self._bounds[list_id + 1]]
            if n_new := np.count_nonzero(unseen[set_ids]):
                short_lists.append(set_ids[is_eligible[set_ids]].tolist())
                unseen[set_ids], is_long[i] = False, False
                n_unseen -= n_new
                if not n_unseen:
                    break
        return short_lists, list_ids[is_long]
