"""Ranking of long session paths, which are materialized only when needed."""

from collections import Counter
from itertools import cycle, islice

import pytest

from cartwheel.reports.sessions import common_session_paths
from tests.support import create_facts_df, collect_tuples

SHORT_SESSIONS = (
    [["view"]] * 4 + [["cart"]] * 3 + [["view", "cart"]] * 2 + [["purchase"]]
)
LONG_SESSIONS = [list(islice(cycle(["view", "cart"]), 9))] * 3 + [
    list(islice(cycle(["a", "b"]), 60))
]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 100])
def test_long_paths_are_ranked_correctly(cluster_like, count):
    sessions = SHORT_SESSIONS + LONG_SESSIONS
    events = [
        {"user_id": n, "event_type": step}
        for n, path in enumerate(sessions)
        for step in path
    ]
    result_df = common_session_paths(
        create_facts_df(cluster_like, *events), count, long_path=20
    )

    path_counts = Counter(">".join(path) for path in sessions)
    top_paths = sorted(path_counts, key=lambda path: (-path_counts[path], path))[:count]
    expected = [
        (n, path, path_counts[path], path_counts[path] / 14)
        for n, path in enumerate(top_paths, start=1)
    ]
    assert collect_tuples(result_df, "position") == expected
