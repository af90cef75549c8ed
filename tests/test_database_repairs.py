"""Tests for database load rollback and replica sync. All events are synthetic."""

import random
import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest
from cartwheel.operators.keys import filter_by_ranges
from cartwheel.plans.batch import load_csv
from cartwheel.schemas import USER_SCHEMA
from cartwheel.sources.files import make_archive_policy
from tests.support import (
    collect_column,
    make_export_row,
    create_df,
    get_query_plan,
)

GONE, TOKEN = 987654321, "token-of-the-erased"


@pytest.fixture
def retire(tmp_path):
    return make_archive_policy(str(tmp_path / "retired"))


def of(product: int, user: int, **overrides) -> dict:
    return make_export_row(product_id=str(product), user_id=str(user), **overrides)


def test_filter_by_ranges_matches_brute_force(spark):
    rng = random.Random(0)
    min_id = -(2**63)
    max_id = 2**63 - 1
    ids = sorted(
        {rng.randint(-(2**bits), 2**bits) for bits in range(62) for _ in range(30)}
    )
    ids = [min_id, *ids, max_id]
    bounds = [min_id, *sorted(rng.sample(ids[1:-1], 400)), max_id]
    users_df = create_df(spark, [{"user_id": key} for key in [*ids, None]], USER_SCHEMA)
    disjoint_ranges = list(zip(bounds[::2], bounds[1::2]))
    for ranges in ([], [(min_id, max_id)], [(ids[9], ids[9])], disjoint_ranges):
        filtered_df = filter_by_ranges(users_df, "user_id", ranges)
        assert collect_column(filtered_df, "user_id") == [
            k for k in ids if any(lo <= k <= hi for lo, hi in ranges)
        ]
    assert "NestedLoop" not in get_query_plan(filtered_df, "simple")
