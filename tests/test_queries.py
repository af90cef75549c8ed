"""Tests that compare each query with its reference SQL, where available, executed in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import cartwheel
from cartwheel.catalog import QUERIES
from cartwheel.crosscheck import load_statement
from cartwheel.session import settings
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, connect_duckdb

SQL_PATHS = {
    path.stem: f"{path.parent.name}/{path.stem}"
    for path in sorted(Path(cartwheel.__file__).parent.glob("*/*.sql"))
    if path.stem in QUERIES
}
BATCH_QUERIES = [
    name for name, path in SQL_PATHS.items() if not path.startswith("streaming/")
]
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(SQL_PATHS))


def check(spark, name: str, data_dir: str, changed_settings: dict[str, str]) -> int:
    """Run a query in a new session, compare it with any reference SQL, and return its row count."""
    session = spark.newSession()
    with settings(session, changed_settings):
        result_df = QUERIES[name](session, data_dir)
        if name not in SQL_PATHS:
            return len(result_df.collect())
        expected = (
            connect_duckdb(data_dir)
            .sql(load_statement(SQL_PATHS[name]))
            .to_arrow_table()
        )
        assert_same_rows(result_df, expected)
        return expected.num_rows


@pytest.fixture(scope="module")
def checks(request, spark, odd, shop, empty):
    """Run the selected checks concurrently, since a small query leaves most cores idle."""
    configs = {
        "odd": (odd, CLUSTER_LIKE_CONF),
        "shop": (shop, {}),
        "empty": (empty, {}),
    }
    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(check, spark, name, *configs[dataset])
        for name, dataset in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, tables",
    [
        *((name, "odd") for name in SQL_PATHS),
        *((name, "shop") for name in BATCH_QUERIES),
    ],
)
def test_matches_sql(checks, name, tables):
    assert checks[name, tables].result() > 0


@pytest.mark.parametrize(
    "name, tables", [(name, "empty") for name in [*BATCH_QUERIES, *QUERIES_WITHOUT_SQL]]
)
def test_runs_on_empty_tables(checks, name, tables):
    row_count = checks[name, tables].result()
    assert name in SQL_PATHS or row_count == 0
