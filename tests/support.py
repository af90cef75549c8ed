"""Test data builders and assertion helpers. All values are synthetic."""

import csv
import io
import json
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from cartwheel.crosscheck import with_shared_views
from cartwheel.operators.shaping import MIN_ROWS_PER_TASK_CONF
from cartwheel.quality import keys
from cartwheel.schemas import (
    BIGINT,
    EVENT_FIELDS,
    FACT_SCHEMA,
    MESSAGE_SCHEMA,
    PRODUCT_SCHEMA,
    STAR_SCHEMAS,
    TEXT,
    columns,
)

ABSENT = object()
NOON = datetime(2025, 3, 10, 12)
EXPORT_SCHEMA = columns(
    row_seq=BIGINT, file_name=TEXT, **dict.fromkeys(EVENT_FIELDS, TEXT)
)
TABLE_SCHEMAS = {
    "csv_events": EXPORT_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    **STAR_SCHEMAS,
}

# Force the large-data code paths: disable auto-broadcast joins and lower the hot key threshold.
CLUSTER_LIKE_CONF = {
    MIN_ROWS_PER_TASK_CONF: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/New_York",
}


class RawJson(str):
    """JSON text inserted into a payload verbatim."""


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_after(monkeypatch, owner, method: str, calls: int = 0):
    """Patch a method to raise SimulatedCrash after `calls` calls, and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= calls:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, call_or_crash)
        yield


def make_export_row(**overrides) -> dict:
    return {
        "event_time": "2025-03-10T12:00:07Z[UTC]",
        "event_type": "view",
        "product_id": "1",
        "category_id": "9300000000000000011",
        "category_code": "garden.tools.spade",
        "brand": "AcMe",
        "price": "10.5",
        "user_id": "7",
        "user_session": "s",
        **overrides,
    }


def make_payload(**overrides) -> bytes:
    event = {
        "event_time": "2025-03-10 12:00:07",
        "event_type": "view",
        "product_id": 1,
        "category_id": 9300000000000000011,
        "category_code": "garden.tools.spade",
        "brand": "AcMe",
        "price": 10.5,
        "user_id": 7,
        "user_session": "s",
        **overrides,
    }
    members = (
        f'"{key}": {value if isinstance(value, RawJson) else json.dumps(value)}'
        for key, value in event.items()
        if value is not ABSENT
    )
    return f"{{{', '.join(members)}}}".encode()


def make_message_rows(payloads, first_offset: int = 0) -> list[dict]:
    return [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "appended_at": NOON,
            "payload": payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_fact_rows(*facts: dict) -> list[dict]:
    defaults = {
        "event_time": NOON,
        "event_type": "view",
        "product_id": 1,
        "user_id": 7,
        "user_session": "s",
        "price": Decimal(10),
        "origen_flujo": "batch",
    }
    return [
        {"evento_id": fact_id, **defaults, **fact}
        for fact_id, fact in enumerate(facts, start=1)
    ]


def create_arrow_table(records, schema) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(spark, records, schema):
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def create_facts_df(spark, *facts: dict):
    return create_df(spark, make_fact_rows(*facts), FACT_SCHEMA)


def create_products_df(spark, *products: dict):
    return create_df(spark, products, PRODUCT_SCHEMA)


def create_products_df_from_categories(spark, categories: dict[int, str | None]):
    """Create a products DataFrame with only the ID and main category populated."""
    rows = (
        {"product_id": key, "categoria_principal": name}
        for key, name in categories.items()
    )
    return create_products_df(spark, *rows)


def create_messages_df(spark, payloads, first_offset: int = 0):
    return create_df(spark, make_message_rows(payloads, first_offset), MESSAGE_SCHEMA)


def write_tables(folder: Path, **tables) -> str:
    """Write each table to `folder` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(path: Path, rows, header=EVENT_FIELDS) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(header)
        writer.writerows([row.get(name.lower()) for name in header] for row in rows)
    return str(path)


def collect_records(df, order: str | None = None) -> list[dict]:
    records = df.toArrow().to_pylist()
    return sorted(records, key=lambda record: record[order]) if order else records


def collect_tuples(df, order: str | None = None) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(df, order)]


def collect_column(df, column: str, order: str | None = None) -> list:
    return [record[column] for record in collect_records(df, order or column)]


def get_query_plan(df, mode: str = "formatted") -> str:
    output = io.StringIO()
    with redirect_stdout(output):
        df.explain(mode)
    return output.getvalue()


def count_scanned_rows(collected_df) -> int:
    """Return the Parquet scan's output row count for an already collected DataFrame."""
    plan = collected_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    scan = plan.collectLeaves().head()
    assert "Scan parquet" in scan.nodeName()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(collected_df) -> int:
    """Return the total shuffle records written for an already collected DataFrame."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(collected_df._jdf.queryExecution().executedPlan())


def collect_star_rows(star) -> dict[str, list[tuple]]:
    return {
        name: collect_tuples(star.read(name), schema.names[0])
        for name, schema in STAR_SCHEMAS.items()
    }


def assert_no_integrity_violations(star) -> None:
    violations = keys.audit({table: star.read(table) for table in STAR_SCHEMAS})
    assert collect_records(violations.where("violations > 0")) == []


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(with_shared_views(sql)).fetchall()


def assert_same_rows(actual, expected: pa.Table) -> None:
    """Assert a DataFrame equals an Arrow table, ignoring row order and with a float tolerance."""
    assert actual.columns == expected.column_names

    def to_sorted_rows(table: pa.Table) -> list[list]:
        rows = [list(record.values()) for record in table.to_pylist()]
        return sorted(
            rows, key=lambda row: [(v is None, v) for v in row if type(v) is not float]
        )

    def with_float_tolerance(row: list) -> list:
        return [
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        ]

    assert to_sorted_rows(actual.toArrow()) == [
        with_float_tolerance(row) for row in to_sorted_rows(expected)
    ]
