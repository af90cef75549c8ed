"""Tests for the Parquet database mirror and the star schema in the SQL catalog, using synthetic rows."""

import uuid

import pytest

from cartwheel.maintenance.dimensions import harmonize_products
from cartwheel.plans.batch import load_csv
from cartwheel.schemas import FACTS, PRODUCTS, STAR_SCHEMAS
from cartwheel.sources.sql_catalog import register_external_tables
from cartwheel.sources.star import ParquetStar
from tests.support import (
    make_export_row,
    collect_star_rows,
    collect_tuples,
    write_csv,
)


def test_external_tables_reflect_each_load_without_duplicate_keys(spark, tmp_path):
    star = ParquetStar(spark, str(tmp_path / "the shop's star"))
    database = f"db_{uuid.uuid4().hex}"

    def collect_catalog_rows() -> dict[str, list[tuple]]:
        session = spark.newSession()
        tables = {
            table: session.sql(f"SELECT * FROM {database}.{table}")
            for table in STAR_SCHEMAS
        }
        assert {table: df.schema for table, df in tables.items()} == STAR_SCHEMAS
        return {
            table: collect_tuples(df, df.columns[0]) for table, df in tables.items()
        }

    register_external_tables(star, database)
    assert not any(collect_catalog_rows().values())
    for count in (1, 3):
        rows = [make_export_row(product_id=str(n), brand=None) for n in range(count)]
        load_csv(write_csv(tmp_path / "in.csv", rows), star)
        assert collect_catalog_rows() == collect_star_rows(star)
    harmonize_products(star)
    star.dimensions[PRODUCTS].compact()
    register_external_tables(star, database)
    assert (
        collect_catalog_rows() == collect_star_rows(star)
        and len(collect_catalog_rows()[PRODUCTS]) == 3
    )

    with pytest.raises(ValueError, match="exists and is not"):
        register_external_tables(ParquetStar(spark, str(tmp_path / "other")), database)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert star.read(FACTS).count() == 4
