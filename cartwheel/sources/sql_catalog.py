"""Register a Parquet star schema in the SQL catalog for analysts and reporting tools."""

from cartwheel.schemas import STAR_SCHEMAS
from cartwheel.sources.files import Location
from cartwheel.sources.star import ParquetStar


def register_external_tables(star: ParquetStar, database: str) -> None:
    """Create the database and the three star schema tables if they do not exist.

    The tables are external and point to the existing directories: nothing is copied, and dropping
    them deletes no data. They are unpartitioned in the catalog, so a load needs no partition
    registration and is visible as soon as it completes. However, a session that has already read a
    table uses Spark's cached file listing until ``REFRESH TABLE`` is run or
    ``spark.sql.metadataCacheTTLSeconds`` elapses.

    Raises ``ValueError`` if a table with the same name points elsewhere, leaving it unchanged.
    """
    star.create()
    spark = star.spark
    database_location = _path_to_sql_literal(star.location / "_catalog")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {database_location}"
    )
    for name, schema in STAR_SCHEMAS.items():
        table, table_dir = (
            f"{quote_identifier(database)}.{name}",
            star.tables[name].location,
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet"
            f" OPTIONS (recursiveFileLookup 'true') LOCATION {_path_to_sql_literal(table_dir)}"
        )
        metadata = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        location = metadata.get("Location")
        if (
            not location
            or Location(spark, location).qualified() != table_dir.qualified()
        ):
            raise ValueError(f"{table} exists and is not the table in {table_dir.path}")


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _path_to_sql_literal(location: Location) -> str:
    return "'" + location.qualified().replace("\\", "\\\\").replace("'", "\\'") + "'"
