"""Register a warehouse in the catalog so that Spark SQL and other tools can query it."""

from functools import partial
from urllib.parse import unquote

from starwright.concurrency import run_in_parallel
from starwright.plans.star import Table
from starwright.plans.warehouse import Warehouse
from starwright.sources import filesystem


def register_database(warehouse: Warehouse, database: str) -> None:
    """Create the database and its typed tables if they don't exist, and point them at the committed files.

    The tables are external. Each folder of a table is one partition, identified by the extra column
    ``load_id``, so SQL readers never see an uncommitted load. Call this again after every load.
    """
    spark = warehouse.spark
    quoted_name = "`" + database.replace("`", "``") + "`"
    location = filesystem.qualify_path(spark, warehouse.store.location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_name} LOCATION {_quote_sql_string(location)}"
    )
    if (
        filesystem.qualify_path(
            spark, unquote(spark.catalog.getDatabase(database).locationUri)
        )
        != location
    ):
        raise ValueError(
            f"The database {database} belongs to another location than {location}"
        )
    run_in_parallel(
        spark,
        [
            partial(_register_table, warehouse, quoted_name, table)
            for table in warehouse.star.tables
        ],
    )


def _register_table(warehouse: Warehouse, database: str, table: Table) -> None:
    spark = warehouse.spark
    qualified_name = f"{database}.{table.name}"

    def format_location(folder: str) -> str:
        return f"LOCATION {_quote_sql_string(filesystem.qualify_path(spark, folder))}"

    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.definition}, load_id string) "
        f"USING parquet PARTITIONED BY (load_id) {format_location(f'{warehouse.store.location}/{table.name}')}"
    )
    committed_folders = {
        _load_id(folder, table): folder
        for folder in warehouse.store.file_folders(table.name)
    }
    registered_ids = {
        row[0].removeprefix("load_id=")
        for row in spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
    }
    if stale_partitions := [
        f"PARTITION (load_id = '{load_id}')"
        for load_id in registered_ids - committed_folders.keys()
    ]:
        spark.sql(f"ALTER TABLE {qualified_name} DROP {', '.join(stale_partitions)}")
    if new_partitions := [
        f"PARTITION (load_id = '{load_id}') {format_location(committed_folders[load_id])}"
        for load_id in committed_folders.keys() - registered_ids
    ]:
        spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(new_partitions)}")


def _load_id(folder: str, table: Table) -> str:
    if folder.endswith(".parquet"):
        raise ValueError(
            f"{folder} wasn't written by a load and may be a single file; compact the warehouse first"
        )
    return folder.rpartition(f"/{table.name}/")[2].replace("/", "-").replace("=", "-")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
