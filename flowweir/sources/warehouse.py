"""Warehouse tables, registered in the session catalog so that analysts can query them with SQL."""

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowweir.operators.cleaning import conform_to_schema
from flowweir.sources import storage

# Once reviews are merged into a table, a view takes over its name and the base table gets this suffix.
AS_LOADED = "_as_loaded"


def _get_table_location(spark: SparkSession, table: str) -> str:
    namespace, _, name = table.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        namespace or spark.catalog.currentDatabase()
    ).locationUri
    return f"{database_uri}/{name.lower()}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_load_table_name(spark: SparkSession, table: str) -> str:
    """Return the table name to load into: the ``AS_LOADED`` base table if it exists, otherwise ``table``."""
    return table + AS_LOADED if spark.catalog.tableExists(table + AS_LOADED) else table


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    overwrite_by_partition: bool = False,
) -> None:
    """Create a table with the given schema if it does not exist, reusing any data files from a previous session.

    ``overwrite_by_partition`` enables dynamic overwrite: ``reload_table`` replaces only the partitions in its input.
    """
    if spark.catalog.tableExists(table):
        return
    location = _get_table_location(spark, table)
    location_existed = storage.exists(spark, location)
    storage.make_folder(spark, location)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    overwrite_mode = "dynamic" if overwrite_by_partition else "static"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({schema.toDDL()}) USING parquet "
        f"OPTIONS (partitionOverwriteMode '{overwrite_mode}') {partition_clause} LOCATION {_quote_sql_string(location)}",
        args={"table": table},
    )
    if partition_by and location_existed:
        spark.catalog.recoverPartitions(table)


def reload_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite the data of an existing table, preserving its definition, and return the updated table."""
    return _insert(df, table, overwrite=True)


def append_to_table(df: DataFrame, table: str) -> DataFrame:
    """Append rows to an existing table and return the updated table."""
    return _insert(df, table, overwrite=False)


def _insert(df: DataFrame, table: str, overwrite: bool) -> DataFrame:
    spark = df.sparkSession
    conform_to_schema(df, spark.table(table).schema).write.insertInto(
        table, overwrite=overwrite
    )
    return spark.table(table)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Replace both the data and the definition of a table, and return the new table."""
    spark = df.sparkSession
    df.write.saveAsTable(
        table,
        format="parquet",
        mode="overwrite",
        path=_get_table_location(spark, table),
    )
    return spark.table(table)


def register_existing_tables(spark: SparkSession) -> None:
    """Register the current namespace's table directories. Without a metastore, a new session's catalog is empty."""
    for success_marker in storage.glob_paths(
        spark, f"{_get_table_location(spark, '*')}/_SUCCESS"
    ):
        table_dir = posixpath.dirname(success_marker)
        table = posixpath.basename(table_dir)
        if not spark.catalog.tableExists(
            get_load_table_name(spark, table)
        ) and storage.glob_paths(spark, f"{table_dir}/[^_.]*"):
            spark.catalog.createTable(table, table_dir, "parquet")
            if any(column.isPartition for column in spark.catalog.listColumns(table)):
                spark.catalog.recoverPartitions(table)


def create_temp_namespace(spark: SparkSession) -> str:
    """Create a catalog namespace under the shared directory, for runs that do not specify a warehouse."""
    namespace = f"flowweir_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION {_quote_sql_string(storage.new_temp_path(spark, 'warehouse'))}"
    )
    return namespace
