"""Helpers to read Parquet tables, register catalog tables and create small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.functions.numbers import literal, quoted
from txnrisk.sources import files
from txnrisk.sources.workspace import get_shared_folder


def get_table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(get_table_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: str | None = None,
    partitions: Mapping[int, str] | None = None,
) -> str:
    """Register files in place as an external table and return its qualified name.

    Creates the database if it does not exist and replaces any existing external table definition.
    ``partitions`` maps each value of the integer column ``partition_by`` to its folder.
    """
    full_name = f"{quoted(database)}.{quoted(table)}"
    db_path = files.join(get_shared_folder(spark), "txnrisk", "databases", database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(db_path)}"
    )
    if spark.catalog.tableExists(full_name):
        # Dropping a managed table would also delete its data.
        if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
            raise ValueError(f"{full_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {full_name}")

    clauses = [f"CREATE TABLE {full_name} ({schema.toDDL()}) USING {file_format}"]
    if options:
        options_sql = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({options_sql})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({quoted(partition_by)})")
    clauses.append(f"LOCATION {literal(files.qualify_path(spark, path))}")
    spark.sql(" ".join(clauses))

    if partitions:
        partition_specs = " ".join(
            f"PARTITION ({quoted(partition_by)} = {value:d}) "
            f"LOCATION {literal(files.qualify_path(spark, folder))}"
            for value, folder in partitions.items()
        )
        spark.sql(f"ALTER TABLE {full_name} ADD {partition_specs}")
    return full_name
