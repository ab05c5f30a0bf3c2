"""Warehouse tables that runs append to.

A table is a Parquet folder ``<warehouse>/<name>``. ``append_new`` makes an
append idempotent on a key: rows whose key the table already holds are left
out, so a rerun of the same batch adds nothing. Two appends are separate
writes; a sequential rerun is safe, two concurrent runs of one batch are not.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The rows of a Parquet folder, or None when nothing was ever written to it."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        table = reader.parquet(path)
        table.schema  # resolves the path now
        return table
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str,
                         schema=None) -> DataFrame | None:
    """The table's rows, or None when nothing was ever written to it."""
    return read_if_written(spark, table_location(warehouse, name), schema)


def append(rows: DataFrame, warehouse: str, name: str) -> None:
    """Plain append: every call adds its rows."""
    rows.write.mode("append").parquet(table_location(warehouse, name))


def first_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one first in ``order`` (a grouped ``min`` over a
    struct, aggregated partially on the map side)."""
    others = [c for c in rows.columns if c not in key]
    first = F.min(F.struct(*[F.col(c) for c in order],
                           *[F.col(c).alias(f"_v_{c}") for c in others]))
    return (rows.groupBy(*key).agg(first.alias("_first"))
            .select(*key, *[F.col(f"_first._v_{c}").alias(c) for c in others])
            .select(*rows.columns))


def append_new(rows: DataFrame, warehouse: str, name: str, key: list[str]) -> DataFrame:
    """Append the rows whose key the table lacks; returns the rows appended.

    The returned rows are computed anew when used, from ``rows`` and from the
    table as it was before.
    """
    spark = rows.sparkSession
    existing = read_warehouse_table(spark, warehouse, name, rows.schema)
    fresh = rows if existing is None else rows.join(existing.select(*key), key, "left_anti")
    append(fresh, warehouse, name)
    return fresh


def append_runs(runs: DataFrame, warehouse: str, name: str, key: list[str],
                order: list[str]) -> DataFrame:
    """Append runs in ``order``; a run whose key is already in the table (or
    came earlier in this call) appends nothing. Returns the whole table."""
    append_new(first_per_key(runs, key, order), warehouse, name, key)
    return read_warehouse_table(runs.sparkSession, warehouse, name, runs.schema)


def append_new_to_catalog(rows: DataFrame, table: str, key: list[str],
                          location: str | None = None) -> DataFrame:
    """Append to a named table of the session's catalog the rows whose key the
    table lacks; returns the rows appended.

    With an empty key all rows are appended. The first append creates the table, at ``location`` when given (a shared
    folder), else in the catalog's warehouse folder.
    """
    spark = rows.sparkSession
    if key and spark.catalog.tableExists(table):
        fresh = rows.join(spark.table(table).select(*key), key, "left_anti")
    else:
        fresh = rows
    writer = fresh.write.mode("append").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return fresh
